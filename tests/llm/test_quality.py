from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyfit.llm import queries
from tallyfit.llm.arrays import lengths_to_offsets, segment_positions
from tallyfit.llm.crf import UNLABELLED, ChainCrf
from tallyfit.llm.quality_classifier import QualityClassifier
from tallyfit.llm.quality_rules import QualityRules, fit_line_labeller
from tallyfit.llm.samples import SampleLimits, sample_labelled
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    holdout_predictions_and_labels,
    sort_nulls_first,
    make_labels_df,
    texts_by_id,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows

LENGTHS = np.array([1, 6, 2, 7, 1, 3])


def all_labellings(crf, features):
    """Return all possible label sequences for one chain and their probabilities."""
    labellings = np.array(list(product([False, True], repeat=len(features))))
    n_self_transitions = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labellings @ (features @ crf.weights + crf.bias)
        + crf.coupling * n_self_transitions
    )
    return labellings, potentials / potentials.sum()


def split_by_chain(values):
    return np.split(values, lengths_to_offsets(LENGTHS)[1:-1])


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    has_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        has_failed,
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.0])
def test_crf_viterbi_and_marginals_match_brute_force(coupling):
    features = np.random.default_rng(0).normal(size=(LENGTHS.sum(), 2))
    crf = ChainCrf(np.array([1.5, -1.0]), 0.2, coupling)
    distributions = [all_labellings(crf, chain) for chain in split_by_chain(features)]
    best_paths, marginals = zip(
        *(
            (labellings[probs.argmax()], probs @ labellings)
            for labellings, probs in distributions
        )
    )
    assert (
        crf.viterbi(features, segment_positions(LENGTHS)).tolist()
        == np.concatenate(best_paths).tolist()
    )
    assert crf.marginals(features, segment_positions(LENGTHS)) == pytest.approx(
        np.concatenate(marginals)
    )


def test_crf_fit_maximizes_likelihood_of_partial_labels():
    rng = np.random.default_rng(1)
    features, labels = rng.normal(size=(LENGTHS.sum(), 1)), rng.integers(
        -1, 2, LENGTHS.sum()
    )
    features -= features.mean()

    def objective(parameters):
        total = -parameters @ parameters / 2
        for chain, chain_labels in zip(
            split_by_chain(features), split_by_chain(labels)
        ):
            labellings, probs = all_labellings(
                ChainCrf(parameters[2:], *parameters[:2]), chain
            )
            total += np.log(
                probs[
                    (
                        (labellings == (chain_labels > 0))
                        | (chain_labels == UNLABELLED)
                    ).all(axis=1)
                ].sum()
            )
        return total

    crf = ChainCrf.fit(features, segment_positions(LENGTHS), labels)
    fitted = np.array([crf.bias, crf.coupling, *crf.weights])
    assert all(
        objective(fitted) > objective(fitted + step)
        for step in 0.2 * np.vstack([np.eye(3), -np.eye(3)])
    )


@pytest.fixture(scope="module")
def rules(spark):
    """Fit quality rules on synthetic article and junk pages, some with a navigation menu or copyright footer."""
    generator, pages = TextGenerator(1), []
    for n in range(300):
        menu = [" | ".join(generator.words(3 + n % 5))] * (n % 2)
        body = (
            [generator.junk(), generator.junk()] if n % 7 == 0 else [generator.text()]
        )
        pages.append(
            (
                n,
                "\n".join(
                    [*menu, *body, *[f"Copyright {generator.line(2)}"] * (n % 3 == 0)]
                ),
            )
        )
    return QualityRules(
        fit_line_labeller(make_documents_df(spark, [*EDGE_CASE_ROWS, *pages]))
    )


def test_report_counts_match_reference_for_edge_cases(spark, rules):
    actual = collect_sorted_rows(rules.report(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert [row[:7] for row in actual] == sort_nulls_first(
        (n, *reference_counts(text)) for n, text in EDGE_CASE_ROWS
    )
    assert not any(row[7] for row in actual)


def test_rules_filter_by_content_ratio_and_strip_boilerplate(spark, rules):
    generator = TextGenerator()
    menu = "Home | News | Shop | About us | Contact"
    article = generator.text(4)
    mostly_junk = "\n".join(
        [generator.line(), generator.junk(), generator.junk(), generator.junk()]
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{menu}\n\n{article}\nAll rights reserved."),
            (2, mostly_junk),
            (3, None),
        ],
    )

    assert collect_sorted_rows(
        rules.report(docs_df).select("doc_id", "base_failed", "kept")
    ) == [(1, 0, 1), (2, 0, 0), (3, 1, 0)]
    assert collect_sorted_rows(rules.keep_passing(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id = 1")
    )
    assert collect_sorted_rows(rules.extract_content(docs_df))[::2] == [
        (1, article),
        (3, ""),
    ]


def test_quality_report_query_keeps_high_quality_documents(spark, small_tables):
    report_df = queries.quality_report(spark, small_tables)
    actual = collect_sorted_rows(report_df)
    assert [row[:7] for row in actual] == sorted(
        (n, *reference_counts(t)) for n, t in texts_by_id(small_tables).items()
    )

    quality_by_id = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, small_tables, "labels").drop("toxic")
        )
    )
    is_kept, is_good = np.array(
        [
            (row[7], quality_by_id[row[0]] == 1)
            for row in actual
            if row[0] in quality_by_id and not row[6]
        ]
    ).T
    assert is_kept[is_good].mean() > 0.99 and is_kept[~is_good].mean() < 0.1


def test_predicts_quality_on_holdout_set(spark, small_tables):
    predicted, actual = holdout_predictions_and_labels(
        queries.quality_scores(spark, small_tables), small_tables, "quality"
    )
    assert predicted[actual == 1].mean() > 0.95 and predicted[actual == 0].mean() < 0.1


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    generator = TextGenerator()
    texts = (
        generator.text() if n % 3 else f"{generator.line(5)}\n{generator.junk()}"
        for n in range(100, 190)
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(100, 190)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
        (100, 1),
    ]
    model = QualityClassifier.fit(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS[:10], (20, generator.text()), (21, generator.junk())]
    )

    scores = dict(collect_sorted_rows(model.score(docs_df)))
    lines = collect_sorted_rows(model.score_lines(docs_df))

    for doc_id, score in scores.items():
        line_stats = [
            (line_score, len("".join(split_on_whitespace(line))))
            for n, _, line, line_score in lines
            if n == doc_id
        ]
        assert score == pytest.approx(
            np.average([s for s, _ in line_stats], weights=[n for _, n in line_stats])
            if line_stats
            else 0
        )
    assert scores[20] > 0.9 and scores[21] < 0.3
    assert {row.doc_id for row in model.keep_good(docs_df).collect()} == {
        n for n in scores if scores[n] >= 0.7
    }
    assert model.score(make_documents_df(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )


def test_sample_respects_limits_and_weights_restore_label_distribution(spark):
    docs_df = make_documents_df(
        spark, [*((n, f"{n:0100}") for n in range(1000)), *[(7, f"{7:0100}")] * 500]
    )
    labels_df = make_labels_df(spark, [(n, int(n < 100)) for n in range(1000)])
    for limits, expected_size in (
        (SampleLimits(max_texts=60), 60),
        (SampleLimits(max_texts=60, max_bytes=4000), 40),
    ):
        sample = sample_labelled(docs_df, labels_df, limits)
        assert len(set(sample.texts.to_pylist())) == len(sample.labels) == expected_size
        assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
