"""Tests for the toxicity model. The insults and their obfuscated forms are synthetic test data."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyfit.llm import queries
from tallyfit.llm.character_model import CONTEXT_MASK, SYMBOL_BITS
from tallyfit.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    holdout_predictions_and_labels,
    make_labels_df,
)
from tests.support import collect_sorted_rows

OBFUSCATIONS = {
    "idiot": [
        "1d10t",
        "!d!ot",
        "i d i o t",
        "iiidiooooot",
        "id*ot",
        "idi\N{CYRILLIC SMALL LETTER O}t",
    ],
    "stupid": [
        "$tup1d",
        "S.T.U.P.I.D",
        "5 7 u p 1 d",
        "stu\N{ZERO WIDTH SPACE}pid",
        "ｓｔｕｐｉｄ",
    ],
    "loser": ["10s3r", "l-o-s-e-r", "l000serrr"],
}


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    insults = [
        (
            " ".join(generator.random.choices(list(OBFUSCATIONS), k=n % 3 + 1))
            if n % 4 == 0
            else ""
        )
        for n in range(400)
    ]
    rows = [
        (100 + n, f"{generator.line()} {insult} {generator.line()}")
        for n, insult in enumerate(insults)
    ]
    labels = [
        *((100 + n, int(bool(insult))) for n, insult in enumerate(insults)),
        (0, 0),
        (1, None),
        (None, 1),
        (8, 0),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *rows]),
        make_labels_df(spark, labels),
    )


def test_obfuscated_insults_are_restored_and_score_same_as_plain_text(spark, model):
    pairs = [
        (word, variant)
        for word, variants in OBFUSCATIONS.items()
        for variant in variants
    ]
    plain_df, obfuscated_df = (
        make_documents_df(spark, enumerate(f"Bada {w}, kilo!" for w in words))
        for words in zip(*pairs)
    )
    assert collect_sorted_rows(model.restore(obfuscated_df)) == [
        (n, f"bada {word}, kilo!") for n, (word, _) in enumerate(pairs)
    ]
    assert collect_sorted_rows(model.score(obfuscated_df)) == collect_sorted_rows(
        model.score(plain_df)
    )
    assert model.keep_clean(obfuscated_df).isEmpty()


def test_deobfuscator_only_lowercases_plain_text(model):
    texts = [
        TextGenerator().text(),
        "Pay $15 (or 20.5%) by 2024!!",
        "Hello, a b. Well...",
        "Привет, мир",
    ]
    assert model.deobfuscator.restore(texts) == [text.lower() for text in texts]


@pytest.mark.parametrize(
    "stretch", ["1d10t", "b4d4-k1l0", "l o 5 3 r", "sss7up!!d$", "d*1*"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    costs = model.deobfuscator.model.costs

    def compute_path_cost(path):
        context = 0
        total = sum(cost for _, _, cost in path)
        for symbol in (symbol for _, symbols, _ in path for symbol in symbols):
            ngram = context << SYMBOL_BITS | symbol
            total = total + (float(costs[ngram]) if ngram else 0)
            context = ngram & CONTEXT_MASK if symbol else 0
        return total

    best_path = min(
        product(*model.deobfuscator.lattice(stretch)), key=compute_path_cost
    )
    assert model.deobfuscator.decode(stretch) == "".join(
        text for text, _, _ in best_path
    )


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (50, f"{TextGenerator().text(15_000)} you stupid 1d10t")],
    ).coalesce(1)
    assert model.score(docs_df).filter(
        col("score").between(0, THRESHOLD)
    ).count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(model.keep_clean(docs_df)) == collect_sorted_rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    "labels", [[], [(3, 0)], [(3, 1)]], ids=["none", "only clean", "only toxic"]
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert ToxicityModel.fit(docs_df, make_labels_df(spark, labels)).keep_clean(
        docs_df
    ).count() == len(EDGE_CASE_ROWS)


def test_predicts_toxicity_on_holdout_set(spark, small_tables):
    predicted, actual = holdout_predictions_and_labels(
        queries.toxicity_scores(spark, small_tables), small_tables, "toxic"
    )
    assert predicted[actual == 1].mean() > 0.85 and predicted[actual == 0].mean() < 0.03


def test_training_labels_exclude_holdout_set(spark, small_tables):
    buckets_df = queries.training_labels(spark, small_tables, "toxic").selectExpr(
        "crc32(string(doc_id)) % 4"
    )
    assert collect_sorted_rows(buckets_df.distinct()) == [(0,), (1,), (3,)]
