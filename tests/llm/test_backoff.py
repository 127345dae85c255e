import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import backoff, queries, queries_sql
from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.backoff import score_with_backoff
from tallyfit.llm.varints import decode_lists, encode_lists
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    sort_nulls_first,
    split_on_whitespace,
)
from tests.support import assert_close_rows, assert_matches_sql, collect_sorted_rows


def ngram_counts(texts, order):
    counts = Counter()
    for words in (tuple(split_on_whitespace((text or "").lower())) for text in texts):
        counts[()] += len(words)
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def reference_scores(text, get_count, order):
    def score_ngram(ngram):
        if len(ngram) == 1:
            return (get_count(ngram) + 1) / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(split_on_whitespace((text or "").lower()))
    log_score = math.fsum(
        math.log10(score_ngram(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )
    return (
        len(words),
        sum(not get_count((word,)) for word in words),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(lists=st.lists(st.lists(st.integers(0, 2**56 - 1))))
def test_varint_list_encoding_round_trips(lists):
    values = [value for sublist in lists for value in sublist]
    offsets = lengths_to_offsets([len(sublist) for sublist in lists])
    decoded = decode_lists(encode_lists(np.array(values, np.int64), offsets))
    assert [array.tolist() for array in decoded] == [values, offsets.tolist()]


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator()
    passage = generator.words(40)
    texts = [
        " ".join(
            generator.edited(passage, n % 9) + generator.words(n) + ["The"] * (n % 7)
        )
        for n in range(80)
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, rows, order):
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(backoff, "NGRAMS_PER_SHARD", 200)
    corpus_counts = ngram_counts([text for _, text in rows], order)
    expected = []
    for doc_id, text in rows:
        doc_counts = ngram_counts([text], order)
        expected.append(
            (
                doc_id,
                *reference_scores(
                    text,
                    lambda ngram, doc_counts=doc_counts: corpus_counts[ngram]
                    - doc_counts[ngram],
                    order,
                ),
            )
        )
    assert_close_rows(
        collect_sorted_rows(
            score_with_backoff(make_documents_df(spark, rows), order=order)
        ),
        sort_nulls_first(expected),
    )


@pytest.mark.parametrize("n_corpus_rows", [0, 30])
def test_scores_against_separate_corpus_match_reference(spark, rows, n_corpus_rows):
    corpus = rows[len(rows) - n_corpus_rows :]
    counts = ngram_counts([text for _, text in corpus], 3)
    scores_df = score_with_backoff(
        make_documents_df(spark, rows), make_documents_df(spark, corpus)
    )
    assert_close_rows(
        collect_sorted_rows(scores_df),
        sort_nulls_first(
            (doc_id, *reference_scores(text, counts.__getitem__, 3))
            for doc_id, text in rows
        ),
    )


def test_backoff_scores_query_matches_sql(spark, tiny_tables):
    assert_matches_sql(
        queries.backoff_scores(spark, tiny_tables),
        queries_sql.BACKOFF_SCORES,
        tiny_tables,
    )
