import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyfit.frames import cached
from tallyfit.llm import queries
from tallyfit.llm.differencing import balance_windows, balance_within_capacity
from tallyfit.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from tallyfit.llm.tokens import (
    DEFAULT_TOKENIZER,
    count_tokens,
    load_verified_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    sort_nulls_first,
    texts_by_id,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*"'stremvldA1.x \n\t\r\x00\x1c\x85\xa0\u2003é²漢😀"]
FRAGMENTS += ["'ll", "'re", " the", "<|endoftext|>", "<|endof", "text|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_verified_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_token_ids_match_reference_tokenizer(vocabulary, ids_of, texts):
    ids, counts = vocabulary.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(ids_of, texts))


def test_token_unreachable_by_bpe_merges_is_excluded_from_fast_path(tmp_path):
    # The "b c" merge has the highest priority, so "ab c" is never applied.
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)},
            [("b", "c"), ("a", "b"), ("ab", "c")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))

    verified_vocab = load_verified_vocabulary(str(tmp_path / "small.json"))

    assert (
        b"ab" in verified_vocab.whole_tokens
        and b"abc" not in verified_vocab.whole_tokens
    )
    n_tokens, n_shortcuts = verified_vocab.count(pa.array(["abc", "ab"]))
    assert (n_tokens.tolist(), n_shortcuts.tolist()) == (
        [len(tokenizer.encode("abc")), 1],
        [0, 1],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_verified_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_every_row_without_truncation(spark, vocabulary, ids_of, rows):
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary).drop(
        "n_shortcut_tokens"
    )
    assert collect_sorted_rows(counts_df) == sort_nulls_first(
        (n, len((text or "").encode()), len(ids_of(text))) for n, text in rows
    )


def test_token_counts_query_matches_reference_tokenizer(spark, tiny_tables, ids_of):
    expected = [
        (n, len(text.encode()), len(ids_of(text)))
        for n, text in texts_by_id(tiny_tables).items()
    ]
    actual = collect_sorted_rows(queries.token_counts(spark, tiny_tables))
    assert [row[:4] for row in actual] == [
        (*row, row[2] > 1024) for row in sorted(expected)
    ]
    assert 0 < sum(row[4] for row in actual) < sum(row[2] for row in actual)


def reference_differencing(lengths, n_windows):
    partitions = [[length] + [0] * (n_windows - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(filter(None, partitions[0]))


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 40, 100])
def test_balance_windows_matches_reference_karmarkar_karp(n_windows):
    lengths = np.random.default_rng(n_windows).integers(1, 10**12, 60).tolist()
    assert sorted(
        load for load, _ in balance_windows(lengths, n_windows)
    ) == reference_differencing(lengths, n_windows)


@HYPOTHESIS_SETTINGS
@given(lengths=st.lists(st.integers(1, 100), max_size=60))
def test_windows_contain_each_item_once_and_respect_capacity(lengths):
    windows = balance_within_capacity(lengths, 100)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[item] for item in items) <= 100 for load, items in windows
    )


def test_window_count_increases_only_when_needed():
    assert len(balance_within_capacity([8, 7, 6, 5, 4], 16)) == 2
    assert len(balance_within_capacity([6, 6, 6], 10)) == 3
    with pytest.raises(ValueError, match="fits no window"):
        balance_within_capacity([11], 10)


@pytest.mark.parametrize(
    ("rows", "split_tails"),
    [(EDGE_CASE_ROWS, True), (EDGE_CASE_ROWS, False), ([], True)],
)
def test_packed_sequences_preserve_all_token_ids(
    spark, vocabulary, ids_of, rows, split_tails
):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), vocabulary, capacity=24, split_tails=split_tails
    )
    sequences = assemble_sequences(
        pack_pieces(pieces_df, 24, pieces_per_run=500), 24, pad_id=7
    ).collect()

    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 24 - sequence.n_tokens
        )
        for offset, doc_id, start, length in sequence.pieces:
            actual += [(doc_id, start + n, ids[offset + n]) for n in range(length)]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (n, *entry) for n, text in rows for entry in enumerate([*ids_of(text), 0])
    )


def test_pack_documents_matches_split_then_pack(spark, vocabulary):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        pack_documents(docs_df, vocabulary)
    ) == collect_sorted_rows(pack_pieces(tokenize_and_split(docs_df, vocabulary)))


@pytest.mark.parametrize(
    "split_bytes", [8 << 10, 128 << 20], ids=["split files", "several files per task"]
)
def test_sequences_preserve_file_order_when_larger_files_are_read_first(
    spark, configure, vocabulary, ids_of, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.minPartitionNum", 1)
    generator = TextGenerator()
    input_dir = tmp_path / "100% sorted é"
    input_dir.mkdir()
    texts = [generator.text() for _ in range(200)]
    for part_number, doc_ids in {
        99_998: range(20),
        99_999: range(20, 80),
        100_000: range(80, 200),
    }.items():
        table = pa.table({"doc_id": list(doc_ids), "text": [texts[n] for n in doc_ids]})
        pq.write_table(
            table,
            input_dir / f"part-{part_number}.parquet",
            row_group_size=20,
            compression="none",
        )
    docs_df = spark.read.parquet(str(input_dir))
    assert [row.doc_id for row in docs_df.select("doc_id").collect()] != list(
        range(200)
    )

    pieces = (
        pack_documents(docs_df, vocabulary, capacity=64)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    full_length_pieces = [
        (piece.doc_id, piece.start) for piece in pieces if piece.length == 64
    ]
    assert full_length_pieces == sorted(full_length_pieces) and len(
        dict(full_length_pieces)
    ) == len(texts)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for text in texts
    )


def test_piece_positions_are_unique_for_cached_and_repartitioned_input(
    spark, vocabulary, tiny_tables
):
    source_df = queries.read_corpus_table(spark, tiny_tables, "documents")
    with cached(source_df):
        for docs_df in (source_df, source_df.union(source_df).repartition(3, "doc_id")):
            positions = collect_sorted_rows(
                pack_documents(docs_df, vocabulary).select("sequence_id", "offset")
            )
            assert len(set(positions)) == len(positions) > 0


def test_packed_pieces_query_has_no_gaps_and_low_padding(spark, small_tables, ids_of):
    ids_by_doc = {
        n: np.array([*ids_of(text), 0], "<u4")
        for n, text in texts_by_id(small_tables).items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(queries.packed_pieces(spark, small_tables)):
        assert (crc, doc_tokens) == (
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
        )
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))

    def get_contiguous_length(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    sequence_lengths = list(map(get_contiguous_length, spans_by_sequence.values()))
    assert {n: get_contiguous_length(spans) for n, spans in spans_by_doc.items()} == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.98 * 1024
