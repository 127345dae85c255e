"""Stupid-backoff scores (Brants et al., "Large Language Models in Machine Translation", 2007), computed with joins.

The score of a word is ``count(n-gram) / count(its first n - 1 words)`` for the longest n-gram that ends in it and
occurs in the corpus, multiplied by ``backoff`` for each backoff to a lower order. A unigram scores
``(count + 1) / (total words + 1)``. The model stays distributed and is never collected:

1. Documents are batched into *chunks*, whose n-grams are exploded, counted, and hash-partitioned into *shards*.
2. Each shard aggregates the corpus counts into its part of the count table and joins it to the documents' n-grams.
3. The joined counts are regrouped by chunk, and the word scores are summed per document.

N-grams are pre-aggregated within each chunk, so frequent ones do not skew the shards. All n-grams for a given
(chunk, shard) pair are shuffled as a single row, packed into lists of keys and counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, try_divide

from tallyfit.frames import get_shuffle_partitions
from tallyfit.llm.arrays import (
    combine_hashes,
    hash_strings,
    segment_ids,
    segment_positions,
    split_words,
    run_start_mask,
)
from tallyfit.llm.documents import doc_id, map_slices, valid_utf8_text
from tallyfit.llm.groups import iter_key_runs
from tallyfit.llm.varints import (
    decode_lists,
    decode_sorted_lists,
    encode_lists,
    encode_sorted_lists,
)
from tallyfit.llm.workspace import Workspace, workspace
from tallyfit.operators.blocks import Batches

ORDER = 3
BACKOFF = 0.4

CHUNK_BYTES = 4 << 20

# Approximate upper bound on distinct n-grams per shard, regardless of corpus size. Within a shard, n-grams are keyed
# by the top KEY_BITS bits of their hash, so about one lookup in two million hits a hash collision.
NGRAMS_PER_SHARD = 1_000_000
KEY_BITS = 41

# Join steps in sort order: each shard reads its build-side rows (count) before its probe-side rows (lookup).
_COUNT, _LOOK_UP = range(2)

_CHUNK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, n_words bigint, vocabulary binary, codes binary"
_NGRAM_SCHEMA = "shard bigint, chunk bigint, keys binary, counts binary"
_JOINED_SCHEMA = "shard bigint, chunk bigint, counts binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_words bigint, n_unknown_words bigint, log10_score double"
)


def score_with_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
) -> DataFrame:
    """Score each row of ``docs`` against the counts of n-grams of up to ``order`` words in ``corpus``.

    If ``corpus`` is None, ``docs`` is used with leave-one-out counts, so a row does not contribute to its own score.
    Duplicate texts and rows still contribute to each other's scores. Text is lowercased and split on ASCII
    whitespace. The first words of a text use shorter contexts without a backoff penalty.

    Returns ``doc_id``, ``n_words``, ``n_unknown_words`` (out-of-vocabulary words), the total ``log10_score`` and the
    per-word ``perplexity``, which is lower for more typical text. A null text or one without words scores 0 and has
    a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    with workspace(docs.sparkSession, "backoff") as ws:
        chunks, n_words = _stage_chunks(docs, ws)
        corpus_chunks, corpus_words = (
            (chunks, n_words) if corpus is None else _stage_chunks(corpus, ws)
        )
        layout = _ShardLayout(
            order,
            max(
                get_shuffle_partitions(docs),
                math.ceil(max(n_words, corpus_words) / NGRAMS_PER_SHARD),
            ),
        )

        def explode_ngrams(chunks_df: DataFrame, *steps: int) -> DataFrame:
            return chunks_df.mapInArrow(layout.explode, _NGRAM_SCHEMA).withColumn(
                "step", lit(list(steps))
            )

        if corpus is None:
            ngrams = explode_ngrams(chunks, _COUNT, _LOOK_UP)
        else:
            ngrams = explode_ngrams(corpus_chunks, _COUNT).union(
                explode_ngrams(chunks, _LOOK_UP)
            )
        by_shard = ngrams.repartition("shard").withColumn("step", F.explode("step"))
        joined = by_shard.sortWithinPartitions("shard", "step").mapInArrow(
            _join_counts, _JOINED_SCHEMA
        )
        joined = ws.stage(joined, compression="zstd")

        score_fn = partial(_score_chunk, layout, backoff, corpus_words, corpus is None)
        by_chunk = chunks.groupBy("chunk").cogroup(joined.groupBy("chunk"))
        scores = by_chunk.applyInArrow(
            lambda chunk, counts: score_fn(chunk, counts), _SCORE_SCHEMA
        )
        return ws.keep(
            scores.withColumn(
                "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
            )
        )


def _stage_chunks(docs: DataFrame, ws: Workspace) -> tuple[DataFrame, int]:
    """Stage one row of dictionary-encoded words per chunk, and return the chunks and the total word count."""

    def encode_chunk(batch: pa.RecordBatch) -> list:
        words = split_words(pc.utf8_lower(batch.column("text")))
        # Assign the smallest codes to the most frequent words so their varints are shortest.
        by_frequency = np.argsort(
            -np.bincount(words.codes, minlength=len(words.vocabulary))
        )
        return [
            pa.ListArray.from_arrays([0, len(batch)], batch.column("doc_id")),
            [np.bincount(words.owners, minlength=len(batch))],
            [len(words.codes)],
            [hash_strings(words.vocabulary)[by_frequency].tobytes()],
            encode_lists(
                np.argsort(by_frequency)[words.codes], np.array([0, len(words.codes)])
            ),
        ]

    encoded = map_slices(
        docs.select(doc_id(), valid_utf8_text()),
        encode_chunk,
        _CHUNK_SCHEMA,
        CHUNK_BYTES,
    )
    chunks = ws.stage(
        encoded.withColumn("chunk", monotonically_increasing_id()), compression="zstd"
    )
    return chunks, chunks.agg(F.sum("n_words")).first()[0] or 0


@dataclass(frozen=True)
class _ShardLayout:
    """N-gram partitioning scheme, with ``n_shards`` separate shards for each n-gram length up to ``order``."""

    order: int
    n_shards: int

    def ngrams(
        self, chunk: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(n, end indices, hashes)`` for the chunk's n-grams of each length n."""
        vocabulary = np.frombuffer(chunk.column("vocabulary")[0].as_buffer(), np.uint64)
        hashes = word_hashes = vocabulary[decode_lists(chunk.column("codes"))[0]]
        positions = segment_positions(chunk.column("lengths").flatten().to_numpy())
        for n in range(1, min(self.order, positions.max(initial=-1) + 1) + 1):
            if n > 1:
                hashes = combine_hashes(np.roll(hashes, 1), word_hashes)
            ends = np.flatnonzero(positions >= n - 1)
            yield n, ends, hashes[ends]

    def route(self, n: int, unique_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the already sorted hashes by shard, and the shard IDs in that order."""
        shards = (unique_hashes % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )
        by_shard = np.argsort(shards, kind="stable")
        return by_shard, n * self.n_shards + shards[by_shard].astype(np.int64)

    def explode(self, batches: Batches) -> Batches:
        """Emit one row per (chunk, shard) pair with the distinct n-grams and their counts in the chunk."""
        for chunk in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            for n, _, hashes in self.ngrams(chunk):
                unique_hashes, counts = np.unique(hashes, return_counts=True)
                by_shard, shards = self.route(n, unique_hashes)
                offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
                keys = (unique_hashes[by_shard] >> np.uint64(64 - KEY_BITS)).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "shard": shards[offsets[:-1]],
                        "chunk": pa.repeat(chunk.column("chunk")[0], len(offsets) - 1),
                        "keys": encode_sorted_lists(keys, offsets),
                        "counts": encode_lists(counts[by_shard], offsets),
                    }
                )


def _join_counts(batches: Batches) -> Batches:
    """Join streamed n-gram rows to their corpus counts, holding one shard's count table in memory at a time."""
    for _, runs in groupby(
        iter_key_runs(batches, "shard", "step"), key=lambda run: run.key[0]
    ):
        table_keys, table_counts = _build_count_table([])
        for step, step_runs in groupby(runs, key=lambda run: run.key[1]):
            if step == _COUNT:
                table_keys, table_counts = _build_count_table(
                    run.rows for run in step_runs
                )
                continue
            for _, batch in step_runs:
                keys, offsets = decode_sorted_lists(batch.column("keys"))
                indices = np.searchsorted(table_keys, keys)
                counts = np.where(table_keys[indices] == keys, table_counts[indices], 0)
                yield batch.select(["shard", "chunk"]).append_column(
                    "counts", encode_lists(counts, offsets)
                )


def _build_count_table(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their total counts. A trailing sentinel key keeps searches in bounds."""

    def sum_by_key(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partials))
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys := keys[order]))
        return keys[starts], np.add.reduceat(counts[order], starts)

    partials = [(np.array([1 << KEY_BITS]), np.array([0]))]
    for batch in batches:
        partials.append(
            (
                decode_sorted_lists(batch.column("keys"))[0],
                decode_lists(batch.column("counts"))[0],
            )
        )
        if sum(len(keys) for keys, _ in partials) > 2 * NGRAMS_PER_SHARD:
            partials = [sum_by_key(partials)]
    return sum_by_key(partials)


def _score_chunk(
    layout: _ShardLayout,
    backoff: float,
    corpus_words: int,
    leave_out: bool,
    chunks: pa.Table,
    joined: pa.Table,
) -> pa.Table:
    """Sum one chunk's log10 word scores per document. ``leave_out`` first subtracts each document's own counts."""
    [chunk], joined = chunks.to_batches(), joined.sort_by("shard")
    lengths = chunk.column("lengths").flatten().to_numpy()
    doc_indices = segment_ids(lengths)
    scores = np.zeros(len(doc_indices))
    is_unknown = np.zeros(len(doc_indices), bool)
    context_counts = np.zeros(len(doc_indices), np.int64)
    for n, ends, hashes in layout.ngrams(chunk):
        unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        encoded_counts = joined.column("counts").filter(
            joined.column("shard").to_numpy() // layout.n_shards == n
        )
        corpus_counts = np.empty(len(unique_hashes), np.int64)
        corpus_counts[layout.route(n, unique_hashes)[0]] = decode_lists(
            encoded_counts.combine_chunks()
        )[0]
        counts = corpus_counts[ngram_ids] - (
            _count_within_document(ngram_ids, doc_indices[ends]) if leave_out else 0
        )
        if n == 1:
            scores = (counts + 1) / (
                corpus_words - leave_out * lengths[doc_indices] + 1
            )
            is_unknown = counts == 0
        else:
            scores[ends] = np.where(
                counts > 0,
                counts / context_counts[ends - 1].clip(1),
                backoff * scores[ends],
            )
        context_counts[ends] = counts
    return pa.table(
        {
            "doc_id": chunk.column("doc_ids").flatten(),
            "n_words": lengths,
            "n_unknown_words": np.bincount(
                doc_indices[is_unknown], minlength=len(lengths)
            ),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(np.float64),
        }
    )


def _count_within_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """For each n-gram occurrence, return the count of that n-gram in the same document."""
    repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    packed = np.sort(ngram_ids[repeated] << 32 | repeated)
    positions = packed & 0xFFFFFFFF
    run_lengths = np.diff(
        np.flatnonzero(
            run_start_mask(packed >> 32) | run_start_mask(doc_indices[positions])
        ),
        append=len(positions),
    )
    counts = np.ones(len(ngram_ids), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts
