"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

``tokenize_and_split`` splits texts into pieces of token ids, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` builds the padded sequences. ``pack_documents`` combines the first two steps. Splitting and
packing need no shuffle, and only pieces that are close in the input share a sequence, which preserves curriculum order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    segment_ids,
    segment_positions,
)
from tallyfit.llm.differencing import balance_within_capacity
from tallyfit.llm.documents import doc_id, map_slices, valid_utf8_text, iter_text_slices
from tallyfit.llm.groups import rebatch
from tallyfit.llm.stretches import FileSplitIndex, partition_id_range
from tallyfit.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from tallyfit.operators.blocks import Batches

SEQUENCE_LENGTH = 1024

# Number of consecutive pieces packed together. Larger batches are slower and barely reduce padding.
PIECES_PER_BATCH = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    split_tails: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into full-length pieces and a tail.

    Returns one row per piece with ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids``
    as little-endian uint32 values. ``split_tails`` also splits tails at half the capacity, so any two tail pieces
    fit in one sequence. Disabling it gives fewer splits at the cost of a few percent of padding.

    A null or empty text yields one piece containing only ``end_id``. Rows are processed independently, so a
    document repeated in a data mix is packed once per occurrence.
    """
    split_batch = partial(_split_batch, vocabulary, capacity, end_id, split_tails)
    texts = docs.select(doc_id(), valid_utf8_text())
    return map_slices(
        texts,
        lambda part: split_batch(part).columns,
        _PIECE_SCHEMA,
        ENCODING_SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_run: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. ``length`` must not exceed ``capacity``.

    Existing columns with those two names are replaced; all others pass through. Sequence ids increase with
    partition order but are not consecutive. They depend on each partition's rows and row order, so task retries
    are deterministic when reading a stored table. Write shuffled input to storage first.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    nested = pieces.drop(*placement_schema.names).select(
        struct("*").alias("piece"), "length"
    )
    schema = StructType([*nested.schema, *placement_schema])
    packed = nested.mapInArrow(
        lambda batches: _assign_sequences(
            capacity, pieces_per_run, partition_id_range(), batches
        ),
        schema,
    )
    return packed.select("piece.*", *placement_schema.names)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    split_tails: bool = True,
) -> DataFrame:
    """Fuse ``tokenize_and_split`` and ``pack_pieces`` to avoid passing token ids between two Python workers per task.

    If ``docs`` is a direct file scan, sequence ids increase by file name and row order, however Spark assigns files
    to tasks, and no sequence spans two files. This preserves the order of a table that was written sorted.
    """
    split_batch = partial(_split_batch, vocabulary, capacity, end_id, split_tails)
    split_index = FileSplitIndex.of(docs)

    def split_and_pack(batches: Batches) -> Batches:
        for available_ids, text_slices in split_index.divide(
            iter_text_slices(batches, ENCODING_SLICE_BYTES)
        ):
            yield from _assign_sequences(
                capacity, PIECES_PER_BATCH, available_ids, map(split_batch, text_slices)
            )

    texts = docs.select(doc_id(), valid_utf8_text(), *split_index.columns())
    return texts.mapInArrow(split_and_pack, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``pieces`` and ``ids`` (little-endian uint32).

    Sequences are padded to ``capacity`` unless their length is a power of two, which a trainer can batch as is.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
        rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _split_batch(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    split_tails: bool,
    part: pa.RecordBatch,
) -> pa.RecordBatch:
    token_ids, token_counts = vocabulary.encode(part.column("text"))
    token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
        "<u4", copy=False
    )
    doc_tokens = token_counts + 1
    (n_full, tail_length), half_capacity = (
        np.divmod(doc_tokens, capacity),
        capacity // 2,
    )
    n_pieces = (
        n_full + (tail_length > 0) + (split_tails & (tail_length > half_capacity))
    )
    doc_idx = segment_ids(n_pieces)
    piece_idx = segment_positions(n_pieces)
    start = np.where(
        piece_idx > n_full[doc_idx],
        n_full[doc_idx] * capacity + half_capacity,
        piece_idx * capacity,
    )
    offsets = np.append(lengths_to_offsets(doc_tokens)[doc_idx] + start, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": part.column("doc_id").take(doc_idx),
            "start": start,
            "length": np.diff(offsets),
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(token_ids, offsets),
        }
    )


def _assign_sequences(
    capacity: int, pieces_per_run: int, available_ids: range, batches: Batches
) -> Batches:
    for batch in rebatch(batches, pieces_per_run):
        lengths = batch.column("length").to_numpy()
        sequences = _fill_sequences(lengths, capacity)
        if len(sequences) > len(available_ids):
            raise OverflowError(
                "a stretch of the input needs more sequence ids than are set aside for it"
            )
        order = np.concatenate(sequences)
        piece_counts = np.array([len(sequence) for sequence in sequences])
        starts = lengths_to_offsets(lengths[order])[:-1]
        offsets = starts - np.repeat(
            starts[lengths_to_offsets(piece_counts)[:-1]], piece_counts
        )
        sequence_ids = available_ids.start + segment_ids(piece_counts).astype(np.int64)
        yield batch.take(order).append_column(
            "sequence_id", sequence_ids
        ).append_column("offset", offsets)
        available_ids = available_ids[len(sequences) :]


def _fill_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Return the piece indices of each sequence, with sequences ordered by their first piece."""
    short_indices = np.flatnonzero(lengths != capacity)
    bins = [
        sorted(short_indices[items].tolist())
        for _, items in balance_within_capacity(
            lengths[short_indices].tolist(), capacity
        )
    ]
    return sorted(
        bins
        + [[piece_idx] for piece_idx in np.flatnonzero(lengths == capacity).tolist()]
    )
