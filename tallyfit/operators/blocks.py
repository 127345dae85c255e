"""Utilities for storing rows as NumPy blocks, for algorithms that make many passes over the same data.

A block is an array or a plain tuple of arrays, serialized as one binary value in a DataFrame. Spark
partitions, caches, shuffles and recomputes blocks like any other rows, but each pass costs only one
memory copy and a few matrix products instead of a conversion per value.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

BLOCK_SCHEMA = StructType().add("block", BinaryType())

# Maximum number of partial sums combined by a single task or the driver.
FAN_IN = 128

Batches = Iterator[pa.RecordBatch]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix, with shape ``(0, width)`` if empty."""
    if not len(vectors):
        return np.empty((0, width))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), len(vectors[0]))
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def serialize_block(block: Any, **keys: np.generic) -> pa.RecordBatch:
    """Serialize ``block`` into a single-row record batch, with any key columns first."""
    row = {**keys, "block": pickle.dumps(block, pickle.HIGHEST_PROTOCOL)}
    return pa.record_batch({name: [value] for name, value in row.items()})


def deserialize_blocks(batches: Batches) -> Iterator[Any]:
    """Yield the deserialized blocks from rows created by ``serialize_block``."""
    for batch in batches:
        for payload in batch.column("block"):
            yield pickle.loads(payload.as_buffer())


def collect_blocks(results: DataFrame) -> list[Any]:
    """Collect blocks to the driver in partition order. Only use this on DataFrames known to be small."""
    return [pickle.loads(row.block) for row in results.collect()]


def sum_over_blocks(
    blocks: DataFrame, n_tasks: int, map_func: Callable[[Any], np.ndarray]
) -> np.ndarray:
    """Sum ``map_func(block)`` over a DataFrame of blocks with ``n_tasks`` partitions.

    Uses tree aggregation so that neither the driver nor any task receives more than ``FAN_IN`` partial sums.
    """
    partial_sums = blocks.mapInArrow(_make_partition_aggregator(map_func), BLOCK_SCHEMA)
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        partial_sums = partial_sums.repartition(n_tasks).mapInArrow(
            _make_partition_aggregator(np.asarray), BLOCK_SCHEMA
        )
    return sum(collect_blocks(partial_sums))


def _make_partition_aggregator(map_func: Callable[[Any], np.ndarray]) -> Callable:
    def sum_partition(batches: Batches) -> Batches:
        total = sum(map_func(block) for block in deserialize_blocks(batches))
        if isinstance(total, np.ndarray):
            yield serialize_block(total)

    return sum_partition
