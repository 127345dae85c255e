"""Join and batching utilities for grouped rows with potentially skewed keys."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyfit.frames import get_shuffle_partitions
from tallyfit.llm.arrays import run_start_mask
from tallyfit.operators.blocks import Batches

# Salting a group into splits with fewer rows than this has no benefit.
MIN_SPLIT_ROWS = 64
SPLITS_PER_PARTITION = 4


def salted_group_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: Column | str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per key and its row count in ``size_col``.

    The largest groups are salted with a hash of ``salt_by``, and their ``groups`` rows are replicated for each salt.
    Only the list of these hot keys is broadcast. It holds a few keys per shuffle partition, so an unsalted group
    fills at most a fraction of a partition. ``how`` must be inner or left.
    """
    limit = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    sizes = (
        groups.select(*keys, size_col)
        .toDF(*keys, "_size")
        .filter(col("_size") > MIN_SPLIT_ROWS)
    )
    n_splits = least(ceil(col("_size") / MIN_SPLIT_ROWS), lit(limit)).alias("_parts")
    hot_keys = broadcast(
        sizes.orderBy(desc("_size"), *keys).limit(limit).select(*keys, n_splits)
    )

    n_salts = coalesce("_parts", lit(1))
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_part", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = groups.join(hot_keys, list(keys), "left").withColumn(
        "_part", explode_range(n_salts)
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``; ``count`` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), count - 1))


class KeyRun(NamedTuple):
    """Consecutive rows within one batch that share the same key."""

    key: tuple[int, ...]
    rows: pa.RecordBatch


def iter_key_runs(batches: Batches, *keys: str) -> Iterator[KeyRun]:
    """Split batches wherever any of the integer columns ``keys`` changes value."""
    for batch in batches:
        columns = [batch.column(key).to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in columns], axis=0)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield KeyRun(tuple(column[start] for column in columns), batch[start:stop])


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by the integer column ``key``."""
    for _, runs in groupby(iter_key_runs(batches, key), key=lambda run: run.key):
        yield pa.concat_batches([run.rows for run in runs])


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup rows into batches of ``batch_size``, merging the remainder into the last to avoid a small batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * batch_size:
            rows = pa.concat_batches(buffer)
            yield rows[:batch_size]
            buffer = [rows[batch_size:]]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)
