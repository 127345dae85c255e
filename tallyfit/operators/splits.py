"""Reproducible random train, validation and test splits.

Each row's split is derived from a hash of the seed and the row, so assignments are independent of
partitioning and row order, and are stable across task retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyfit.frames import get_parallelism
from tallyfit.functions.sampling import DEFAULT_SEED, deterministic_uniform
from tallyfit.operators.hot_keys import estimate_hot_key_fractions

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)

# Approximate maximum number of rows per partition when counting duplicates.
ROWS_PER_PART = 500_000

# Maximum number of copies of a hot row that a task generates in one chunk.
COPIES_PER_CHUNK = 10_000

Weights = tuple[float, float, float]


def split_by_key(
    rows: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add a ``split`` column to rows that have a unique ``key``. Requires no shuffle."""
    return rows.withColumn(
        "split", _assign_split(deterministic_uniform(seed, key), weights)
    )


def split_keyless(
    rows: DataFrame, seed: int = DEFAULT_SEED, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add a ``split`` column to rows that may contain exact duplicates.

    Hashing only the content would put all copies of a row in the same split, so a heavily duplicated row would
    skew the proportions. Duplicates are instead counted, exploded into numbered copies and assigned independently.

    Counting holds all of a task's distinct rows in memory, so rows are first repartitioned to bound partition size.
    Only hot rows, which would overload a partition, are pre-aggregated map-side. Eagerly runs a count and a sample.
    """
    split = _assign_split(
        deterministic_uniform(seed, "copy_no", *rows.columns), weights
    )
    n_partitions = max(math.ceil(rows.count() / ROWS_PER_PART), get_parallelism(rows))
    row_hash = xxhash64(*rows.columns)
    is_hot = row_hash.isin(
        list(estimate_hot_key_fractions(rows, row_hash, n_partitions))
    )

    zero = lit(0).cast("bigint")
    n_copies = col("n_copies")
    chunk_size = lit(COPIES_PER_CHUNK).cast("bigint")
    non_hot_df = _count_duplicates(
        rows.filter(~is_hot).repartition(n_partitions, *rows.columns)
    )
    hot_chunks_df = (
        _count_duplicates(rows.filter(is_hot))
        .withColumn("first_copy", explode(sequence(zero, n_copies - 1, chunk_size)))
        .withColumn("last_copy", least(col("first_copy") + chunk_size, n_copies) - 1)
        .repartition(n_partitions, *rows.columns, "first_copy")
    )
    chunks_df = non_hot_df.withColumns(
        {"first_copy": zero, "last_copy": n_copies - 1}
    ).unionByName(hot_chunks_df)
    exploded_df = chunks_df.withColumn(
        "copy_no", explode(sequence("first_copy", "last_copy"))
    )
    return exploded_df.select(*rows.columns, split.alias("split"))


def filter_splits(rows: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits, preserving duplicates."""
    return rows.filter(col("split").isin(*names))


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias("n_copies"))


def _assign_split(draw: Column, weights: Weights) -> Column:
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"split weights must not be negative or all zero: {weights}")
    train_frac, validation_frac, _ = (weight / sum(weights) for weight in weights)
    return (
        when(draw < train_frac, TRAIN)
        .when(draw < train_frac + validation_frac, VALIDATION)
        .otherwise(TEST)
    )
