"""Detect hot keys that would cause data skew in a shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    rand,
    when,
)

from tallyfit.functions.sampling import deterministic_uniform

# A key is hot if the sample suggests it would fill half a partition. This only affects partitioning, never results.
SAMPLE_FRACTION = 0.01


def estimate_hot_key_fractions(
    df: DataFrame, hashed_key: Column, n_partitions: int
) -> dict[int, float]:
    """Map each value of ``hashed_key`` that is hot for ``n_partitions`` to its estimated fraction of the rows."""
    max_keys = 2 * n_partitions
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(hashed_key.alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count")).take(max_keys + 1))
    n_sampled = top_counts.pop(None, 0)
    return {
        key: n / n_sampled for key, n in top_counts.items() if n * max_keys >= n_sampled
    }


class RowEstimate(NamedTuple):
    """Estimated row counts of a DataFrame: total, distinct, and per hot key."""

    n_rows: int
    n_distinct: int
    hot_keys: dict[int, int]


def estimate_rows(
    df: DataFrame, key: str, hot_rows: int, most_keys: int
) -> RowEstimate:
    """Estimate row counts in one pass, listing the top ``most_keys`` keys that have at least ``hot_rows`` rows."""
    uniform_hash = deterministic_uniform(0, *df.columns)
    samples = df.select(
        when(rand(seed=0) < SAMPLE_FRACTION, col(key)).alias("key"),
        when(uniform_hash < SAMPLE_FRACTION, uniform_hash).alias("value"),
    )
    counts = samples.groupBy("key").agg(
        count("*").alias("n_rows"), count_distinct("value").alias("n_values")
    )
    top_counts = counts.orderBy(isnotnull("key"), desc("n_rows")).take(1 + most_keys)
    if not top_counts:
        return RowEstimate(0, 0, {})

    # Rows outside the key sample (nearly all rows) have a null key, so their group sorts first.
    unsampled, *sampled = top_counts
    hot_keys = {
        row.key: round(row.n_rows / SAMPLE_FRACTION)
        for row in sampled
        if row.n_rows >= SAMPLE_FRACTION * hot_rows
    }
    return RowEstimate(
        round(unsampled.n_rows / (1 - SAMPLE_FRACTION)),
        round(unsampled.n_values / SAMPLE_FRACTION),
        hot_keys,
    )
