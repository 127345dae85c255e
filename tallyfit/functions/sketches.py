"""Fixed-size, mergeable sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hll_sketch_agg,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14

TASKS_PER_MERGE = 512


def hll_sketch(column: str, *other_columns: str) -> Column:
    """Build a HyperLogLog sketch of the column value combinations, skipping rows where ``column`` is null.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column, *other_columns)), _REGISTER_BITS
    )


def merge_group() -> Column:
    """Return a grouping key shared by the rows of ``TASKS_PER_MERGE`` consecutive partitions.

    Merging by this key first gives a tree aggregation, so no single task merges all of a large table's sketches.
    """
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
