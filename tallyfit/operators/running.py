"""Ordered running totals that avoid a window over an entire table or group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tallyfit.storage import checkpointed


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the column's inclusive running total as ``name``.

    Also adds the group total as ``all_<column>``. ``order_by`` must be unique within each group
    defined by the ``by`` columns.

    Rows are range-partitioned evenly, regardless of group sizes. Each partition computes local running totals
    and adds the sum of the preceding partitions, from an offset table with one row per partition and group.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitions.
    key_exprs = {
        "group_key": struct(*by) if by else lit(0),
        "range_no": spark_partition_id(),
    }
    partitioned_df = checkpointed(
        df.repartitionByRange(*by, *order_by).withColumns(key_exprs)
    )
    range_key = list(key_exprs)

    group_window = Window.partitionBy("group_key")
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums_df = partitioned_df.groupBy(*range_key).agg(
        *(F.sum(column).alias(column) for column in totals.values())
    )
    offsets_df = range_sums_df.select(
        *range_key,
        *(
            coalesce(F.sum(column).over(preceding_window), lit(0)).alias(name)
            for name, column in totals.items()
        ),
        *(
            F.sum(column).over(group_window).alias(f"all_{column}")
            for column in totals.values()
        ),
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(column).over(running_window)
        for name, column in totals.items()
    }
    return (
        partitioned_df.join(offsets_df.hint("shuffle_hash"), range_key)
        .withColumns(running_totals)
        .drop(*range_key)
    )
