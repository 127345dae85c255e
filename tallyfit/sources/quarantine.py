"""Quarantine table for rejected lines, stored as Parquet and partitioned by source."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfit.frames import create_local_df
from tallyfit.storage import Location

log = logging.getLogger(__name__)

SCHEMA = "source string, line_id bigint, file_name string, line_no bigint, line string, reason string"

# Deduplicate on location and content, because line ids shift when files are added to a directory.
_DEDUP_KEYS = ("source", "file_name", "line_no", "line")


def add_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append the rejected lines that are not already quarantined, so reruns are idempotent."""
    if _has_partitions(rejected_df.sparkSession, path):
        existing_df = read_quarantine(rejected_df.sparkSession, path)
        rejected_df = rejected_df.join(
            existing_df,
            [rejected_df[c].eqNullSafe(existing_df[c]) for c in _DEDUP_KEYS],
            "left_anti",
        )
    rejected_df.hint("rebalance").write.mode("append").partitionBy("source").parquet(
        path
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d malformed lines are set aside in %s",
            read_quarantine(rejected_df.sparkSession, path).count(),
            path,
        )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read all quarantined lines, returning an empty DataFrame if there are none."""
    empty_df = create_local_df(spark, [], SCHEMA)
    if not _has_partitions(spark, path):
        return empty_df
    return spark.read.schema(SCHEMA).parquet(path).select(empty_df.columns)


def _has_partitions(spark: SparkSession, path: str) -> bool:
    return any(name.startswith("source=") for name in Location(spark, path).names())
