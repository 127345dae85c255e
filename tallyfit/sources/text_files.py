"""Readers that load text files into DataFrames with one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    decode,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    try_validate_utf8,
    when,
)

UTF8 = "UTF-8"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` as ``file_name, line``. Invalid bytes are replaced with U+FFFD."""
    return spark.read.text(path).select(
        "_metadata.file_name", make_valid_utf8("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = UTF8
) -> DataFrame:
    """Read the files at ``path`` as ``line_id, file_name, line_no, line``.

    ``line_no`` starts at 1 in each file, and ``line_id`` runs from 1 across all files in name order.
    ``line`` is null if it cannot be decoded. Large files are still read in parallel: lines are numbered
    within each input split, and a second scan counts the lines per split to compute cumulative offsets. The
    offsets table has one row per split, like the list Spark uses to plan the scan, so it is safe to broadcast.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_length"),
        monotonically_increasing_id().alias("row"),
        _decoded(col("value"), encoding).alias("line"),
    )
    split_keys = ["file_name", "split_start", "split_length"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    splits_df = splits_df.withColumns(
        {
            "last_line_id": F.sum("n_lines").over(
                Window.orderBy("file_name", "split_start")
            ),
            "last_line_no": F.sum("n_lines").over(
                Window.partitionBy("file_name").orderBy("split_start")
            ),
        }
    )
    raw_offset = col("last_row") - col("row")
    offset_from_end = when(
        raw_offset.between(0, col("n_lines") - 1), raw_offset
    ).otherwise(
        raise_error(
            "two scans cut the same files differently; set spark.sql.files.minPartitionNum"
        )
    )
    return lines_df.join(broadcast(splits_df), split_keys, "left").select(
        (col("last_line_id") - offset_from_end).alias("line_id"),
        "file_name",
        (col("last_line_no") - offset_from_end).alias("line_no"),
        "line",
    )


def _decoded(raw: Column, encoding: str) -> Column:
    if encoding.upper() == UTF8:
        return try_validate_utf8(raw)
    return decode(raw.cast("binary"), encoding)
