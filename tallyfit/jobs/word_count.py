"""Jobs that count words in text files and incrementally update saved counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tallyfit.operators.words import merge_counts, diff_counts, count_words
from tallyfit.sources.saved_counts import (
    read_merged_deliveries,
    read_counts,
    write_counts,
)
from tallyfit.sources.text_files import read_lines

log = logging.getLogger(__name__)


def count_text_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count words in the files at ``input_path``, write the counts to a new directory and return them.

    Raises ``FileExistsError`` if ``output_path`` exists, so existing output is never overwritten.
    """
    write_counts(count_words(read_lines(spark, input_path)), output_path)
    return read_counts(spark, output_path)


def merge_batch_counts(
    lines: DataFrame, saved_path: str, output_path: str, name: str | None = None
) -> DataFrame:
    """Merge word counts from a batch of ``lines`` into saved counts, writing the totals to a new directory.

    Returns ``word, saved_count, added_count, count``. The merge is idempotent: a rerun leaves the
    output unchanged, and a batch already included in the saved counts is not added again.
    Batches are identified by ``name``, which defaults to a fingerprint of all their columns.
    """
    spark = lines.sparkSession
    name = name or _fingerprint(lines)
    saved_counts = read_counts(spark, saved_path)
    merged_batches = read_merged_deliveries(spark, saved_path)

    if read_merged_deliveries(spark, output_path) == merged_batches | {name}:
        log.info(
            "%s already holds the result of merging delivery %s", output_path, name
        )
    elif name in merged_batches:
        log.info("delivery %s is already part of %s", name, saved_path)
        write_counts(saved_counts, output_path, merged_batches)
    else:
        write_counts(
            merge_counts(saved_counts, count_words(lines)),
            output_path,
            merged_batches | {name},
        )
    return diff_counts(saved_counts, read_counts(spark, output_path))


def _fingerprint(frame: DataFrame) -> str:
    """Return an order-independent fingerprint of the DataFrame's rows."""
    n_rows, checksum = frame.agg(
        count("*"), F.sum(xxhash64(*frame.columns).cast("decimal(38)"))
    ).first()
    return f"{n_rows}-{int(checksum or 0) % 2**64:016x}"
