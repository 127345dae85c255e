"""Word counts saved as text: one ``(word,count)`` line per word, without quoting or escaping.

Each output directory also has a manifest of the batches merged into it, stored as empty marker files under
``_deliveries``, which Spark's readers ignore.
"""

from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    raise_error,
    substring,
    substring_index,
    when,
)

from tallyfit.storage import Location, new_folder

_MANIFEST_DIR = "_deliveries"
_MANIFEST_PREFIX = "merged-"


def write_counts(
    counts_df: DataFrame, path: str, batch_names: Iterable[str] = ()
) -> None:
    """Write ``word, count`` rows and a manifest of the batches they include to a new directory.

    If the directory exists, raise ``FileExistsError`` and leave it untouched. Any other error propagates
    unchanged.
    """
    lines_df = counts_df.select(
        concat(lit("("), "word", lit(","), col("count").cast("string"), lit(")"))
    )
    with new_folder(Location(counts_df.sparkSession, path)) as staging_dir:
        lines_df.write.text(str(staging_dir))
        for batch_name in batch_names:
            (
                staging_dir
                / _MANIFEST_DIR
                / (_MANIFEST_PREFIX + quote(batch_name, safe=""))
            ).touch()


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved counts as ``word, count``. A malformed line fails the query.

    Lines are split on the last comma, so words may contain commas and parentheses.
    """
    line = col("value")
    last_field = substring_index(line, ",", -1)
    count = when(
        line.startswith("(") & last_field.rlike(r"\A[0-9]++\)\z"),
        left(last_field, length(last_field) - 1).cast("bigint"),
    ).otherwise(raise_error(concat(lit("not a (word,count) line: "), line)))
    word = substring(line, 2, length(line) - length(last_field) - 2)
    return spark.read.text(path).select(word.alias("word"), count.alias("count"))


def read_merged_deliveries(spark: SparkSession, path: str) -> set[str]:
    """Return the names of the batches already merged into the counts at ``path``."""
    marker_files = (Location(spark, path) / _MANIFEST_DIR).names()
    return {
        unquote(file_name.removeprefix(_MANIFEST_PREFIX)) for file_name in marker_files
    }
