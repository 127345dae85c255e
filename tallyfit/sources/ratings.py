"""Parser for rating files: tab-separated user id, movie id and rating, with no header. Extra fields are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, size, when

from tallyfit.frames import with_columns_evaluated_once
from tallyfit.functions.fields import (
    drop_trailing_fields,
    is_finite,
    split_fields,
    to_integer,
    to_number,
)
from tallyfit.sources.parsed import RECORD, ParsedLines, is_blank
from tallyfit.sources.text_files import read_numbered_lines

SEPARATOR = "\t"


def parse_ratings(lines_df: DataFrame) -> ParsedLines:
    """Parse numbered lines into ``user_id, movie_id, rating``. Duplicates and out-of-range ratings are kept."""
    line, fields = col("line"), col("fields")
    split_df = with_columns_evaluated_once(
        lines_df, fields=split_fields(drop_trailing_fields(line, SEPARATOR), SEPARATOR)
    )
    typed_df = with_columns_evaluated_once(
        split_df,
        user_id=to_integer(get(fields, 0)),
        movie_id=to_integer(get(fields, 1)),
        rating=to_number(get(fields, 2)),
    )
    status = (
        when(is_blank(line), "blank")
        .when(size(fields) < 3, "field_count")
        .when(isnull("user_id") | isnull("movie_id"), "bad_id")
        .when(isnull("rating") | ~is_finite(col("rating")), "bad_number")
        .otherwise(RECORD)
    )
    return ParsedLines(
        "rating_lines",
        typed_df.withColumn("status", status),
        ("user_id", "movie_id", "rating"),
    )


def read_rating_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ratings from a file or directory. See ``ParsedLines.load`` for ``quarantine_path`` and ``strict``."""
    return parse_ratings(read_numbered_lines(spark, path)).load(quarantine_path, strict)
