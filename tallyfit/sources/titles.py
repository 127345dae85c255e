"""Parser for movie title files: pipe-delimited movie id and title, with no header. Extra fields are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, max_by, size, when

from tallyfit.frames import with_columns_evaluated_once
from tallyfit.functions.fields import drop_trailing_fields, split_fields, to_integer
from tallyfit.sources.parsed import RECORD, ParsedLines, is_blank
from tallyfit.sources.text_files import UTF8, read_numbered_lines

SEPARATOR = "|"


def parse_titles(lines_df: DataFrame) -> ParsedLines:
    """Parse numbered lines into ``movie_id, title``. Duplicate movie ids are kept."""
    line, fields = col("line"), col("fields")
    split_df = with_columns_evaluated_once(
        lines_df, fields=split_fields(drop_trailing_fields(line, SEPARATOR), SEPARATOR)
    )
    typed_df = split_df.withColumns(
        {"movie_id": to_integer(get(fields, 0)), "title": get(fields, 1)}
    )
    status = (
        when(is_blank(line), "blank")
        .when(size(fields) < 2, "field_count")
        .when(isnull("movie_id"), "bad_id")
        .otherwise(RECORD)
    )
    return ParsedLines(
        "title_lines", typed_df.withColumn("status", status), ("movie_id", "title")
    )


def get_latest_titles(titles_df: DataFrame) -> DataFrame:
    """Deduplicate on ``movie_id``, keeping the title with the highest ``line_id``."""
    return titles_df.groupBy("movie_id").agg(max_by("title", "line_id").alias("title"))


def read_title_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    encoding: str = UTF8,
) -> DataFrame:
    """Read movie titles from a file or directory. See ``ParsedLines.load`` for ``quarantine_path`` and ``strict``."""
    return get_latest_titles(
        parse_titles(read_numbered_lines(spark, path, encoding)).load(
            quarantine_path, strict
        )
    )
