"""Schemas and readers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.frames import repartition_if_small

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
FEED_SCHEMA = (
    "arrival_id bigint, ts timestamp, sender string, sent_at timestamp, line string"
)
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"

SCHEMAS = {
    "text_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "title_lines": LINES_SCHEMA,
    "labelled_page_lines": LINES_SCHEMA,
    "unlabelled_page_lines": LINES_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning a small one on its unique first column so parsing uses all cores."""
    df = read_table(spark, tables_dir, name)
    return repartition_if_small(df, df.columns[0])
