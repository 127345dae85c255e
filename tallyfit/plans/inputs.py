"""Readers that parse and clean the input tables, shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.factor_model import FactorModel
from tallyfit.operators.ratings import filter_valid_ratings
from tallyfit.sources.pages import parse_pages
from tallyfit.sources.parsed import ParsedLines
from tallyfit.sources.ratings import parse_ratings
from tallyfit.sources.tables import read_table, read_text_table
from tallyfit.sources.titles import get_latest_titles, parse_titles


def rating_lines(spark: SparkSession, tables_dir: str) -> ParsedLines:
    """Parse and validate every line of the rating files."""
    return parse_ratings(read_text_table(spark, tables_dir, "rating_lines"))


def title_lines(spark: SparkSession, tables_dir: str) -> ParsedLines:
    """Parse and validate every line of the movie title files."""
    return parse_titles(read_table(spark, tables_dir, "title_lines"))


def labelled_page_lines(spark: SparkSession, tables_dir: str) -> ParsedLines:
    """Parse and validate every line of the labelled page files."""
    return parse_pages(
        read_text_table(spark, tables_dir, "labelled_page_lines"), labelled=True
    )


def unlabelled_page_lines(spark: SparkSession, tables_dir: str) -> ParsedLines:
    """Parse and validate every line of the unlabelled page files."""
    return parse_pages(
        read_text_table(spark, tables_dir, "unlabelled_page_lines"), labelled=False
    )


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest title for each movie."""
    return get_latest_titles(title_lines(spark, tables_dir).records())


def labelled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid labelled pages, parsed lazily on read."""
    return labelled_page_lines(spark, tables_dir).records()


def new_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid unlabelled pages, parsed lazily on read."""
    return unlabelled_page_lines(spark, tables_dir).records()


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid rows of the rating history."""
    return filter_valid_ratings(read_table(spark, tables_dir, "ratings"))


def stored_model(spark: SparkSession, tables_dir: str) -> FactorModel:
    """Load the factor model used by the scoring queries."""
    user_factors, movie_factors = (
        read_table(spark, tables_dir, name)
        for name in ("user_factors", "movie_factors")
    )
    return FactorModel.from_tables(user_factors, movie_factors)
