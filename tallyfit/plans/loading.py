"""Queries for loading and validating input files."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.frames import union_all
from tallyfit.operators.ordering import top_n_rows
from tallyfit.plans.inputs import (
    labelled_page_lines,
    rating_lines,
    title_lines,
    unlabelled_page_lines,
)
from tallyfit.sources.quarantine import add_to_quarantine, read_quarantine
from tallyfit.sources.titles import get_latest_titles
from tallyfit.storage import scratch_path

_DELIMITED_INPUTS = (
    rating_lines,
    title_lines,
    labelled_page_lines,
    unlabelled_page_lines,
)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load typed ratings from the rating files. Malformed lines go to a quarantine table."""
    return rating_lines(spark, tables_dir).load(scratch_path(spark, "quarantine"))


def read_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest title for each movie. Malformed lines go to a quarantine table."""
    return get_latest_titles(
        title_lines(spark, tables_dir).load(scratch_path(spark, "quarantine"))
    )


def read_labelled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and clean the labelled pages. Malformed lines go to a quarantine table."""
    return labelled_page_lines(spark, tables_dir).load(
        scratch_path(spark, "quarantine")
    )


def read_unlabelled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and clean the unlabelled pages. Malformed lines go to a quarantine table."""
    return unlabelled_page_lines(spark, tables_dir).load(
        scratch_path(spark, "quarantine")
    )


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all delimited inputs and return the quarantine table."""
    quarantine_path = scratch_path(spark, "quarantine")
    rejects = union_all(
        read_lines(spark, tables_dir).rejects() for read_lines in _DELIMITED_INPUTS
    )
    add_to_quarantine(rejects, quarantine_path)
    return read_quarantine(spark, quarantine_path)


def input_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines, headers, records and rejects per input file, for load reconciliation."""
    return union_all(
        read_lines(spark, tables_dir).file_counts() for read_lines in _DELIMITED_INPUTS
    )


def first_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first 20 unlabelled pages in ingestion order, for a spot check."""
    pages = (
        unlabelled_page_lines(spark, tables_dir)
        .records()
        .select("line_id", "url", "category")
    )
    return top_n_rows(pages, ["line_id"], n=20, numbered_as="position")
