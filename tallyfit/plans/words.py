"""Word count queries over stored text."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.jobs.word_count import merge_batch_counts
from tallyfit.operators import words
from tallyfit.sources.saved_counts import write_counts
from tallyfit.sources.tables import read_table, read_text_table
from tallyfit.storage import scratch_path


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each document into numbered lines, regardless of its line ending style."""
    return words.split_into_lines(read_table(spark, tables_dir, "documents"), "doc_id")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize the text lines into one row per word, with its position in the line."""
    return words.tokenize(
        read_text_table(spark, tables_dir, "text_lines").select("line_id", "line")
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each word in the text lines."""
    return words.count_words(read_text_table(spark, tables_dir, "text_lines"))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each word in a corpus of multi-line documents."""
    return words.count_words(
        words.split_into_lines(read_text_table(spark, tables_dir, "documents"))
    )


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most frequent words in each text file."""
    counts_df = words.count_words(
        read_text_table(spark, tables_dir, "text_lines"), "file_name"
    )
    return words.top_words(counts_df, "file_name", n=10)


def word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the word counts of the text lines, then merge in the feed as an incremental batch."""
    saved_path = scratch_path(spark, "saved-counts")
    write_counts(word_count(spark, tables_dir), saved_path)
    batch_df = read_table(spark, tables_dir, "feed_lines").select("arrival_id", "line")
    return merge_batch_counts(
        batch_df, saved_path, scratch_path(spark, "merged-counts")
    )


def approx_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct word counts, per file and overall."""
    return words.estimate_vocabulary(
        read_table(spark, tables_dir, "text_lines"), "file_name"
    )


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the words that account for at least 0.1% of the text, with approximate counts."""
    return words.estimate_frequent_words(
        read_text_table(spark, tables_dir, "text_lines"), share=0.001
    )
