"""Queries that run the streaming jobs over stored tables.

Each query streams its table's files in bounded micro-batches, stops after the first batch, restarts from the
checkpoint, and returns the job's final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.plans.classifiers import default_logistic_classifier
from tallyfit.plans.inputs import stored_model
from tallyfit.storage import scratch_path
from tallyfit.streaming.job import BATCH_SECONDS, StreamJob
from tallyfit.streaming.landing import LandingJob
from tallyfit.streaming.running_counts import MessageWordCount, RunningWordCount
from tallyfit.streaming.running_updates import RunningTopWords, RunningUpdates
from tallyfit.streaming.scoring import ClassifyPages, RatingErrorMonitor
from tallyfit.streaming.sources import replay
from tallyfit.streaming.window_counts import EventTimeWindowCount, WindowCount


def stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final running total for each word in the feed."""
    return _replay_feed(
        tables_dir, RunningWordCount(spark, scratch_path(spark, "running-count"))
    )


def stream_count_without_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final word counts after deduplicating resent lines."""
    return _replay_feed(
        tables_dir, MessageWordCount(spark, scratch_path(spark, "message-count"))
    )


def stream_land_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed in durable storage and return each row with the start of its arrival interval."""
    return _replay_feed(tables_dir, LandingJob(spark, scratch_path(spark, "landing")))


def stream_batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words by arrival time in 6-second tumbling windows."""
    job = WindowCount(
        spark,
        scratch_path(spark, "interval-count"),
        length=BATCH_SECONDS,
        slide=BATCH_SECONDS,
    )
    return _replay_feed(tables_dir, job).select(
        col("window_start").alias("batch_start"), "word", "count"
    )


def stream_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words by arrival time in 18-second windows that slide every 12 seconds."""
    return _replay_feed(
        tables_dir, WindowCount(spark, scratch_path(spark, "window-count"))
    )


def stream_late_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words in sliding event-time windows, using only lines sent within 30 seconds of their arrival."""
    return _replay_feed(
        tables_dir,
        EventTimeWindowCount(spark, scratch_path(spark, "sending-time-count")),
    )


def stream_running_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the updates to each word's running total, per interval."""
    return _replay_feed(
        tables_dir, RunningUpdates(spark, scratch_path(spark, "running-updates"))
    )


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten words by running total after each interval."""
    return _replay_feed(
        tables_dir, RunningTopWords(spark, scratch_path(spark, "leading-words"))
    )


def stream_rating_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored model's daily prediction error on the incoming ratings."""
    job = RatingErrorMonitor(
        spark, scratch_path(spark, "rating-error"), stored_model(spark, tables_dir)
    )
    return replay(job, tables_dir, "ratings")


def stream_classify_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each incoming page with a logistic regression model fitted before the stream starts."""
    job = ClassifyPages(
        spark,
        scratch_path(spark, "classified"),
        default_logistic_classifier(spark, tables_dir),
    )
    return replay(job, tables_dir, "unlabelled_page_lines")


def _replay_feed(tables_dir: str, job: StreamJob) -> DataFrame:
    return replay(job, tables_dir, "feed_lines")
