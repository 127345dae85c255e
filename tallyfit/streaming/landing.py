"""Streaming job that lands a live feed in durable storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.intervals import interval_start
from tallyfit.sources.output_tables import BatchTable
from tallyfit.streaming.job import BATCH_SECONDS, StreamJob

_SCHEMA = "arrival_id bigint, batch_start timestamp, ts timestamp, sender string, sent_at timestamp, line string"


class LandingJob(StreamJob):
    """Appends each raw feed row to the ``lines`` table exactly once, with the start of its arrival interval.

    The table can be read back as a stream, which makes any feed replayable.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval_seconds: int = BATCH_SECONDS
    ):
        super().__init__(spark, folder)
        self.interval = interval_seconds
        self.lines = BatchTable(spark, f"{folder}/lines", _SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        batch_start = interval_start(col("ts"), self.interval).alias("batch_start")
        landing_df = stream_df.select(
            "arrival_id", batch_start, "ts", "sender", "sent_at", "line"
        )
        return {"lines": landing_df.writeStream.foreachBatch(self.lines.append)}

    def result(self) -> DataFrame:
        return self.lines.read().drop("batch_id")
