"""Word counts in tumbling and sliding time windows.

Counts are additive, so each batch appends partial counts that are summed on read. No window state is kept, and late
or out-of-order rows are still counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.intervals import MICROS_PER_SECOND, trailing_window
from tallyfit.operators.words import count_words
from tallyfit.sources.output_tables import BatchTable
from tallyfit.sources.tables import FEED_SCHEMA
from tallyfit.streaming.job import StreamJob

# Default window duration and slide interval.
WINDOW_SECONDS = 18
SLIDE_SECONDS = 12

_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"


class WindowCount(StreamJob):
    """Counts words by arrival time ``ts`` in windows of ``length`` seconds that end every ``slide`` seconds.

    Each batch appends its partial counts per window to the table ``counts``, so open windows are visible too.
    """

    time_column = "ts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
    ):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        self.counts = BatchTable(spark, f"{folder}/counts", _SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": stream_df.select(
                self.time_column, "line"
            ).writeStream.foreachBatch(self._append)
        }

    def result(self) -> DataFrame:
        """Return the total count for each window and word."""
        return (
            self.counts.read()
            .groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").alias("count"))
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        window = trailing_window(col(self.time_column), self.length, self.slide)
        windowed_df = (
            batch_df.select(window, "line")
            .select("window.*", "line")
            .toDF("window_start", "window_end", "line")
        )
        self.counts.append(
            count_words(windowed_df, "window_start", "window_end"), batch_id
        )


class EventTimeWindowCount(WindowCount):
    """Counts words in event-time windows, for rows whose ``sent_at`` is within ``tolerance`` seconds of ``ts``.

    All other rows are quarantined in the table ``set_aside`` with a rejection reason.
    """

    time_column = "sent_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
        tolerance: int = 30,
    ):
        super().__init__(spark, folder, length, slide)
        self.tolerance = tolerance
        self.set_aside = BatchTable(
            spark, f"{folder}/set_aside", f"{FEED_SCHEMA}, reason string"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay = unix_micros("ts") - unix_micros("sent_at")
        max_delay = self.tolerance * MICROS_PER_SECOND
        reject_reason = (
            when(delay.isNull(), "no_sending_time")
            .when(delay > max_delay, "late")
            .when(delay < -max_delay, "clock_ahead")
        )
        rejected_df = stream_df.withColumn("reason", reject_reason).filter(
            isnotnull("reason")
        )
        return {
            **super().writers(stream_df.filter(reject_reason.isNull())),
            "set_aside": rejected_df.writeStream.foreachBatch(self.set_aside.append),
        }
