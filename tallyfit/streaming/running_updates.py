"""Per-interval history of running word totals and top words.

Results are reported per interval of ``ts``, not per micro-batch: a batch may span many intervals or part of one.
Totals are kept in streaming state, so a batch reads and writes only the words it contains.
"""

import logging
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.frames import cached
from tallyfit.functions.intervals import interval_start
from tallyfit.functions.text import words_of
from tallyfit.operators.blocks import Batches
from tallyfit.operators.words import count_words, top_words
from tallyfit.sources.output_tables import BatchTable, UpsertTable
from tallyfit.streaming.job import BATCH_SECONDS, StreamJob, materialize_batch

log = logging.getLogger(__name__)


class RunningUpdates(StreamJob):
    """Appends each change to a word's total to the table ``updates`` and upserts it into the table ``totals``.

    Rows in ``updates`` hold the total as of their batch; ``result`` also accounts for out-of-order lines.
    A row with a null word marks an interval whose lines contained no words.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: int = BATCH_SECONDS):
        super().__init__(spark, folder)
        self.interval = interval
        self.totals = UpsertTable(
            spark, f"{folder}/totals", "word string, total bigint", key="word"
        )
        self.updates = BatchTable(
            spark,
            f"{folder}/updates",
            "batch_start timestamp, word string, added bigint, total bigint",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        occurrences_df = stream_df.select(
            interval_start(col("ts"), self.interval).alias("batch_start"),
            explode_outer(words_of(col("line"))).alias("word"),
            lit(1).alias("added"),
        )
        changed_totals_df = count_words(stream_df).withColumnRenamed("count", "total")
        combined_df = occurrences_df.unionByName(
            changed_totals_df, allowMissingColumns=True
        )
        return {
            "updates": combined_df.writeStream.outputMode("update").foreachBatch(
                self._process
            )
        }

    def result(self) -> DataFrame:
        """Return the occurrences ``added`` and the end-of-interval ``total`` for each interval and word."""
        grouped_updates = (
            self.updates.read().filter(isnotnull("word")).groupBy("batch_start", "word")
        )
        running_total = F.sum("added").over(
            Window.partitionBy("word").orderBy("batch_start")
        )
        return grouped_updates.agg(F.sum("added").alias("added")).withColumn(
            "total", running_total
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_by_interval_and_word(batch_df)) as changes_df:
            if self.totals.has(batch_id):
                materialize_batch(changes_df)
            self.totals.upsert(
                changes_df.filter(isnotnull("total")).select("word", "total"), batch_id
            )
            updates_df = changes_df.withColumn("total", _total_at_interval()).filter(
                isnotnull("added")
            )
            self.updates.append(updates_df, batch_id)


class RunningTopWords(RunningUpdates):
    """Also appends the top ``n`` words by running total after each interval to the table ``previews``.

    Totals only increase, so a word can enter the top ``n`` only in an interval where it also ranks in the top
    ``n`` of the changed words. A distributed step reduces each interval to those few candidates, and a single
    sequential pass over them updates the ranking. Each batch recomputes the rankings from its earliest interval
    onward, looking back only as far as its out-of-order lines require.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: int = BATCH_SECONDS,
        n: int = 10,
    ):
        super().__init__(spark, folder, interval)
        self.n = n
        self.previews = BatchTable(
            spark,
            f"{folder}/previews",
            "batch_end timestamp, rank int, word string, count bigint",
        )

    def result(self) -> DataFrame:
        """Return the latest ranking for each interval as ``batch_end, rank, word, count``."""
        latest = max_by(struct("word", "count"), "batch_id").alias("leader")
        return (
            self.previews.read()
            .groupBy("batch_end", "rank")
            .agg(latest)
            .select("batch_end", "rank", "leader.*")
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._process(batch_df, batch_id)
        start = unix_seconds("batch_start")
        min_start = (
            self.updates.read_batches(batch_id, batch_id).agg(F.min(start)).first()[0]
        )
        if min_start is None or self.previews.has(batch_id):
            return

        from_batch_id = self._batch_that_ends_by(min_start, batch_id)
        prior_rankings_df = self.previews.read_batches(
            from_batch_id, batch_id - 1
        ).filter(unix_seconds("batch_end") <= min_start)
        changes_df = _aggregate_by_interval_and_word(
            self.updates.read_batches(from_batch_id, batch_id)
        )
        totals_df = changes_df.withColumn("count", _total_at_interval()).filter(
            start >= min_start
        )
        rankings_df = (
            top_words(totals_df.withColumn("end", start + self.interval), "end", self.n)
            .repartition(1)
            .sortWithinPartitions("end")
            .mapInArrow(
                partial(_accumulate_top_words, self._newest(prior_rankings_df), self.n),
                "end long, rank long, word string, count long",
            )
            .select(
                timestamp_seconds("end").alias("batch_end"),
                col("rank").cast("int"),
                "word",
                "count",
            )
        )
        self.previews.append(rankings_df, batch_id)
        if log.isEnabledFor(logging.INFO):
            top_counts = self._newest(self.previews.read_batches(batch_id, batch_id))
            log.info(
                "after batch %d: %s",
                batch_id,
                " ".join(f"({word},{count})" for word, count in top_counts.items()),
            )

    def _batch_that_ends_by(self, cutoff_seconds: int, batch_id: int) -> int:
        """Return an earlier batch ID up to which all lines precede ``cutoff_seconds``, or 0 if none is found."""
        lookback = 1
        while (candidate_id := batch_id - lookback) > 0:
            max_end = (
                self.previews.read_batches(candidate_id, candidate_id)
                .agg(F.max(unix_seconds("batch_end")))
                .first()[0]
            )
            if max_end is not None and max_end <= cutoff_seconds:
                return candidate_id
            lookback *= 2
        return 0

    def _newest(self, previews_df: DataFrame) -> dict[str, int]:
        """Return the latest ranking for the last interval as a word-to-count mapping."""
        rows = previews_df.orderBy(desc("batch_end"), desc("batch_id"), "rank").take(
            self.n
        )
        latest_rows = (
            row
            for row in rows
            if (row.batch_end, row.batch_id) == (rows[0].batch_end, rows[0].batch_id)
        )
        return {row.word: row["count"] for row in latest_rows}


def _aggregate_by_interval_and_word(changes_df: DataFrame) -> DataFrame:
    return changes_df.groupBy("batch_start", "word").agg(
        F.sum("added").alias("added"), F.max("total").alias("total")
    )


def _total_at_interval() -> Column:
    """Return a word's total as of each interval: its current (maximum) total minus the counts of later intervals."""
    word_window = Window.partitionBy("word").orderBy(desc("batch_start"))
    current_total = F.max("total").over(
        word_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return current_total - zeroifnull(
        F.sum("added").over(word_window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _accumulate_top_words(leaders: dict[str, int], n: int, batches: Batches) -> Batches:
    """Yield the top ``n`` words after each interval, starting from the ranking in ``leaders``.

    ``batches`` holds each interval's candidate words and must be sorted by ``end``.
    """
    candidates = (row for batch in batches for row in batch.to_pylist())
    for end, rows in groupby(candidates, key=itemgetter("end")):
        totals = leaders | {
            row["word"]: row["count"] for row in rows if row["word"] is not None
        }
        leaders = dict(
            sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:n]
        )
        if leaders:
            ranked_words = enumerate(leaders.items(), start=1)
            yield pa.RecordBatch.from_pylist(
                [
                    {"end": end, "rank": rank, "word": word, "count": count}
                    for rank, (word, count) in ranked_words
                ]
            )
