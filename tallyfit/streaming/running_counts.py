"""Running word counts since the start of a stream."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, sha2, unhex, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.operators.blocks import Batches
from tallyfit.operators.words import count_words, word_ranking_order
from tallyfit.sources.output_tables import SnapshotTable, UpsertTable
from tallyfit.streaming.job import RETAINED_SNAPSHOTS, StreamJob, materialize_batch

log = logging.getLogger(__name__)

# Number of top words to log after each batch.
N_LOGGED_WORDS = 10


class RunningWordCount(StreamJob):
    """Maintains a running count per word in checkpointed state that never expires.

    Each batch replaces the snapshot table ``totals`` with the full counts and logs the top words.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = SnapshotTable(
            spark, f"{folder}/totals", "word string, count bigint", RETAINED_SNAPSHOTS
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": count_words(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            materialize_batch(totals_df)
        else:
            self.totals.replace(totals_df, batch_id)
        top_rows = (
            self.totals.read().orderBy(*word_ranking_order()).take(N_LOGGED_WORDS)
        )
        log.info(
            "after batch %d: %s",
            batch_id,
            " ".join(f"({word},{count})" for word, count in top_rows),
        )


class MessageWordCount(StreamJob):
    """Maintains a running count per word over deduplicated messages.

    Each batch upserts only the changed counts into the table ``totals``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = UpsertTable(
            spark, f"{folder}/totals", "word string, count bigint", key="word"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = count_words(deduplicate_messages(stream_df))
        return {
            "totals": counts_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            materialize_batch(updates_df)
        self.totals.upsert(updates_df, batch_id)


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate messages on ``sender``, ``sent_at`` and ``line``, and return the ``line`` column.

    Rows with a null ``sender`` or ``sent_at`` cannot be identified as duplicates, so they are always kept and add
    no state. The state never expires, and stores a SHA-256 digest of each line instead of its text.
    """
    messages_df = feed_df.select(
        "sender", unix_micros("sent_at").alias("sent_at"), "line"
    )
    has_dedup_key = isnotnull("sender") & isnotnull("sent_at")
    deduplicated_df = (
        messages_df.filter(has_dedup_key)
        .mapInArrow(_drop_local_duplicates, messages_df.schema)
        .withColumn("digest", unhex(sha2("line", 256)))
        .dropDuplicates(["sender", "sent_at", "digest"])
    )
    return deduplicated_df.select("line").union(
        messages_df.filter(~has_dedup_key).select("line")
    )


def _drop_local_duplicates(batches: Batches) -> Batches:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would otherwise overload a single task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
