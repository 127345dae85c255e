"""Base class for streaming jobs, covering the checkpoint and output directory and the query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.session import session_settings

# Default micro-batch trigger interval, and default length of the intervals that results are grouped by.
BATCH_SECONDS = 6

# Number of snapshots a running job retains, so in-flight reads can finish while newer ones are written.
RETAINED_SNAPSHOTS = 10

_SINGLE_BATCH_TRIGGER_SECONDS = 100 * 365 * 86_400

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily changes session settings, so starts are serialized across threads.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """One or more streaming queries that store their checkpoints and output tables under ``folder``.

    A job created on a previously used directory resumes from its checkpoints. All sinks are idempotent,
    which gives exactly-once semantics with a replayable source.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``stream_df``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @contextmanager
    def running(
        self,
        stream_df: DataFrame,
        every: float | None = BATCH_SECONDS,
        state_partitions: int | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries with a trigger interval of ``every`` seconds until the ``with`` block exits.

        If ``every`` is None, the queries process the available data and then terminate. The first start in a directory
        permanently sets ``state_partitions``, which defaults to the session's shuffle partition count.
        """
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every} seconds"}
        )
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers(stream_df).items():
                with _QUERY_START_LOCK, _state_store_config(
                    stream_df.sparkSession, state_partitions
                ):
                    query = writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                stack.callback(query.stop)
                queries.append(query)
            yield queries

    def run(
        self,
        stream_df: DataFrame,
        every: float | None = BATCH_SECONDS,
        stop_event: Event | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the queries as in ``running`` and block until all terminate, one fails or ``stop_event`` is set."""
        with self.running(stream_df, every, state_partitions) as queries:
            while queries and not (stop_event and stop_event.is_set()):
                queries = [query for query in queries if not query.awaitTermination(1)]

    def run_one_batch(self, stream_df: DataFrame) -> None:
        """Run one micro-batch per query, subject to the source's batch size limit, then stop."""
        with self.running(stream_df, every=_SINGLE_BATCH_TRIGGER_SECONDS) as queries:
            for query in queries:
                while not query.awaitTermination(0.02) and query.lastProgress is None:
                    continue


def materialize_batch(batch_df: DataFrame) -> None:
    """Force evaluation of a batch whose output already exists, which a stateful query needs to commit its state."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _state_store_config(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Configure the state store for a query started inside the ``with`` block.

    State grows with the vocabulary, so it is kept in RocksDB rather than on the heap unless the session overrides this.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if n_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = n_partitions
    with session_settings(spark, settings):
        yield
