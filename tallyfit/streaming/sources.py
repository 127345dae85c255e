"""Streaming sources and job backfill from stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyfit.sources.tables import FEED_SCHEMA, SCHEMAS
from tallyfit.streaming.job import StreamJob

# Default input limit per core for each micro-batch, so a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 32 << 20


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str = FEED_SCHEMA,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files found recursively under ``path``. Files are never split across batches."""
    return (
        _file_reader(spark, batch_bytes)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def text_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the text files in ``path`` as ``ts, line``, where ``ts`` is the start time of the batch."""
    return _with_arrival_timestamp(_file_reader(spark, batch_bytes).text(path))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``ts, line`` from Spark's built-in socket source. For testing only: it cannot reconnect or replay."""
    return _with_arrival_timestamp(
        spark.readStream.load(format="socket", host=host, port=port)
    )


def replay(
    job: StreamJob, tables_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Backfill a job by streaming a table's files in place, and return the job's result.

    The job stops after its first batch and resumes from its checkpoint, so checkpoint recovery failures surface
    before most of the data is processed.
    """
    # Use a glob pattern so the path can match either a single file or a directory.
    stream_df = parquet_stream(
        job.spark,
        f"{tables_dir}/{{{table_name}.parquet}}",
        SCHEMAS[table_name],
        batch_bytes,
    )
    job.run_one_batch(stream_df)
    job.run(stream_df, every=None)
    return job.result()


def _file_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def _with_arrival_timestamp(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        current_timestamp().alias("ts"), make_valid_utf8("value").alias("line")
    )
