"""Staging for the intermediate tables of multi-step jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import session_settings
from tallyfit.storage import Location, staged, temporary_folder

# Upstream shuffle files are never read again once a table is written, so Spark can clean them up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class Workspace:
    """Materializes each step's output to shared storage, so executor loss recomputes at most one step."""

    def __init__(self, folder: Location):
        self._folder = folder

    def stage(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize an intermediate table that is deleted with the workspace."""
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return staged(df, self._folder, compression)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result outside the workspace so that it survives cleanup."""
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return staged(df)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace in a uniquely named temporary folder that is deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield Workspace(folder)
