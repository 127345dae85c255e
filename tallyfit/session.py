"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def short_job_config() -> dict[str, bool | int]:
    """Return settings for a new session that reduce overhead for the hundreds of short jobs in a model fit."""
    return {
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.codegen.cache.maxEntries": 1000,
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
