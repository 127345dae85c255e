"""Time buckets aligned to the Unix epoch, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    window,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its interval of the given length."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def trailing_window(timestamp: Column, length: int, slide: int) -> Column:
    """Return sliding windows of ``length`` seconds that *end* on multiples of ``slide`` seconds."""
    return window(
        timestamp, f"{length} seconds", f"{slide} seconds", f"{-length % slide} seconds"
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
