"""Deterministic pseudorandom values for sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) derived from a hash of the seed and keys.

    Unlike ``rand``, the value is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 11) / float(
        1 << 53
    )
