"""Join a large, skewed DataFrame to a lookup table with one row per join key."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tallyfit.frames import get_shuffle_partitions
from tallyfit.functions.vectors import constant_array
from tallyfit.operators.hot_keys import estimate_hot_key_fractions

BROADCAST_LIMIT_SETTING = "spark.tallyfit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Minimum number of salt buckets to allocate from. With only a few per partition, hot keys would spread unevenly.
MIN_SALTS = 8192

# Approximate maximum partition size for a lookup table that is too large to broadcast.
TABLE_BYTES_PER_PART = 16 << 20

_ROW_OVERHEAD_BYTES = 32
_SALT = "_lookup_salt"


def get_broadcast_limit(df: DataFrame) -> int:
    """Return this library's size limit per broadcast, in bytes, from the DataFrame's session config."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


class LookupTable:
    """A ``table`` that is unique on ``keys``. Its size is estimated once and reused across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)

    @cached_property
    def size(self) -> Row:
        """The table's row count (``n_rows``) and estimated in-memory size (``n_bytes``)."""
        sizes = (
            _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
            for field in self.table.schema
        )
        n_bytes = zeroifnull(F.sum(sum(sizes, lit(_ROW_OVERHEAD_BYTES))))
        return self.table.agg(
            count("*").alias("n_rows"), n_bytes.alias("n_bytes")
        ).first()

    def join_to(
        self, df: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the table in one pass over ``df``; ``how`` is inner, left, semi or anti.

        A small table is broadcast. A larger one is split into partitions of bounded size for a shuffle hash join,
        which avoids sorting ``df``. Hot keys are salted to spread their rows across all partitions, and only their
        lookup rows are replicated. Hot keys are detected by sampling ``df``, or ``like`` if given: a cheaper
        DataFrame with a similar key distribution. A streaming DataFrame cannot be sampled and is joined unsalted.
        """
        if self.size.n_bytes <= get_broadcast_limit(self.table):
            return df.join(broadcast(self.table), self.keys, how)
        if df.isStreaming:
            return df.join(self.table, self.keys, how)

        n_partitions = max(
            math.ceil(self.size.n_bytes / TABLE_BYTES_PER_PART),
            get_shuffle_partitions(df),
        )
        keys = [col(key).try_cast(self.table.schema[key].dataType) for key in self.keys]
        n_salts = _salt_buckets_per_key(
            df if like is None else like, keys, n_partitions
        )
        replicated_df = self.table.withColumn(
            _SALT, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
        )
        salted_df = df.withColumn(_SALT, pmod(_row_hash(df), n_salts))

        # The join reuses this partitioning only if the keys are cast to the common types it compares them in.
        key_schema = df.select(self.keys).union(self.table.select(self.keys)).schema
        build_df = replicated_df.repartition(
            n_partitions,
            *(col(key.name).cast(key.dataType) for key in key_schema),
            _SALT,
        )
        return salted_df.join(
            build_df.hint("shuffle_hash"), [*self.keys, _SALT], how
        ).drop(_SALT)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup ``table`` that is unique on ``keys``; see ``LookupTable``."""
    return LookupTable(table, keys).join_to(df, how)


def _salt_buckets_per_key(
    df: DataFrame, keys: list[Column], n_partitions: int
) -> Column:
    """Return each key's salt bucket count: proportional to frequency for hot keys (which may be null), else 1."""
    key_hash = xxhash64(*keys)
    n_salts = max(MIN_SALTS, 16 * n_partitions)
    bucket_counts = {
        key: math.ceil(n_salts * fraction)
        for key, fraction in estimate_hot_key_fractions(
            df, key_hash, n_partitions
        ).items()
    }
    bucket_map = map_from_arrays(
        constant_array(bucket_counts, "bigint"),
        constant_array(bucket_counts.values(), "bigint"),
    )
    return when(
        key_hash.isin(list(bucket_counts)), try_element_at(bucket_map, key_hash)
    ).otherwise(1)


def _row_hash(df: DataFrame) -> Column:
    """Return a hash that varies among rows with the same key and is stable across task retries."""
    scalar_types = NumericType | StringType | TimestampType
    scalar_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, scalar_types)
    ]
    return xxhash64(spark_partition_id(), *scalar_cols)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        return 24 + zeroifnull(array_size(value)) * _estimate_value_bytes(
            get(value, 0), data_type.elementType
        )
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    return lit(8)
