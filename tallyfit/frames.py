"""Small DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot do so
    through a generator, so a single-row generator is used as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(values)))


def get_parallelism(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return frame.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if the input files are too few and too small to use all cores.

    Intended for work that costs far more than the scan. Inputs that already saturate the cluster are unchanged.
    """
    parallelism = get_parallelism(frame)
    if (
        0 < len(frame.inputFiles()) < parallelism
        and frame.rdd.getNumPartitions() <= parallelism
    ):
        return frame.repartition(parallelism, key)
    return frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
