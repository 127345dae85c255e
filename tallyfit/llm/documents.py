"""Column expressions and batch transformations for DataFrames of documents."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.llm.arrays import byte_lengths, iter_slices_by_size
from tallyfit.operators.blocks import Batches
from tallyfit.operators.joins import lookup_join

# Bytes of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 2 << 20

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text`` (empty if null) with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return make_valid_utf8(text_or_empty()).alias("text")


def doc_key() -> Column:
    """Return a composite key that identifies a document even if its ID is null or shared with another text."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def doc_id_sort_key() -> Column:
    """Return a sort key that orders ``doc_key`` by ascending ID, nulls last."""
    return struct(col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")


def iter_text_slices(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split each batch into slices with about ``max_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices_by_size(
            byte_lengths(batch.column("text")), max_bytes
        ):
            yield batch[row_slice]
    # Spark reuses the worker for later tasks, and Arrow would otherwise retain the memory this task allocated.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. ``func`` must return one array per column of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, max_bytes):
            yield pa.record_batch(list(func(batch)), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def compute_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``schema`` columns that ``metrics_fn`` computes from the text."""
    return map_slices(
        docs.select(doc_id(), valid_utf8_text()),
        lambda batch: [batch.column("doc_id"), *metrics_fn(batch.column("text"))],
        f"doc_id bigint, {schema}",
        max_bytes,
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, in a single pass without a shuffle."""

    @arrow_udf("boolean")
    def predicate_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield pa.array(predicate(batch.column("text")))

    return docs.where(predicate_udf(valid_utf8_text()))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document flagged ``kept`` in ``decisions``, which also needs ``doc_key`` and ``n_rows``."""
    rows = keyed_rows(docs)
    dropped_or_duplicated = decisions.where(~col("kept") | (col("n_rows") > 1))
    selected = lookup_join(
        rows, dropped_or_duplicated.select("doc_key"), ["doc_key"], "anti"
    )
    duplicates = dropped_or_duplicated.where("kept").select("doc_key")
    if not duplicates.isEmpty():
        selected = selected.unionByName(
            lookup_join(rows, duplicates, ["doc_key"], "semi").dropDuplicates(
                ["doc_key"]
            )
        )
    return selected.select("row.*")
