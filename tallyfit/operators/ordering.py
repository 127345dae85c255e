"""Top-N row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct


def top_n_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, numbered_as: str
) -> DataFrame:
    """Return the ``n`` rows with the lowest ``sort_keys``, with a 1-based row number as a new first column.

    Each task keeps only its local top ``n``, and only the global top ``n`` are aggregated for numbering.
    """
    top_df = (
        df.orderBy(*sort_keys)
        .limit(n)
        .select(struct(struct(*sort_keys), struct("*").alias("row")).alias("entry"))
    )
    indexed_df = top_df.select(
        posexplode(sort_array(collect_list("entry"))).alias("index", "entry")
    )
    return indexed_df.select((col("index") + 1).alias(numbered_as), "entry.row.*")
