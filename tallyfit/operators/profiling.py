"""Data profiling for the ``numerics`` column of pages. A *feature* is a zero-based index into that array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    posexplode,
    when,
)


def profile_missing_values(pages: DataFrame, *group_cols: str) -> DataFrame:
    """Return each feature's ``missing`` count and its mean, both excluding and including imputed zeros."""
    exploded_df = pages.select(
        *group_cols,
        posexplode(arrays_zip("numerics", "missing")).alias("feature", "cell")
    )
    value = col("cell.numerics")
    is_missing = col("cell.missing")
    return exploded_df.groupBy(*group_cols, "feature").agg(
        count("*").alias("n_pages"),
        count_if(is_missing).alias("n_missing"),
        avg(when(~is_missing, value)).alias("mean_present"),
        avg(value).alias("mean_filled"),
    )


def estimate_bin_thresholds(
    pages: DataFrame, n_bins: int, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quantiles that split each feature into ``n_bins`` equal-frequency bins.

    Returns one row per ``feature`` and one-based ``cut``. Each ``threshold`` is an observed value of the
    feature whose rank error, as a fraction of ``n_pages``, is at most ``rank_error``.
    """
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles_df = (
        pages.select(posexplode("numerics").alias("feature", "value"))
        .groupBy("feature")
        .agg(
            percentile_approx("value", probabilities, int(1 / rank_error)).alias(
                "cuts"
            ),
            count("*").alias("n_pages"),
        )
        .select("*", posexplode("cuts").alias("index", "threshold"))
    )
    return quantiles_df.select(
        "feature", (col("index") + 1).alias("cut"), "threshold", "n_pages"
    )
