"""Filters and aggregations for ``user_id, movie_id, rating`` rows. Input rows and pairs are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    zeroifnull,
)

from tallyfit.functions.fields import is_finite
from tallyfit.functions.sketches import hll_sketch, merge_group

USER, MOVIE = "user_id", "movie_id"


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a finite rating. Supports streaming DataFrames."""
    return ratings.filter(_is_valid_rating())


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts of valid ratings, their distinct users and movies, and invalid rows."""
    is_valid = _is_valid_rating()
    return ratings.agg(
        count_if(is_valid).alias("n_ratings"),
        count_distinct(when(is_valid, col(USER))).alias("n_users"),
        count_distinct(when(is_valid, col(MOVIE))).alias("n_movies"),
        count_if(~is_valid).alias("n_unusable"),
    )


def estimate_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count valid ratings and estimate their distinct users, movies and pairs. HLL sketches avoid shuffling ids."""
    keys = {
        "approx_users": [USER],
        "approx_movies": [MOVIE],
        "approx_pairs": [USER, MOVIE],
    }
    sketches = (hll_sketch(*columns).alias(name) for name, columns in keys.items())
    estimates = (hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys)
    partial_agg_df = (
        filter_valid_ratings(ratings)
        .groupBy(merge_group())
        .agg(count("*").alias("n"), *sketches)
    )
    return partial_agg_df.agg(zeroifnull(F.sum("n")).alias("n_ratings"), *estimates)


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``rating_sum`` per user and movie, the sufficient statistics for least squares."""
    return ratings.groupBy(USER, MOVIE).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def _is_valid_rating() -> Column:
    return (
        isnotnull(USER)
        & isnotnull(MOVIE)
        & isnotnull("rating")
        & is_finite(col("rating"))
    )
