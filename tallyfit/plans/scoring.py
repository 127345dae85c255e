"""Recommendation, prediction and evaluation queries for a stored factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.jobs.recommend import DEFAULT_MOVIE, DEFAULT_USER, DEFAULT_TOP_N
from tallyfit.operators.factor_model import attach_titles
from tallyfit.operators.ratings import MOVIE, USER
from tallyfit.operators.shortlists import approx_top_matches
from tallyfit.plans.inputs import rating_history, stored_model, titles
from tallyfit.sources.output_tables import publish_snapshot
from tallyfit.sources.tables import read_table
from tallyfit.storage import scratch_path


def top_movies_for_user(
    spark: SparkSession, tables_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """Return the top 10 movies for one user, with titles."""
    movies = stored_model(spark, tables_dir).top_movies_for(user_id, DEFAULT_TOP_N)
    return attach_titles(movies, titles(spark, tables_dir))


def top_users_for_movie(
    spark: SparkSession, tables_dir: str, movie_id: int = DEFAULT_MOVIE
) -> DataFrame:
    """Return the top 10 users for one movie by predicted rating."""
    users = stored_model(spark, tables_dir).top_users_for(movie_id, DEFAULT_TOP_N)
    return attach_titles(users, titles(spark, tables_dir))


def top_movies_all_users(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each user's top 10 movies with titles to the snapshot table ``output``."""
    recs = attach_titles(
        stored_model(spark, tables_dir).top_movies(DEFAULT_TOP_N),
        titles(spark, tables_dir),
    )
    return publish_snapshot(recs, output or scratch_path(spark, "top-movies"))


def top_users_all_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 users for each movie by predicted rating."""
    return stored_model(spark, tables_dir).top_users(DEFAULT_TOP_N)


def top_unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding any user-movie pair that has a row in the rating history."""
    history = read_table(spark, tables_dir, "ratings")
    return stored_model(spark, tables_dir).top_movies(
        DEFAULT_TOP_N, except_pairs=history
    )


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's approximate top 10 movies from a candidate set, with recall@10 of at least 0.9."""
    model = stored_model(spark, tables_dir)
    return approx_top_matches(model.users, model.movies, DEFAULT_TOP_N)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a rating for each distinct user-movie pair in the history, dropping cold-start users and movies."""
    pairs = read_table(spark, tables_dir, "ratings").select(USER, MOVIE)
    return stored_model(spark, tables_dir).predict_known(pairs.distinct(), like=pairs)


def join_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each rating with its prediction and error, dropping cold-start users and movies."""
    ratings = rating_history(spark, tables_dir).select(USER, MOVIE, "rating")
    predictions = stored_model(spark, tables_dir).predict_known(ratings)
    return predictions.withColumn("error", col("prediction") - col("rating"))


def rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model's RMSE on the rating history, with counts of cold-start ratings."""
    errors = stored_model(spark, tables_dir).errors(rating_history(spark, tables_dir))
    return errors.select(
        "n_ratings", "n_unknown_user", "n_unknown_movie", "n_matched", "rmse"
    )


def rmse_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model's mean error (bias) and RMSE for each rated movie, with titles."""
    errors = stored_model(spark, tables_dir).errors(
        rating_history(spark, tables_dir), MOVIE
    )
    report = errors.select(MOVIE, "n_ratings", "n_matched", "mean_error", "rmse")
    return attach_titles(report, titles(spark, tables_dir))
