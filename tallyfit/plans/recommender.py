"""Queries for profiling and splitting the rating history and fitting ALS models on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.frames import create_local_df
from tallyfit.jobs.recommend import (
    DEFAULT_MOVIE,
    DEFAULT_USER,
    DEFAULT_TOP_N,
    Mode,
    add_new_users,
    evaluate_recommender,
    recommend,
)
from tallyfit.operators.als import AlsSettings, fit_als, fit_als_grid, warm_start_als
from tallyfit.operators.factor_model import attach_titles
from tallyfit.operators.ratings import (
    MOVIE,
    USER,
    count_ratings,
    estimate_rating_counts,
)
from tallyfit.operators.splits import TRAIN, VALIDATION, filter_splits, split_keyless
from tallyfit.plans.inputs import (
    rating_history,
    rating_lines,
    stored_model,
    title_lines,
    titles,
)
from tallyfit.sources.output_tables import publish_snapshot
from tallyfit.sources.tables import read_table
from tallyfit.storage import scratch_path, staged, temporary_folder


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact counts of valid ratings, distinct users, distinct movies and invalid rows."""
    return count_ratings(read_table(spark, tables_dir, "ratings"))


def approx_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the valid rating count and approximate distinct counts of users, movies and user-movie pairs."""
    return estimate_rating_counts(read_table(spark, tables_dir, "ratings"))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the valid ratings at row level, approximately 80/10/10, into train, validation and test sets."""
    return split_keyless(rating_history(spark, tables_dir))


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ALS on the full rating history with the default settings and return the user and movie factors."""
    factors = fit_als(rating_history(spark, tables_dir)).vectors()
    return factors.withColumn("features", col("features").cast("array<float>"))


def als_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ALS on the train split and return every rating with its split and prediction (null for cold starts)."""
    ratings = staged(split_ratings(spark, tables_dir).drop("rated_at"))
    model = fit_als(filter_splits(ratings, TRAIN))
    return model.predict(ratings).select(USER, MOVIE, "rating", "split", "prediction")


def als_error_curve(
    spark: SparkSession, tables_dir: str, iterations: int = 10
) -> DataFrame:
    """Return train and validation RMSE after each iteration of a single fit, to tune the iteration count."""
    grid = {f"after_{n}": AlsSettings(iterations=n) for n in range(1, iterations + 1)}
    with temporary_folder(spark, "split") as staging_dir:
        ratings = staged(split_ratings(spark, tables_dir).drop("rated_at"), staging_dir)
        models = fit_als_grid(filter_splits(ratings, TRAIN), grid)
        (_, train_rmse), (_, val_rmse) = (
            models.rmse(filter_splits(ratings, split)) for split in (TRAIN, VALIDATION)
        )
    rows = [
        (settings.iterations, train_rmse[name], val_rmse[name])
        for name, settings in grid.items()
    ]
    return create_local_df(
        spark, rows, "iteration int, train_rmse double, validation_rmse double"
    )


def als_recommend_all(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Refit on the full history and publish each user's top 10 movies with titles to the snapshot table ``output``."""
    recs = fit_als(rating_history(spark, tables_dir)).top_movies(DEFAULT_TOP_N)
    return publish_snapshot(
        attach_titles(recs, titles(spark, tables_dir)),
        output or scratch_path(spark, "recommendations"),
    )


def als_warm_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm-start ALS from the stored movie factors and return the factors after 10 iterations on the history."""
    return warm_start_als(
        rating_history(spark, tables_dir),
        read_table(spark, tables_dir, "movie_factors"),
    ).vectors()


def als_fold_in_users(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Return factors for users missing from the stored model and save an extended copy of the model to ``output``."""
    model = stored_model(spark, tables_dir)
    ratings = rating_history(spark, tables_dir)
    return add_new_users(
        model, ratings, output or scratch_path(spark, "extended-model")
    )


def recommend_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a model on the rating files and return the top 10 movies for one user, with titles."""
    return _recommend(spark, tables_dir, Mode.MOVIES_FOR_USER, DEFAULT_USER)


def recommend_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a model on the rating files and return the top 10 users for one movie by predicted rating."""
    return _recommend(spark, tables_dir, Mode.USERS_FOR_MOVIE, DEFAULT_MOVIE)


def als_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validation errors of 27 ALS configurations on the rating files and the best model's test error."""
    return evaluate_recommender(
        rating_lines(spark, tables_dir), scratch_path(spark, "tuned-recommender")
    )


def _recommend(
    spark: SparkSession, tables_dir: str, mode: Mode, subject_id: int
) -> DataFrame:
    inputs = rating_lines(spark, tables_dir), title_lines(spark, tables_dir)
    return recommend(
        *inputs, mode, subject_id, quarantine=scratch_path(spark, "quarantine")
    )
