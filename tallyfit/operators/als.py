"""Matrix factorization of explicit ratings with alternating least squares (ALS).

The loss matches ``pyspark.ml``'s ALS. However, that estimator only supports 32-bit ids, cannot warm-start
from saved factors and sends all ratings for a hot key to one task. This implementation first aggregates
ratings to one row per user-movie pair. Each iteration then solves for the user factors, followed by the
movie factors, using sums that can be partially aggregated across partitions.

When the movie factors fit within the broadcast limit, ``als_blocks`` trains many configurations at once
without reshuffling the ratings. Otherwise each step is a join and an aggregation, and neither factor
table has to fit in memory.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, sequence, sqrt, transform

from tallyfit.frames import cached
from tallyfit.functions.sampling import DEFAULT_SEED, deterministic_uniform
from tallyfit.functions.vectors import unrolled_dot
from tallyfit.operators import als_blocks
from tallyfit.operators.factor_model import FactorModel, vector_length
from tallyfit.operators.joins import LookupTable, get_broadcast_limit, lookup_join
from tallyfit.operators.least_squares import solve_factors
from tallyfit.operators.ratings import (
    MOVIE,
    USER,
    aggregate_rating_pairs,
    filter_valid_ratings,
)
from tallyfit.storage import staged, temporary_folder

# Initial factors are small and positive: ratings have a positive mean, and mixed signs converge more slowly.
INIT_SCALE = 0.4


class AlsSettings(NamedTuple):
    """ALS hyperparameters. ``penalty`` is the L2 regularization strength, scaled by each vector's rating count."""

    factor_rank: int = 5
    iterations: int = 10
    penalty: float = 0.1


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModels:
    """Models trained on the same ratings. Both tables have one factor column per model name in ``settings``."""

    users: DataFrame
    movies: DataFrame
    settings: Mapping[str, AlsSettings]

    def model(self, name: str) -> FactorModel:
        features = col(name).alias("features")
        users = self.users.select(USER, "n_ratings", features)
        movies = self.movies.select(MOVIE, "n_ratings", features)
        return FactorModel(users, movies, self.settings[name].factor_rank)

    def rmse(self, ratings: DataFrame) -> tuple[int, dict[str, float | None]]:
        """Return the number of ratings with a known user and movie, and each model's RMSE on them.

        All models are evaluated with a single pair of joins.
        """
        users = self.users.select(
            USER, *(col(name).alias(f"user_{name}") for name in self.settings)
        )
        movies = LookupTable(self.movies.drop("n_ratings"), [MOVIE])
        matched = movies.join_to(lookup_join(ratings, users, [USER]), like=ratings)
        rmse_exprs = [
            sqrt(
                avg(
                    (
                        unrolled_dot(f"user_{name}", name, settings.factor_rank)
                        - col("rating")
                    )
                    ** 2
                )
            )
            for name, settings in self.settings.items()
        ]
        n_matched, *rmse_values = matched.agg(count("*"), *rmse_exprs).first()
        return n_matched, dict(zip(self.settings, rmse_values))

    def beside(self, other: Self) -> Self:
        users = self.users.join(other.users.drop("n_ratings"), USER)
        movies = self.movies.join(other.movies.drop("n_ratings"), MOVIE)
        return type(self)(users, movies, {**self.settings, **other.settings})


def fit_als(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit one model from random initial factors. Rows without both ids and a finite rating are dropped."""
    return fit_als_grid(ratings, {"fitted": settings}, seed).model("fitted")


def fit_als_grid(
    ratings: DataFrame, grid: Mapping[str, AlsSettings], seed: int = DEFAULT_SEED
) -> FactorModels:
    """Fit a model for each entry of ``grid``, whose keys become column names.

    Each model matches the result of ``fit_als`` with the same settings. Entries that differ only in their
    iteration count are snapshots of a single training run.
    """
    ratings = _clean_ratings(ratings)
    dimensions = sequence(
        lit(1), lit(max(settings.factor_rank for settings in grid.values()))
    )
    initial_vector = transform(
        dimensions, lambda dim: INIT_SCALE * deterministic_uniform(seed, dim, MOVIE)
    )
    return _fit_from_initial_factors(
        ratings,
        _count_ratings_per_movie(ratings).withColumn("features", initial_vector),
        grid,
    )


def warm_start_als(
    ratings: DataFrame,
    movie_factors: DataFrame,
    iterations: int = 10,
    penalty: float = 0.1,
) -> FactorModel:
    """Fit a model initialized from saved factors (``movie_id, features``). Ratings of other movies are dropped."""
    ratings = _clean_ratings(ratings)
    settings = AlsSettings(vector_length(movie_factors), iterations, penalty)
    matched_ratings = lookup_join(ratings, movie_factors.select(MOVIE), [MOVIE], "semi")
    initial_factors = _count_ratings_per_movie(ratings).join(
        movie_factors.select(MOVIE, "features"), MOVIE
    )
    return _fit_from_initial_factors(
        matched_ratings, initial_factors, {"fitted": settings}
    ).model("fitted")


def fold_in_users(
    model: FactorModel, ratings: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Compute factors for users missing from ``model``, using their ratings of movies in the model."""
    new_user_ratings = lookup_join(
        _clean_ratings(ratings), model.users.select(USER), [USER], "anti"
    )
    return solve_factors(
        aggregate_rating_pairs(new_user_ratings),
        USER,
        model.movies,
        model.rank,
        penalty,
    )


def _clean_ratings(ratings: DataFrame) -> DataFrame:
    dtypes = {USER: "bigint", MOVIE: "bigint", "rating": "double"}
    return filter_valid_ratings(
        ratings.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
    )


def _count_ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(MOVIE).agg(count("*").alias("n_ratings"))


def _fit_from_initial_factors(
    ratings: DataFrame, initial_factors: DataFrame, grid: Mapping[str, AlsSettings]
) -> FactorModels:
    """Fit from ``initial_factors``, which must contain ``movie_id, n_ratings, features`` for every rated movie."""
    if any(min(settings) <= 0 for settings in grid.values()):
        raise ValueError("rank, iterations and penalty must be positive")
    with cached(initial_factors):
        return _fit_in_batches(
            ratings, initial_factors, initial_factors.count(), _grid_to_runs(grid)
        )


def _grid_to_runs(grid: Mapping[str, AlsSettings]) -> list[als_blocks.TrainingRun]:
    stops_by_run: dict[tuple[int, float], dict[str, int]] = {}
    for name, settings in grid.items():
        stops_by_run.setdefault((settings.factor_rank, settings.penalty), {})[
            name
        ] = settings.iterations
    return [
        als_blocks.TrainingRun(rank, penalty, stops)
        for (rank, penalty), stops in stops_by_run.items()
    ]


def _fit_in_batches(
    ratings: DataFrame,
    initial_factors: DataFrame,
    n_movies: int,
    runs: Sequence[als_blocks.TrainingRun],
) -> FactorModels:
    """Fit ``runs`` in batches, recursively halving each batch until its movie factors can be broadcast.

    A single run that is still too large falls back to the join-based solver.
    """
    if als_blocks.fits_in_memory(n_movies, runs, get_broadcast_limit(ratings)):
        settings = {
            name: AlsSettings(run.rank, n_iter, run.penalty)
            for run in runs
            for name, n_iter in run.stops.items()
        }
        return FactorModels(*als_blocks.fit(ratings, initial_factors, runs), settings)
    if len(runs) == 1:
        return _fit_with_joins(ratings, initial_factors, runs[0])
    halves = runs[: len(runs) // 2], runs[len(runs) // 2 :]
    return FactorModels.beside(
        *(_fit_in_batches(ratings, initial_factors, n_movies, half) for half in halves)
    )


def _fit_with_joins(
    ratings: DataFrame, initial_factors: DataFrame, run: als_blocks.TrainingRun
) -> FactorModels:
    """Fit one run using joins, materializing the factors after each step.

    Tables that are not part of a model snapshot are deleted once the next iteration completes.
    """
    movies, models = initial_factors, []
    with temporary_folder(ratings.sparkSession, "als") as folder:
        pairs = staged(aggregate_rating_pairs(ratings), folder)
        for iteration in range(1, run.n_iterations + 1):
            staging_folder = (
                None
                if run.stopping_at(iteration)
                else folder / f"iteration-{iteration}"
            )
            users = staged(
                solve_factors(pairs, USER, movies, run.rank, run.penalty),
                staging_folder,
            )
            movies = staged(
                solve_factors(pairs, MOVIE, users, run.rank, run.penalty),
                staging_folder,
            )
            (folder / f"iteration-{iteration - 1}").remove()
            for name in run.stopping_at(iteration):
                factor_dfs = (
                    df.withColumnRenamed("features", name) for df in (users, movies)
                )
                models.append(
                    FactorModels(
                        *factor_dfs,
                        {name: AlsSettings(run.rank, iteration, run.penalty)},
                    )
                )
    return reduce(FactorModels.beside, models)
