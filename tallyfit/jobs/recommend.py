"""Jobs that generate recommendations from raw ratings and titles, and tune ALS hyperparameters."""

import logging
from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyfit.frames import create_local_df
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.operators.als import (
    DEFAULT_SETTINGS,
    AlsSettings,
    fit_als,
    fit_als_grid,
    fold_in_users,
)
from tallyfit.operators.factor_model import FactorModel, attach_titles
from tallyfit.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_by_key,
)
from tallyfit.operators.tuning import build_settings_grid, settings_schema
from tallyfit.sources.output_tables import publish_snapshot
from tallyfit.sources.parsed import ParsedLines
from tallyfit.sources.titles import get_latest_titles
from tallyfit.storage import staged

log = logging.getLogger(__name__)

# Default search space: 27 ALS configurations.
ALS_SEARCH_SPACE = {
    "factor_rank": (7, 9, 11),
    "iterations": (10, 15, 20),
    "penalty": (0.01, 0.05, 0.1),
}
ALS_GRID = tuple(build_settings_grid(AlsSettings, **ALS_SEARCH_SPACE))

# Default user ID, movie ID and number of recommendations.
DEFAULT_USER = 196
DEFAULT_MOVIE = 100
DEFAULT_TOP_N = 10


class Mode(IntEnum):
    MOVIES_FOR_USER = 1
    USERS_FOR_MOVIE = 2


def recommend(
    rating_lines: ParsedLines,
    title_lines: ParsedLines,
    mode: Mode,
    entity_id: int,
    top_n: int = DEFAULT_TOP_N,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit a model on all ratings and return the ``top_n`` movies for a user, or users for a movie.

    Each row includes the movie title, the rating, user and movie counts, and the model's ``train_rmse``.
    """
    titles = get_latest_titles(title_lines.load(quarantine, strict))
    with rating_lines.parsed_once(quarantine, strict) as ratings:
        model = fit_als(ratings, settings, seed)
        train_metrics = model.errors(ratings).first()
    counts = {
        "n_ratings": train_metrics.n_ratings,
        "n_users": model.n_users,
        "n_movies": model.n_movies,
    }
    log.info("%d ratings by %d users of %d movies", *counts.values())

    get_top_n = (
        model.top_movies_for
        if Mode(mode) is Mode.MOVIES_FOR_USER
        else model.top_users_for
    )
    metadata_columns = {
        name: lit(count).cast("bigint") for name, count in counts.items()
    }
    metadata_columns["train_rmse"] = lit(train_metrics.rmse).cast("double")
    return attach_titles(get_top_n(entity_id, top_n), titles).withColumns(
        metadata_columns
    )


def tune_als(
    ratings: DataFrame, grid: Sequence[AlsSettings] = ALS_GRID, seed: int = DEFAULT_SEED
) -> tuple[FactorModel, DataFrame]:
    """Run a grid search on the train ``split``; return the model with the lowest validation RMSE and all trials.

    Ties go to the earliest trial. Only the best model is evaluated on the test split.
    """
    if not grid:
        raise ValueError("the grid has no settings")
    trial_names = [f"trial_{trial}" for trial in range(len(grid))]
    models = fit_als_grid(
        filter_splits(ratings, TRAIN), dict(zip(trial_names, grid)), seed
    )
    n_validation_matched, validation_rmse = models.rmse(
        filter_splits(ratings, VALIDATION)
    )
    best_trial = min(
        trial_names,
        key=lambda name: (validation_rmse[name] is None, validation_rmse[name] or 0.0),
    )
    best_model = models.model(best_trial)
    test_metrics = best_model.errors(filter_splits(ratings, TEST)).first()
    log.info(
        "best of %d trials: %s, test RMSE %s",
        len(grid),
        models.settings[best_trial],
        test_metrics.rmse,
    )

    counts = ratings.agg(
        F.count("*"), *(count_if(col("split") == split) for split in SPLITS)
    ).first()
    rows = []
    for trial, (name, settings) in enumerate(zip(trial_names, grid)):
        test_rmse, n_test_matched = (
            (test_metrics.rmse, test_metrics.n_matched)
            if name == best_trial
            else (None, None)
        )
        trial_metrics = validation_rmse[name], name == best_trial, test_rmse
        rows.append(
            (
                trial,
                *settings,
                *trial_metrics,
                *counts,
                n_validation_matched,
                n_test_matched,
            )
        )
    schema = (
        f"trial int, {settings_schema(AlsSettings)}, validation_rmse double, best boolean, test_rmse double, "
        "n_ratings bigint, n_train bigint, n_validation bigint, n_test bigint, "
        "n_validation_matched bigint, n_test_matched bigint"
    )
    return best_model, create_local_df(ratings.sparkSession, rows, schema)


def evaluate_recommender(
    rating_lines: ParsedLines,
    output_path: str,
    grid: Sequence[AlsSettings] = ALS_GRID,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Tune ALS on a single train/validation/test split of the ratings and return the trials table.

    Writes the ``model`` (the best model, fitted on the train split only) and ``trials`` snapshot tables
    and the ``quarantine`` table under ``output_path``.
    """
    with rating_lines.parsed_once(f"{output_path}/quarantine", strict) as ratings:
        best_model, trials = tune_als(
            split_by_key(ratings, "line_id", seed), grid, seed
        )
    best_model.save(f"{output_path}/model")
    return publish_snapshot(trials, f"{output_path}/trials")


def add_new_users(
    model: FactorModel, ratings: DataFrame, output_path: str
) -> DataFrame:
    """Fold in users missing from ``model`` and save the extended model to ``output_path``.

    Returns the new user factors. The saved model is fully overwritten, so reruns do not duplicate users.
    """
    new_user_factors = staged(fold_in_users(model, ratings))
    model.with_users(new_user_factors).save(output_path)
    return new_user_factors
