"""Check that the training jobs perform comparably to independent reference implementations."""

import numpy as np
import pytest

from tallyfit.plans import classifiers, features, inputs, recommender
from tests.independent import (
    ReferenceALS,
    auc_from_predictions,
    auc_tolerance,
    reference_logistic_predictions,
    reference_tree_predictions,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def delivered(spark, small_tables):
    return collect_sorted_rows(
        inputs.rating_lines(spark, small_tables).records().drop("line_id")
    )


@pytest.fixture(scope="module")
def pages(spark, small_tables):
    """Unscaled feature vectors, scaled feature vectors, labels and split assignments."""
    _, labels, unscaled = map(
        np.array, zip(*collect_sorted_rows(features.page_features(spark, small_tables)))
    )
    scaled = np.array(
        [
            row[2]
            for row in collect_sorted_rows(
                features.scaled_page_features(spark, small_tables)
            )
        ]
    )
    return (
        unscaled,
        scaled,
        labels,
        np.array(
            [
                row[-1]
                for row in collect_sorted_rows(
                    features.split_pages(spark, small_tables)
                )
            ]
        ),
    )


def test_recommendations_score_in_reference_top_decile_for_most_users(
    spark, small_tables
):
    reference = ReferenceALS(
        collect_sorted_rows(inputs.rating_history(spark, small_tables).drop("rated_at"))
    )
    users, _, movies, *_ = zip(
        *collect_sorted_rows(recommender.als_recommend_all(spark, small_tables))
    )
    mean_scores = reference.score(users, movies).reshape(-1, 10).mean(axis=1)
    assert np.mean(mean_scores >= np.quantile(reference.scores, 0.9, axis=1)) >= 0.9


def test_single_user_and_movie_recommendations_score_in_reference_top_decile(
    spark, small_tables, delivered
):
    reference = ReferenceALS(delivered)
    for job, all_scores in (
        (recommender.recommend_movies_job, reference.score(196, reference.movie_ids)),
        (recommender.recommend_users_job, reference.score(reference.user_ids, 100)),
    ):
        users, movies, errors = zip(
            *collect_sorted_rows(
                job(spark, small_tables).select("user_id", "movie_id", "train_rmse")
            )
        )
        assert reference.score(users, movies).mean() >= np.quantile(all_scores, 0.9)
        assert errors[0] <= 1.1 * reference.rmse(delivered)


def test_tuned_recommender_matches_reference_test_rmse(spark, small_tables, delivered):
    best_trial = (
        recommender.als_evaluation_job(spark, small_tables).filter("best").first()
    )
    draws = np.random.default_rng(1).random(len(delivered))
    train, test = (
        [row for row, selected in zip(delivered, mask) if selected]
        for mask in (draws < 0.8, draws >= 0.9)
    )
    reference = ReferenceALS(
        train, best_trial.factor_rank, best_trial.iterations, best_trial.penalty
    )
    assert best_trial.test_rmse == pytest.approx(reference.rmse(test), rel=0.15)


def test_tree_grid_matches_individual_reference_fits(spark, small_tables, pages):
    x, _, y, split = pages
    validation_mask = split == "validation"
    # Sampling every sixth trial covers each impurity, depth and bin limit.
    for trial in (
        classifiers.tree_grid(spark, small_tables).orderBy("trial").collect()[::6]
    ):
        reference = reference_tree_predictions(
            spark,
            x,
            y,
            split == "train",
            trial.impurity,
            trial.max_depth,
            trial.max_bins,
        )
        assert trial.validation_auc >= auc_from_predictions(
            reference[validation_mask], y[validation_mask]
        ) - auc_tolerance(validation_mask.sum())


def test_compare_classifiers_matches_reference_auc_on_every_split(
    spark, small_tables, pages
):
    unscaled, scaled, y, split = pages
    references = {
        "tree": reference_tree_predictions(
            spark, unscaled, y, split == "train", "entropy", 10, 10
        ),
        "logistic": reference_logistic_predictions(
            scaled, y, split == "train", 60, 10, 1.0
        ),
    }
    for row in classifiers.compare_classifiers(spark, small_tables).collect():
        split_mask = split == row.split
        assert row.auc >= auc_from_predictions(
            references[row.model][split_mask], y[split_mask]
        ) - auc_tolerance(split_mask.sum())


def test_classify_jobs_match_reference_refits_on_test_split(spark, small_tables, pages):
    unscaled, scaled, y, split = pages
    test_mask = split == "test"
    tree = classifiers.tree_classify_job(spark, small_tables).first()
    logistic = classifiers.logistic_classify_job(spark, small_tables).first()
    for result, reference in (
        (
            tree,
            reference_tree_predictions(
                spark,
                unscaled,
                y,
                ~test_mask,
                tree.impurity,
                tree.max_depth,
                tree.max_bins,
            ),
        ),
        (
            logistic,
            reference_logistic_predictions(
                scaled,
                y,
                ~test_mask,
                logistic.iterations,
                logistic.step,
                logistic.fraction,
            ),
        ),
    ):
        assert result.n_test == test_mask.sum()
        assert result.test_auc >= auc_from_predictions(
            reference[test_mask], y[test_mask]
        ) - auc_tolerance(result.n_test)
