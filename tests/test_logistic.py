import numpy as np
import pytest

from tallyfit.operators.logistic import (
    GradientDescentSettings,
    LogisticModel,
    fit_logistic,
    mean_log_loss,
)
from tallyfit.plans import classifiers, features
from tests.independent import reference_gradient_descent
from tests.support import make_examples_df, parametrize_tables, collect_sorted_rows

POINTS = [[1, 2], [2, -1], [-1, 0.5], [-2, -1], [0.5, 0.5], [-0.3, 1]]
LABELS = [1, 1, 0, 0, 0, 1]


def log_loss(x, y, weights):
    return np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))


@pytest.fixture
def pages(spark, tables):
    _, y, x = map(
        np.array,
        zip(*collect_sorted_rows(features.scaled_page_features(spark, tables))),
    )
    return x, y


def test_fit_returns_expected_weights(spark):
    [model] = fit_logistic(
        make_examples_df(spark, POINTS, LABELS), [GradientDescentSettings(iterations=5)]
    )
    assert model.weights == pytest.approx([2.46889467, 1.26197485])
    assert model.n_updates == 5


def test_convergence_requires_at_least_two_updates(spark):
    [model] = fit_logistic(
        make_examples_df(spark, [[1, 0], [1, 0]], [0, 1]), [GradientDescentSettings()]
    )
    assert (model.weights, model.n_updates) == ([0, 0], 2)


def test_grid_fit_matches_individual_fits_after_repartitioning(spark):
    examples_df = make_examples_df(spark, POINTS * 5, LABELS * 5)
    grid = [
        GradientDescentSettings(4, 10, 0.5),
        GradientDescentSettings(2, 10, 0.5),
        GradientDescentSettings(3, 50, 1.0),
    ]
    for settings, model in zip(grid, fit_logistic(examples_df, grid, seed=3)):
        [individual_model] = fit_logistic(
            examples_df.repartition(3), [settings], seed=3
        )
        assert model.weights == pytest.approx(individual_model.weights)
        assert model.n_updates == individual_model.n_updates == settings.iterations
    assert fit_logistic(examples_df, grid[:1], seed=3) != fit_logistic(
        examples_df, grid[:1], seed=4
    )


def test_minibatch_is_resampled_each_iteration(spark):
    # Examples are one-hot, so each weight changes only after its example has been sampled.
    examples_df = make_examples_df(spark, np.eye(400), [1] * 400)
    models = fit_logistic(
        examples_df, [GradientDescentSettings(n, 10, 0.5) for n in (1, 2, 3)]
    )
    assert [np.mean(np.array(model.weights) > 0) for model in models] == pytest.approx(
        [0.5, 0.75, 0.875], abs=0.08
    )


def test_empty_minibatches_do_not_update_weights(spark):
    [model] = fit_logistic(
        make_examples_df(spark, POINTS, LABELS), [GradientDescentSettings(3, 10, 1e-9)]
    )
    assert (model.weights, model.n_updates) == ([0, 0], 0)


def test_probabilities_and_loss_are_finite_for_large_margins(spark):
    scored_df = LogisticModel([1e4], 1).score(
        make_examples_df(spark, [[1], [-1], [0]], [0, 0, 1])
    )
    assert collect_sorted_rows(
        scored_df.select("line_id", "probability", "prediction")
    ) == [(0, 1.0, 1), (1, 0.0, 0), (2, 0.5, 0)]
    assert mean_log_loss(scored_df) == pytest.approx((1e4 + np.log(2)) / 3)


def test_invalid_minibatch_fraction_raises(spark):
    with pytest.raises(ValueError, match="fraction"):
        fit_logistic(
            make_examples_df(spark, POINTS, LABELS),
            [GradientDescentSettings(fraction=1.5)],
        )


@parametrize_tables("small", "awkward")
def test_loss_curve_matches_reference_gradient_descent(spark, tables, pages):
    expected = [
        (step, iteration, log_loss(*pages, weights), update_norm)
        for step in (10, 50, 100)
        for iteration, (weights, update_norm) in enumerate(
            reference_gradient_descent(*pages, step), start=1
        )
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(classifiers.logistic_loss_curve(spark, tables)),
        expected,
        rtol=1e-6,
    )


@parametrize_tables("small", "awkward")
def test_minibatch_loss_is_close_to_full_batch_loss(spark, tables, pages):
    _, weights, losses = map(
        np.array,
        zip(*collect_sorted_rows(classifiers.logistic_minibatch_fit(spark, tables))),
    )
    *_, (full_batch_weights, _) = reference_gradient_descent(*pages, step=10)
    assert losses == pytest.approx(log_loss(*pages, weights))
    assert losses[0] <= log_loss(*pages, full_batch_weights) + 0.01 + 10 / len(pages[1])
