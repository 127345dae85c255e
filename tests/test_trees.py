from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from tallyfit.operators.metrics import confusion_matrix
from tallyfit.operators.trees import TreeSettings, fit_trees
from tallyfit.plans import classifiers, features
from tests.support import make_examples_df, parametrize_tables, collect_sorted_rows


def entropy_after_split(values, labels, threshold):
    weighted_entropy = 0.0
    for child_labels in (labels[values <= threshold], labels[values > threshold]):
        class_counts = np.unique_counts(child_labels).counts
        weighted_entropy -= class_counts @ np.log(class_counts / len(child_labels))
    return weighted_entropy


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, size=(600, 4)).astype(float)
    return x, (x[:, 0] + x[:, 1] * (x[:, 2] > 4) + rng.normal(0, 2, 600) > 9).astype(
        int
    )


def test_separable_data_is_fit_exactly_with_enough_bins(spark):
    x = np.arange(10.0)[:, None]
    y = np.arange(10) >= 5
    fine_tree, coarse_tree = fit_trees(
        make_examples_df(spark, x, y),
        [TreeSettings("gini", 3, 10), TreeSettings("gini", 3, 3)],
    )
    assert collect_sorted_rows(fine_tree.node_table(spark)) == [
        (1, 0, 0, 4.5, 10, 5, 0),
        (2, 1, None, None, 5, 0, 0),
        (3, 1, None, None, 5, 5, 1),
    ]
    assert np.sum(coarse_tree.predict(x) != y) == 2


def test_root_split_minimises_entropy(spark, noisy):
    x, y = noisy
    [tree] = fit_trees(make_examples_df(spark, x, y), [TreeSettings("entropy", 1, 100)])
    min_entropy = min(
        entropy_after_split(column, y, threshold)
        for column in x.T
        for threshold in range(11)
    )
    root = tree.nodes[0]
    assert entropy_after_split(
        x[:, root["slot"]], y, root["threshold"]
    ) == pytest.approx(min_entropy)


def test_truncated_trees_match_trees_trained_to_same_depth(spark, noisy):
    x, y = noisy
    examples_df = make_examples_df(spark, x, y)
    vectors_df = examples_df.withColumn("features", array_to_vector("features"))
    grid = [TreeSettings("gini", depth, 5) for depth in (2, 12, 4)]

    for settings, tree in zip(grid, fit_trees(examples_df, grid)):
        expected_df = (
            DecisionTreeClassifier(maxDepth=settings.max_depth, maxBins=5)
            .fit(vectors_df)
            .transform(vectors_df)
        )
        assert collect_sorted_rows(
            tree.score(examples_df)["line_id", "prediction"]
        ) == collect_sorted_rows(expected_df["line_id", "prediction"])


@pytest.mark.parametrize(
    ("labels", "probability"), [([0, 0], 0.0), ([1, 1], 1.0), ([0, 1], 0.5), ([1], 1.0)]
)
def test_unsplittable_data_produces_single_leaf(spark, labels, probability):
    examples_df = make_examples_df(spark, [[1.0]] * len(labels), labels)
    [tree] = fit_trees(examples_df, [TreeSettings()])
    assert set(
        collect_sorted_rows(tree.score(examples_df).select("probability", "prediction"))
    ) == {(probability, probability > 0.5)}


@parametrize_tables("small", "awkward")
def test_node_table_has_exact_page_counts(spark, tables):
    _, y, x = map(
        np.array, zip(*collect_sorted_rows(features.page_features(spark, tables)))
    )
    pending_masks = {1: np.ones(len(y), bool)}
    thresholds = defaultdict(set)
    n_correct = 0
    nodes = collect_sorted_rows(classifiers.tree_fit(spark, tables))

    for (
        node_id,
        depth,
        feature_index,
        threshold,
        n_pages,
        n_positive,
        prediction,
    ) in nodes:
        node_mask = pending_masks.pop(node_id)
        assert depth == int(np.log2(node_id)) <= 10
        assert (n_pages, n_positive, prediction) == (
            node_mask.sum(),
            y[node_mask].sum(),
            y[node_mask].mean() > 0.5,
        )
        if feature_index is None:
            n_correct += np.sum(y[node_mask] == prediction)
        else:
            thresholds[feature_index].add(threshold)
            pending_masks[2 * node_id] = node_mask & (x[:, feature_index] <= threshold)
            pending_masks[2 * node_id + 1] = node_mask & (
                x[:, feature_index] > threshold
            )

    assert not pending_masks
    assert max(map(len, thresholds.values())) <= 9
    assert n_correct / len(y) > 0.8


def test_holdout_probabilities_match_training_positive_rates_and_generalise(
    spark, small_tables
):
    rows = collect_sorted_rows(
        classifiers.tree_holdout_predictions(spark, small_tables)
    )
    _, label, split, probability, prediction = map(np.array, zip(*rows))
    train_mask = split == "train"

    assert list(prediction) == list(probability > 0.5)
    for leaf_probability in set(probability):
        assert label[
            train_mask & (probability == leaf_probability)
        ].mean() == pytest.approx(leaf_probability)
    assert np.mean(prediction[~train_mask] == label[~train_mask]) > 0.6


def test_depth_curve_matches_default_tree_auc_at_default_depth(spark, small_tables):
    curve = collect_sorted_rows(
        classifiers.tree_depth_curve(spark, small_tables, max_depth=12)
    )
    default_metrics_df = confusion_matrix(
        classifiers.tree_holdout_predictions(spark, small_tables), "split"
    )
    auc_by_split = dict(default_metrics_df.select("split", "auc").collect())
    assert [depth for depth, _, _ in curve] == list(range(1, 13))
    assert curve[9] == (10, auc_by_split["train"], auc_by_split["validation"])
    assert curve[0][1] < curve[9][1] < curve[11][1]
