import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector

from tallyfit.frames import create_local_df
from tallyfit.operators import encoding, metrics
from tallyfit.operators.encoding import PageEncoder, UnknownCategoryError
from tallyfit.plans import classifiers, features
from tallyfit.plans.inputs import labelled_pages
from tests.support import assert_close_rows, parametrize_tables, collect_sorted_rows

PAGE_SCHEMA = "line_id bigint, category string, numerics array<double>"


def make_pages_df(spark, *pages):
    return create_local_df(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )


def collect_vectors(encoded):
    return [
        vector
        for _, vector in collect_sorted_rows(encoded.select("line_id", "features"))
    ]


def page_arrays(spark, tables):
    _, _, categories, numerics, labels = map(
        np.array, zip(*collect_sorted_rows(labelled_pages(spark, tables)))
    )
    return categories, numerics, labels


def test_unknown_categories_encode_as_zeros_or_raise_in_strict_mode(spark):
    train_pages = make_pages_df(spark, ("news", [0.5]), ("?", [0.0]), ("sport", [2.0]))
    new_pages = make_pages_df(spark, ("sport", [3.0]), ("art", [1.0]))
    encoder = PageEncoder.fit(train_pages)

    assert collect_vectors(encoder.encode(new_pages)) == [[0, 0, 1, 3], [0, 0, 0, 1]]
    assert encoder.encode(train_pages, strict=True).count() == 3
    with pytest.raises(UnknownCategoryError, match="art"):
        encoder.encode(new_pages, strict=True)


def test_zero_variance_features_always_scale_to_zero(spark):
    pages = make_pages_df(
        spark, ("a", [1.0, 0.1]), ("a", [2.0, 0.1]), ("a", [3.0, 0.1])
    )
    encoder = PageEncoder.fit(pages)
    assert collect_vectors(encoder.encode(pages, scaled=True)) == [
        [0, -1, 0],
        [0, 0, 0],
        [0, 1, 0],
    ]
    assert collect_vectors(
        encoder.encode(make_pages_df(spark, ("b", [9.0, 9.0])), scaled=True)
    ) == [[0, 7, 0]]
    assert (
        collect_sorted_rows(PageEncoder.fit(pages.limit(1)).slot_stats().select("std"))
        == [(0,)] * 3
    )


def test_scaling_is_numerically_stable_at_extreme_magnitudes(spark):
    pages = make_pages_df(
        spark, *(("a", [n * 1e300, n * -1e-300, n + 1e9, 1e300]) for n in (1, 2, 3))
    )
    scaled = collect_vectors(PageEncoder.fit(pages).encode(pages, scaled=True))
    np.testing.assert_allclose(
        scaled, [[0, z, -z, z, 0] for z in (-1, 0, 1)], atol=1e-9
    )


def test_dictionary_table_encoding_matches_single_pass_encoding(
    spark, awkward_tables, monkeypatch
):
    expected = collect_sorted_rows(
        features.scaled_unlabelled_features(spark, awkward_tables)
    )
    monkeypatch.setattr(encoding, "CATEGORIES_IN_ONE_PASS", 2)
    assert_close_rows(
        collect_sorted_rows(features.scaled_unlabelled_features(spark, awkward_tables)),
        expected,
    )


def test_scaling_and_fitting_support_high_cardinality_categories(spark, tmp_path):
    # Generate two synthetic pages per category, labelled by the parity of the category index.
    n = 100_002
    line_expr = f"format_string('u\\t\\t\\tc%06d%s\\t%d', id % {n}, repeat('\\t0', 22), id % 2) AS line"
    lines = spark.range(2 * n).selectExpr(
        "id AS line_id", "'file' AS file_name", "id + 2 AS line_no", line_expr
    )
    lines.write.parquet(f"{tmp_path}/labelled_page_lines.parquet")

    slots, _, means, stds = map(
        np.array,
        zip(*collect_sorted_rows(features.feature_stats(spark, str(tmp_path)))),
    )
    _, weights, _ = map(
        np.array,
        zip(*collect_sorted_rows(classifiers.logistic_fit(spark, str(tmp_path)))),
    )

    assert slots.tolist() == list(range(n + 22))
    np.testing.assert_allclose(means[:n], 1 / n)
    np.testing.assert_allclose(stds[:n], np.std(np.arange(2 * n) < 2, ddof=1))
    assert np.sign(weights).tolist() == [-1, 1] * (n // 2) + [0] * 22


def test_scaler_matches_spark_ml(spark, tiny_tables):
    pages = labelled_pages(spark, tiny_tables)
    encoder = PageEncoder.fit(pages)
    scaler = StandardScaler(inputCol="x").fit(
        encoder.encode(pages).select(array_to_vector("features").alias("x"))
    )
    _, _, means, stds = zip(*collect_sorted_rows(encoder.slot_stats()))
    assert means == pytest.approx(scaler.mean.toArray())
    assert stds == pytest.approx(scaler.std.toArray())


@parametrize_tables("tiny", "awkward")
def test_holdout_pages_do_not_leak_into_encoding_or_scaling(spark, tables):
    categories, numerics, _ = page_arrays(spark, tables)
    _, _, split, vectors = map(
        np.array,
        zip(*collect_sorted_rows(features.train_fitted_features(spark, tables))),
    )

    raw = np.column_stack(
        [categories[:, None] == np.unique(categories[split == "train"]), numerics]
    )
    train = raw[split == "train"]
    divisor = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0, ddof=1), np.inf)
    np.testing.assert_allclose(vectors, (raw - train.mean(axis=0)) / divisor, atol=1e-9)


def test_roc_metrics_on_small_dataset(spark):
    scored = create_local_df(
        spark,
        [(0.9, 1), (0.6, 1), (0.4, 1), (0.7, 0), (0.2, 0)],
        "score double, label int",
    )
    assert metrics.evaluate_scores(scored, threshold=0.5).first() == pytest.approx(
        (2, 1, 1, 1, 7 / 12, 2 / 3)
    )
    assert metrics.evaluate_scores(
        scored.filter("label = 1"), threshold=0.5
    ).first() == (2, 0, 0, 1, None, None)
    assert collect_sorted_rows(metrics.roc_curve(scored.filter("label = 0"))) == [
        (0.2, 0, 2, None, 1.0),
        (0.7, 0, 1, None, 0.5),
    ]


def test_auc_across_range_partitions_matches_spark_ml(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    scored = spark.range(20_000).selectExpr(
        "int(id % 2) AS label", "if(id % 3 = 0, 0, sin(id) + id % 2) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    assert metrics.area_under_roc(scored).first().auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.usefixtures("any_merge_tree")
@parametrize_tables("large", "awkward")
def test_approx_auc_is_within_error_bound(spark, tables):
    categories, numerics, labels = page_arrays(spark, tables)
    estimates = collect_sorted_rows(features.approx_feature_auc(spark, tables))

    assert len(estimates) == len(set(categories)) * numerics.shape[1]
    for category, feature, n_positive, n_negative, estimate in estimates:
        positives, negatives = (
            np.sort(numerics[(categories == category) & (labels == y), feature])
            for y in (1, 0)
        )
        negatives_below = (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ) / 2
        assert (n_positive, n_negative) == (len(positives), len(negatives))
        assert estimate == pytest.approx(
            negatives_below.mean() / len(negatives), abs=0.005
        )


def test_approx_auc_is_null_for_single_class_category(spark):
    rows = [("a", [1.0], 1), ("b", [1.0], 1), ("b", [0.0], 0)]
    pages = create_local_df(
        spark, rows, "category string, numerics array<double>, label int"
    )
    estimates = metrics.estimate_feature_auc(
        pages, "category", n_features=1, max_error=0.005
    )
    assert collect_sorted_rows(estimates) == [("a", 0, 1, 0, None), ("b", 0, 1, 1, 1.0)]


@parametrize_tables("large", "awkward")
def test_bin_thresholds_are_observed_values_at_expected_quantiles(spark, tables):
    _, numerics, _ = page_arrays(spark, tables)
    cuts = collect_sorted_rows(features.approx_feature_bins(spark, tables))

    assert [row[:2] for row in cuts] == [
        (feature, cut) for feature in range(22) for cut in range(1, 10)
    ]
    for feature, cut, threshold, n_pages in cuts:
        values = numerics[:, feature]
        assert n_pages == len(values) and threshold in values
        assert (
            np.mean(values < threshold) - 0.01
            <= cut / 10
            <= np.mean(values <= threshold) + 0.01
        )
