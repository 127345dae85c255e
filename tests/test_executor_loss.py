"""Results must not change when executor loss removes all cached blocks and shuffle files."""

import pytest
from pyspark.sql.functions import col, sin

from tallyfit.operators import als_blocks, blocks
from tallyfit.operators.als import AlsSettings, fit_als
from tallyfit.operators.logistic import GradientDescentSettings, fit_logistic
from tallyfit.operators.metrics import roc_curve
from tallyfit.plans.inputs import rating_history
from tests.support import assert_close_rows, collect_sorted_rows


def simulate_executor_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def simulate_executor_loss_before_each_pass(spark, monkeypatch):
    original_collect = blocks.collect_blocks

    def collect_after_executor_loss(results):
        simulate_executor_loss(spark)
        return original_collect(results)

    for module in (blocks, als_blocks):
        monkeypatch.setattr(module, "collect_blocks", collect_after_executor_loss)


def test_als_recovers_from_executor_loss(spark, tiny_tables, monkeypatch):
    ratings = rating_history(spark, tiny_tables)
    settings = AlsSettings(iterations=3)
    expected = collect_sorted_rows(fit_als(ratings, settings).vectors())

    simulate_executor_loss_before_each_pass(spark, monkeypatch)
    model = fit_als(ratings, settings)
    simulate_executor_loss(spark)

    assert_close_rows(collect_sorted_rows(model.vectors()), expected)


def test_minibatch_gradient_descent_recovers_from_executor_loss(spark, monkeypatch):
    df = spark.range(500).repartition(4)
    examples = df.selectExpr(
        "id AS line_id", "id % 2 AS label", "array(sin(id)) AS features"
    )
    grid = [GradientDescentSettings(iterations=3, fraction=0.5)]
    [expected] = fit_logistic(examples, grid)

    simulate_executor_loss_before_each_pass(spark, monkeypatch)

    assert fit_logistic(examples, grid)[0].weights == pytest.approx(expected.weights)


def test_running_totals_recover_from_executor_loss(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    curve = roc_curve(
        spark.range(5000).select(
            sin("id").alias("score"), (col("id") % 2).alias("label")
        )
    )
    expected = collect_sorted_rows(curve)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(curve) == expected
