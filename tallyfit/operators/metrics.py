"""Binary classification metrics computed from the ``label``, ``score`` and ``prediction`` columns.

A metric that requires both classes is null if either is missing.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    zeroifnull,
)

from tallyfit.functions.sketches import merge_group
from tallyfit.functions.vectors import constant_array
from tallyfit.operators.running import with_running_totals

CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")


def confusion_matrix(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's confusion counts and the ``auc`` of its predicted classes."""
    actual = col("label") == 1
    predicted = col("prediction") == 1
    counts = predictions.groupBy(*group_cols).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(~actual & ~predicted).alias("tn"),
        count_if(actual & ~predicted).alias("fn"),
    )
    return counts.withColumn("auc", _auc_from_confusion_counts())


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Return one ROC point per distinct score: ``tp``, ``fp`` and their rates at or above that ``threshold``."""
    roc_counts = _cumulative_roc_counts(scored_df)
    return roc_counts.select(
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "all_positives").alias("tpr"),
        try_divide("fp", "all_negatives").alias("fpr"),
    )


def area_under_roc(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's exact ``auc``: the probability that a positive outscores a negative, ties counting half."""
    return (
        _cumulative_roc_counts(scored_df, *group_cols)
        .groupBy(*group_cols)
        .agg(*_class_count_exprs(), _auc_from_scores().alias("auc"))
    )


def evaluate_scores(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute confusion counts and ROC AUC, classifying scores above ``threshold`` as positive.

    ``auc_classes`` evaluates the thresholded predictions; ``auc_scores`` evaluates the ranking by raw score.
    """
    predicted = (col("score") > threshold).cast("int")
    positives = col("positives")
    negatives = col("negatives")
    cells = (
        positives * predicted,
        negatives * predicted,
        negatives * (1 - predicted),
        positives * (1 - predicted),
    )
    counts = [
        zeroifnull(F.sum(cell)).alias(name)
        for name, cell in zip(CONFUSION_COUNTS, cells)
    ]
    summary = _cumulative_roc_counts(scored_df).agg(
        *counts, _auc_from_scores().alias("auc_scores")
    )
    return summary.select(
        *CONFUSION_COUNTS,
        _auc_from_confusion_counts().alias("auc_classes"),
        "auc_scores",
    )


def estimate_feature_auc(
    pages: DataFrame, group_col: str, n_features: int, max_error: float
) -> DataFrame:
    """Compute ``approx_auc`` for each feature in ``numerics`` within each group, in one pass.

    Quantile sketches summarize each class, in each merge group, as ``n`` equally weighted points.
    Their CDF is within ``1 / 2n`` plus the sketch's rank error of the true CDF. The AUC error is bounded
    by the sum of both classes' CDF errors, which the sketch parameters below keep under ``max_error``.
    """
    n_points = math.ceil(2 / max_error)
    accuracy = math.ceil(8 / max_error)
    probabilities = constant_array([(i + 0.5) / n_points for i in range(n_points)])
    sketches = [
        percentile_approx(col("numerics")[i], probabilities, accuracy)
        for i in range(n_features)
    ]
    quantiles = (
        pages.groupBy(group_col, "label", merge_group())
        .agg(count("*").alias("n_pages"), array(*sketches).alias("sketches"))
        .select(
            group_col,
            "label",
            "n_pages",
            posexplode("sketches").alias("feature", "points"),
        )
        .withColumn("score", explode("points"))
    )
    # The data has been reduced to quantile points, so it is small enough for a regular window.
    window = Window.partitionBy(group_col, "feature").orderBy(desc("score"))
    roc_counts = _class_weights_by_score(
        quantiles, col("n_pages"), group_col, "feature"
    ).withColumn("tp", F.sum("positives").over(window))
    auc_df = roc_counts.groupBy(group_col, "feature").agg(
        *_class_count_exprs(), _auc_from_scores().alias("approx_auc")
    )
    return auc_df.withColumns(
        {name: expr(f"{name} div {n_points}") for name in ("n_positive", "n_negative")}
    )


def _class_weights_by_score(
    scored_df: DataFrame, weight: Column, *group_cols: str
) -> DataFrame:
    """Sum the weights of the ``positives`` and ``negatives`` at each distinct score."""
    return scored_df.groupBy(*group_cols, "score").agg(
        F.sum(weight * col("label")).alias("positives"),
        F.sum(weight * (1 - col("label"))).alias("negatives"),
    )


def _cumulative_roc_counts(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    class_counts = _class_weights_by_score(scored_df, lit(1), *group_cols)
    return with_running_totals(
        class_counts,
        [desc("score")],
        {"tp": "positives", "fp": "negatives"},
        group_cols,
    )


def _class_count_exprs() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _auc_from_scores() -> Column:
    u_statistic = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )


def _auc_from_confusion_counts() -> Column:
    """Return the mean of TPR and TNR, using a common denominator so that equal AUCs compare equal."""
    tp, fp, tn, fn = (col(name).cast("double") for name in CONFUSION_COUNTS)
    return try_divide(tp * (fp + tn) + tn * (tp + fn), 2 * (tp + fn) * (fp + tn))
