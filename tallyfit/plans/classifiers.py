"""Queries for fitting, tuning, evaluating and applying page classifiers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfit.frames import create_local_df
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.jobs.classify import (
    LOGISTIC,
    LOGISTIC_SEARCH_SPACE,
    TREE,
    ClassifierSpec,
    classify_pages,
    tune_classifier,
)
from tallyfit.operators.encoding import PageEncoder
from tallyfit.operators.logistic import (
    GradientDescentSettings,
    mean_log_loss,
    compute_loss_history,
)
from tallyfit.operators.metrics import evaluate_scores
from tallyfit.operators.page_classifier import PageClassifier
from tallyfit.operators.splits import (
    SPLITS,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_by_key,
)
from tallyfit.operators.trees import TreeSettings
from tallyfit.operators.tuning import Classifier, evaluate
from tallyfit.plans.inputs import (
    labelled_page_lines,
    labelled_pages,
    new_pages,
    unlabelled_page_lines,
)
from tallyfit.storage import scratch_path


def tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a decision tree on all labelled pages with the default settings and return its non-empty nodes."""
    with _training_pages(spark, tables_dir) as training:
        [tree] = training.fit(TREE, [TreeSettings()])
    return tree.node_table(spark).filter(col("n_pages") > 0)


def tree_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a default tree on the train split only and return the split and prediction of every labelled page."""
    with _training_pages(spark, tables_dir) as training:
        [tree] = training.fit(TREE, [TreeSettings()], [TRAIN])
    examples = training.encoder.examples(
        split_by_key(labelled_pages(spark, tables_dir), "line_id")
    )
    return tree.score(examples).select(
        "line_id", "label", "split", "probability", "prediction"
    )


def tree_depth_curve(
    spark: SparkSession, tables_dir: str, max_depth: int = 20
) -> DataFrame:
    """Return train and validation AUC for each depth limit, from a single fit, to detect overfitting."""
    depths = range(1, max_depth + 1)
    with _training_pages(spark, tables_dir) as training:
        trees = training.fit(
            TREE, [TreeSettings(max_depth=depth) for depth in depths], [TRAIN]
        )
        metrics_by_split = evaluate(trees, training.examples(TREE), [TRAIN, VALIDATION])
    rows = [
        (depth, train.auc, validation.auc)
        for depth, train, validation in zip(depths, *metrics_by_split.values())
    ]
    return create_local_df(
        spark, rows, "max_depth int, train_auc double, validation_auc double"
    )


def tree_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search 50 tree configurations and return validation metrics and the refitted best model's test AUC."""
    return _run_tuning_trials(spark, tables_dir, TREE)


def tree_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the unlabelled pages with the best of 50 decision trees."""
    return _classify(spark, tables_dir, TREE)


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weights fitted by full-batch gradient descent on all standardized labelled pages."""
    model = default_logistic_classifier(spark, tables_dir).model
    weights = create_local_df(
        spark, enumerate(model.weights), "slot int, weight double"
    )
    return weights.withColumn("n_updates", lit(model.n_updates))


def logistic_minibatch_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weights fitted on random 50% mini-batches, with their log loss on all labelled pages."""
    with _training_pages(spark, tables_dir) as training:
        [model] = training.fit(LOGISTIC, [GradientDescentSettings(fraction=0.5)])
        loss = mean_log_loss(model.score(training.examples(LOGISTIC)))
    weights = create_local_df(
        spark, enumerate(model.weights), "slot int, weight double"
    )
    return weights.withColumn("log_loss", lit(loss).cast("double"))


def logistic_loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training loss per iteration for each step size in the grid, to check convergence."""
    grid = [
        GradientDescentSettings(step=step) for step in LOGISTIC_SEARCH_SPACE["step"]
    ]
    with _training_pages(spark, tables_dir) as training:
        curve = compute_loss_history(
            training.examples(LOGISTIC),
            grid,
            categories=training.encoder.category_slots(scaled=True),
        )
    return curve.select(
        col("step").cast("int"), "iteration", "log_loss", "update_length"
    )


def logistic_score_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability and class of each unlabelled page with the default logistic model."""
    return default_logistic_classifier(spark, tables_dir).classify(
        new_pages(spark, tables_dir)
    )


def logistic_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the default logistic model's confusion matrix and its AUC from predicted classes and from scores."""
    with _training_pages(spark, tables_dir) as training:
        [model] = training.fit(LOGISTIC, [GradientDescentSettings()])
    scored = model.score(
        training.encoder.examples(labelled_pages(spark, tables_dir), scaled=True)
    )
    return evaluate_scores(scored.withColumnRenamed("margin", "score"), threshold=0.0)


def logistic_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search 36 logistic configurations and return validation metrics and the refitted best model's test AUC."""
    return _run_tuning_trials(spark, tables_dir, LOGISTIC)


def logistic_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the unlabelled pages with the best of 36 logistic models."""
    return _classify(spark, tables_dir, LOGISTIC)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the default tree and logistic models on the same train split and evaluate them on each split."""
    rows = []
    with _training_pages(spark, tables_dir) as training:
        for name, method, settings in (
            ("tree", TREE, TreeSettings()),
            ("logistic", LOGISTIC, GradientDescentSettings()),
        ):
            metrics_by_split = evaluate(
                training.fit(method, [settings], [TRAIN]),
                training.examples(method),
                SPLITS,
            )
            rows += [
                (name, split, training.encoder.n_pages, *metrics)
                for split, [metrics] in metrics_by_split.items()
            ]
    schema = "model string, split string, n_pages bigint, tp bigint, fp bigint, tn bigint, fn bigint, auc double"
    return create_local_df(spark, rows, schema)


def default_logistic_classifier(spark: SparkSession, tables_dir: str) -> PageClassifier:
    """Fit logistic regression with the default settings on all standardized labelled pages."""
    with _training_pages(spark, tables_dir) as training:
        [model] = training.fit(LOGISTIC, [GradientDescentSettings()])
    return PageClassifier(training.encoder, scaled=True, model=model)


class _TrainingPages(NamedTuple):
    """The labelled pages with their split assignments, and the encoder fitted on them."""

    pages: DataFrame
    encoder: PageEncoder

    def examples(self, method: ClassifierSpec) -> DataFrame:
        return self.encoder.examples(self.pages, method.scaled)

    def fit(
        self,
        method: ClassifierSpec,
        grid: Sequence[tuple],
        splits: Sequence[str] = SPLITS,
    ) -> Sequence[Classifier]:
        examples = filter_splits(self.examples(method), *splits)
        return method.learner(
            examples, grid, DEFAULT_SEED, self.encoder.category_slots(method.scaled)
        )


@contextmanager
def _training_pages(spark: SparkSession, tables_dir: str) -> Iterator[_TrainingPages]:
    """Parse the labelled pages once and yield them with a fitted encoder. Only the encoder is usable after exit."""
    with labelled_page_lines(spark, tables_dir).parsed_once() as pages:
        yield _TrainingPages(split_by_key(pages, "line_id"), PageEncoder.fit(pages))


def _run_tuning_trials(
    spark: SparkSession, tables_dir: str, method: ClassifierSpec
) -> DataFrame:
    with labelled_page_lines(spark, tables_dir).parsed_once() as pages:
        return tune_classifier(pages, method)[1].trials


def _classify(
    spark: SparkSession, tables_dir: str, method: ClassifierSpec
) -> DataFrame:
    labelled = labelled_page_lines(spark, tables_dir)
    unlabelled = unlabelled_page_lines(spark, tables_dir)
    return classify_pages(
        labelled, unlabelled, method, scratch_path(spark, "classified")
    )
