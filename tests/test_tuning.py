from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tallyfit.frames import create_local_df
from tallyfit.jobs.classify import (
    LOGISTIC,
    LOGISTIC_SEARCH_SPACE,
    TREE,
    TREE_SEARCH_SPACE,
    classify_pages,
)
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING
from tallyfit.operators.logistic import GradientDescentSettings, LogisticModel
from tallyfit.operators.page_classifier import CLASS_NAMES, PageClassifier
from tallyfit.operators.tuning import (
    EvaluationMetrics,
    best_trial_index,
    evaluate,
    tune,
)
from tallyfit.plans import classifiers, features, inputs
from tallyfit.sources.output_tables import SnapshotTable
from tallyfit.sources.quarantine import read_quarantine
from tests.awkward import CATEGORIES, make_page_line
from tests.support import (
    make_examples_df,
    make_line_rows,
    collect_sorted_rows,
    write_tables,
)


def balanced_accuracy(row):
    return (row.tp / (row.tp + row.fn) + row.tn / (row.fp + row.tn)) / 2


@pytest.fixture(scope="module")
def class_sizes(spark, small_tables):
    counts_df = (
        features.split_pages(spark, small_tables).groupBy("split", "label").count()
    )
    return {(split, label): n for split, label, n in counts_df.collect()}


@pytest.mark.parametrize(
    ("areas", "best"), [([0.7, 0.9, 0.9, 0.1], 2), ([0.0, None], 0), ([None, None], 1)]
)
def test_selects_last_trial_with_highest_auc(areas, best):
    assert best_trial_index([EvaluationMetrics(auc=auc) for auc in areas]) == best


def test_tune_selects_on_validation_and_excludes_test_split_from_refit(spark):
    rows = [
        (1, 1, [1.0], "train"),
        (2, 1, [1.0], "train"),
        (3, 1, [1.0], "validation"),
        (4, 0, [-1.0], "validation"),
    ]
    rows += [(5, 0, [1.0], "test"), (6, 1, [-1.0], "test")]
    examples_df = create_local_df(
        spark, rows, "line_id long, label int, features array<double>, split string"
    )
    calls = []

    def fake_learner(train_df, grid, seed, categories):
        calls.append((sorted(row.line_id for row in train_df.collect()), list(grid)))
        return [LogisticModel([settings.step], 1) for settings in grid]

    grid = [GradientDescentSettings(step=1.0), GradientDescentSettings(step=-1.0)]
    tuning_result = tune(examples_df, fake_learner, grid)

    assert calls == [([1, 2], grid), ([1, 2, 3, 4], grid[:1])]
    assert collect_sorted_rows(
        tuning_result.trials.select("trial", "validation_auc", "best", "test_auc")
    ) == [
        (0, 1.0, True, 0.0),
        (1, 0.0, False, None),
    ]


@pytest.mark.parametrize(
    ("query", "choices"),
    [
        (classifiers.tree_grid, TREE_SEARCH_SPACE),
        (classifiers.logistic_grid, LOGISTIC_SEARCH_SPACE),
    ],
)
def test_grid_search_evaluates_all_combinations_on_same_split(
    spark, small_tables, class_sizes, query, choices
):
    trials = query(spark, small_tables).orderBy("trial").collect()
    best_trial = max(trials, key=lambda trial: (trial.validation_auc, trial.trial))

    assert [trial[1:4] for trial in trials] == list(product(*choices.values()))
    for trial in trials:
        assert trial.tp + trial.fn == class_sizes["validation", 1]
        assert trial.fp + trial.tn == class_sizes["validation", 0]
        assert trial.validation_auc == pytest.approx(balanced_accuracy(trial))
        assert trial.best == (trial.test_auc is not None) == (trial is best_trial)
    assert best_trial.test_auc > 0.6


def test_both_classifiers_are_compared_on_the_same_pages(
    spark, small_tables, class_sizes
):
    results = classifiers.compare_classifiers(spark, small_tables).collect()
    assert len({row[:2] for row in results}) == len(results) == 6
    for row in results:
        assert row.n_pages == sum(class_sizes.values())
        assert (row.tp + row.fn, row.fp + row.tn) == (
            class_sizes[row.split, 1],
            class_sizes[row.split, 0],
        )
        assert row.auc == pytest.approx(balanced_accuracy(row))
        assert row.auc > 0.58


@pytest.mark.parametrize("method", [TREE, LOGISTIC], ids=["tree", "logistic"])
def test_job_classifies_all_pages_and_matches_reloaded_classifier(
    spark, awkward_tables, tmp_path, method
):
    labelled_lines = inputs.labelled_page_lines(spark, awkward_tables)
    unlabelled_lines = inputs.unlabelled_page_lines(spark, awkward_tables)

    predictions_df = classify_pages(
        labelled_lines,
        unlabelled_lines,
        replace(method, grid=method.grid[:3]),
        str(tmp_path),
    )

    columns = ["line_id", "url", "prediction", "class_name"]
    reloaded_predictions_df = PageClassifier.load(
        spark, f"{tmp_path}/classifier"
    ).classify(unlabelled_lines.records())
    assert collect_sorted_rows(predictions_df.select(columns)) == collect_sorted_rows(
        reloaded_predictions_df.select(columns)
    )
    assert collect_sorted_rows(
        predictions_df.select("line_id", "url")
    ) == collect_sorted_rows(unlabelled_lines.records().select("line_id", "url"))
    assert collect_sorted_rows(
        predictions_df.select("prediction", "class_name").distinct()
    ) == list(enumerate(CLASS_NAMES))

    best_trial_df = SnapshotTable(spark, f"{tmp_path}/trials").read().filter("best")
    shared_columns = [*method.grid[0]._fields, "test_auc"]
    assert collect_sorted_rows(
        predictions_df.select(shared_columns).distinct()
    ) == collect_sorted_rows(best_trial_df.select(shared_columns))
    assert collect_sorted_rows(
        read_quarantine(spark, f"{tmp_path}/quarantine")
    ) == collect_sorted_rows(labelled_lines.rejects().union(unlabelled_lines.rejects()))


@pytest.mark.parametrize(
    "job", [classifiers.tree_classify_job, classifiers.logistic_classify_job]
)
def test_jobs_classify_separable_synthetic_pages_end_to_end(spark, tmp_path, job):
    def make_page_rows(labelled):
        """Build synthetic pages plus two malformed lines. The first numeric feature encodes the class named by the URL."""
        page_lines = [
            make_page_line(
                CLASS_NAMES[n % 2],
                CATEGORIES[n % 7],
                f"{n % 2 + n / 1000}",
                label=n % 2 if labelled else None,
            )
            for n in range(300)
        ]
        return make_line_rows(["header", None, "short\tline", *page_lines])

    tables = write_tables(
        tmp_path,
        {
            "labelled_page_lines": make_page_rows(True),
            "unlabelled_page_lines": make_page_rows(False),
        },
    )
    predictions = job(spark, tables).collect()

    assert len(predictions) == 300
    assert sum(page.class_name == page.url for page in predictions) >= 285


def test_models_exceeding_broadcast_limit_are_evaluated_in_batches(spark, configure):
    examples_df = make_examples_df(spark, [[1], [-1], [2]], [1, 0, 0]).withColumn(
        "split", lit("test")
    )
    models = [LogisticModel([weight], 1) for weight in (1.0, -1.0, 0.0)]
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert [
        metrics.auc for metrics in evaluate(models, examples_df, ["test"])["test"]
    ] == [0.75, 0.25, 0.5]
