"""Tune a classifier on labelled pages, then classify new pages as ephemeral or evergreen."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.operators.encoding import PageEncoder
from tallyfit.operators.logistic import GradientDescentSettings, fit_logistic
from tallyfit.operators.page_classifier import PageClassifier
from tallyfit.operators.splits import TRAIN, filter_splits, split_by_key
from tallyfit.operators.trees import TreeSettings, fit_trees
from tallyfit.operators.tuning import Learner, TuningResult, build_settings_grid, tune
from tallyfit.sources.output_tables import publish_snapshot
from tallyfit.sources.parsed import ParsedLines

log = logging.getLogger(__name__)

# Number of predictions to log as a spot check.
N_SHOWN_PREDICTIONS = 20


@dataclass(frozen=True)
class ClassifierSpec:
    """Classifier configuration: the learner, whether it needs standardized features, and its hyperparameter grid."""

    learner: Learner
    scaled: bool
    grid: Sequence[tuple]


# Default search spaces: 50 decision tree and 36 logistic regression configurations.
TREE_SEARCH_SPACE = {
    "impurity": ("gini", "entropy"),
    "max_depth": (3, 5, 10, 15, 20),
    "max_bins": (3, 5, 10, 50, 100),
}
LOGISTIC_SEARCH_SPACE = {
    "iterations": (5, 10, 20, 60),
    "step": (10.0, 50.0, 100.0),
    "fraction": (0.5, 0.8, 1.0),
}

TREE = ClassifierSpec(
    fit_trees, scaled=False, grid=build_settings_grid(TreeSettings, **TREE_SEARCH_SPACE)
)
LOGISTIC = ClassifierSpec(
    fit_logistic,
    scaled=True,
    grid=build_settings_grid(GradientDescentSettings, **LOGISTIC_SEARCH_SPACE),
)


def tune_classifier(
    pages: DataFrame,
    spec: ClassifierSpec,
    seed: int = DEFAULT_SEED,
    encode_from_train: bool = False,
) -> tuple[PageClassifier, TuningResult]:
    """Run a grid search on one split of the labelled pages; return the refitted best model and the tuning result.

    Category encoding and scaling are fitted on all labelled pages. With ``encode_from_train``, only the train
    split is used, which prevents leakage of held-out feature values. ``pages`` is scanned several times,
    so it should be materialized or come from ``ParsedLines.parsed_once``.
    """
    pages = split_by_key(pages, "line_id", seed)
    encoder = PageEncoder.fit(
        filter_splits(pages, TRAIN) if encode_from_train else pages
    )
    log.info(
        "%d labelled pages", pages.count() if encode_from_train else encoder.n_pages
    )
    examples = encoder.examples(pages, spec.scaled)
    category_slots = encoder.category_slots(spec.scaled)
    tuning_result = tune(examples, spec.learner, spec.grid, seed, category_slots)
    log.info(
        "best of %d trials: %s, test AUC %s",
        len(spec.grid),
        tuning_result.settings,
        tuning_result.test.auc,
    )
    return PageClassifier(encoder, spec.scaled, tuning_result.model), tuning_result


def classify_pages(
    labelled: ParsedLines,
    unlabelled: ParsedLines,
    spec: ClassifierSpec,
    output_path: str,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    encode_from_train: bool = False,
    strict_categories: bool = False,
) -> DataFrame:
    """Tune a classifier on the labelled pages and return predictions for all unlabelled pages.

    Writes the ``predictions``, ``trials`` and ``classifier`` snapshot tables and the ``quarantine`` table
    under ``output_path``. Each prediction includes the best hyperparameters, ``n_test`` and ``test_auc``,
    so it can be traced to its model.

    ``strict`` raises ``MalformedLineError`` on a malformed line, and ``strict_categories`` raises
    ``UnknownCategoryError`` on an unlabelled page with an unseen category. In either case, only the
    quarantine table is written.
    """
    with labelled.parsed_once(f"{output_path}/quarantine", strict) as labelled_pages:
        unlabelled_pages = unlabelled.load(f"{output_path}/quarantine", strict)
        classifier, tuning_result = tune_classifier(
            labelled_pages, spec, seed, encode_from_train
        )
    classified_pages = classifier.classify(unlabelled_pages, strict_categories).drop(
        "probability"
    )
    publish_snapshot(tuning_result.trials, f"{output_path}/trials")
    classifier.save(labelled_pages.sparkSession, f"{output_path}/classifier")

    provenance = {
        name: lit(value) for name, value in tuning_result.settings._asdict().items()
    }
    provenance["n_test"] = lit(tuning_result.test.n_examples).cast("bigint")
    provenance["test_auc"] = lit(tuning_result.test.auc).cast("double")
    predictions = publish_snapshot(
        classified_pages.withColumns(provenance), f"{output_path}/predictions"
    )

    for page in predictions.orderBy("line_id").take(N_SHOWN_PREDICTIONS):
        log.info("%s %s", page.url, page.class_name)
    return predictions
