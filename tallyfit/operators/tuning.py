"""Hyperparameter tuning for classifiers by grid search on a fixed validation split.

Examples are compact rows with ``line_id``, ``label``, ``slot``, ``features`` and ``split``.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from tallyfit.frames import create_local_df
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.operators.blocks import as_matrix, as_vectors
from tallyfit.operators.examples import NO_CATEGORIES, CategorySlots, slot_column
from tallyfit.operators.joins import get_broadcast_limit
from tallyfit.operators.metrics import confusion_matrix
from tallyfit.operators.splits import TEST, TRAIN, VALIDATION, filter_splits

Settings = TypeVar("Settings", bound=tuple)

_SQL_TYPES = {str: "string", int: "int", float: "double"}


class Classifier(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to the examples."""

    def predict(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Predict whether each row is class 1 from its numeric features and category slot."""


# Takes examples, a grid of settings, a seed and the category slots, and returns one classifier per entry of the grid.
Learner = Callable[
    [DataFrame, Sequence[Settings], int, CategorySlots], Sequence[Classifier]
]


class EvaluationMetrics(NamedTuple):
    """A classifier's confusion matrix and AUC on a set of examples. ``auc`` is computed from hard predictions."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0
    auc: float | None = None

    @property
    def n_examples(self) -> int:
        return self.tp + self.fp + self.tn + self.fn


@dataclass(frozen=True)
class TuningResult:
    """The table of ``trials``, the best ``settings``, the refitted ``model`` and its ``test`` metrics."""

    trials: DataFrame
    settings: tuple
    model: Classifier
    test: EvaluationMetrics


def build_settings_grid(kind: type[Settings], **choices: Sequence) -> list[Settings]:
    """Return the Cartesian product of ``choices`` as ``kind`` instances, with the last field varying fastest."""
    return [kind(**dict(zip(choices, values))) for values in product(*choices.values())]


def settings_schema(kind: type[Settings]) -> str:
    """Return a DDL schema string for the fields of a settings type."""
    return ", ".join(
        f"{name} {_SQL_TYPES[field_type]}"
        for name, field_type in kind.__annotations__.items()
    )


def evaluate(
    models: Sequence[Classifier], examples: DataFrame, splits: Sequence[str]
) -> dict[str, list[EvaluationMetrics]]:
    """Return every model's metrics on each named split. Models that together fit the broadcast limit share one pass."""
    if len(models) > 1 and len(pickle.dumps(models)) > get_broadcast_limit(examples):
        mid = len(models) // 2
        left_metrics, right_metrics = (
            evaluate(subset, examples, splits)
            for subset in (models[:mid], models[mid:])
        )
        return {split: left_metrics[split] + right_metrics[split] for split in splits}

    @arrow_udf("array<int>")
    def predictions(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for features, slots in batches:
            inputs = as_matrix(features), slots.to_numpy()
            yield as_vectors(
                np.column_stack([model.predict(*inputs) for model in models]).astype(
                    np.int32
                )
            )

    scored_df = filter_splits(examples, *splits).select(
        "split",
        "label",
        posexplode(predictions("features", slot_column(examples))).alias(
            "model", "prediction"
        ),
    )
    metrics = {
        (row[0], row[1]): EvaluationMetrics(*row[2:])
        for row in confusion_matrix(scored_df, "split", "model").collect()
    }
    return {
        split: [
            metrics.get((split, i), EvaluationMetrics()) for i in range(len(models))
        ]
        for split in splits
    }


def best_trial_index(metrics: Sequence[EvaluationMetrics]) -> int:
    """Return the index of the highest AUC. An undefined AUC ranks lowest, and ties go to the last trial."""
    return max(
        range(len(metrics)),
        key=lambda i: (metrics[i].auc is not None, metrics[i].auc or 0.0, i),
    )


def tune(
    examples: DataFrame,
    learner: Learner,
    grid: Sequence[Settings],
    seed: int = DEFAULT_SEED,
    categories: CategorySlots = NO_CATEGORIES,
) -> TuningResult:
    """Fit the grid on train, select the best settings by validation AUC, refit on both splits and evaluate on test."""
    if not grid:
        raise ValueError("the grid has no settings")
    candidate_models = learner(filter_splits(examples, TRAIN), grid, seed, categories)
    validation_metrics = evaluate(candidate_models, examples, [VALIDATION])[VALIDATION]
    best_idx = best_trial_index(validation_metrics)

    [model] = learner(
        filter_splits(examples, TRAIN, VALIDATION), [grid[best_idx]], seed, categories
    )
    [test_metrics] = evaluate([model], examples, [TEST])[TEST]

    trial_rows = [
        (
            trial,
            *settings,
            *metrics,
            trial == best_idx,
            test_metrics.auc if trial == best_idx else None,
        )
        for trial, (settings, metrics) in enumerate(zip(grid, validation_metrics))
    ]
    schema = (
        f"trial int, {settings_schema(type(grid[best_idx]))}, tp bigint, fp bigint, tn bigint, fn bigint, "
        "validation_auc double, best boolean, test_auc double"
    )
    return TuningResult(
        create_local_df(examples.sparkSession, trial_rows, schema),
        grid[best_idx],
        model,
        test_metrics,
    )
