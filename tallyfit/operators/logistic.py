"""Logistic regression by mini-batch gradient descent, without an intercept or regularization.

``pyspark.ml`` fits this model with L-BFGS, which has no step size or batch fraction to tune. Here each
iteration is one Spark job over cached blocks of examples, and tasks return only gradient sums.
Any number of hyperparameter settings are trained together in that same job.

Examples are compact rows with a unique ``line_id``, a ``label`` of 0 or 1, ``slot`` and ``features``. Category slot
scaling is precomputed into one margin per category, so the cost per example is independent of the category count.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from tallyfit.frames import cached, create_local_df, get_parallelism
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.functions.vectors import constant_array, dot, sigmoid
from tallyfit.operators.blocks import (
    Batches,
    as_matrix,
    serialize_block,
    sum_over_blocks,
)
from tallyfit.operators.examples import (
    NO_CATEGORIES,
    UNKNOWN_SLOT,
    CategorySlots,
    slot_column,
)

log = logging.getLogger(__name__)

# Convergence tolerance: a run stops once the update norm is below this fraction of max(weight norm, 1).
TOLERANCE = 0.001

MIN_VALUES_PER_TASK = 250_000


class GradientDescentSettings(NamedTuple):
    """Iteration ``t`` uses learning rate ``step / sqrt(t)`` and the mean gradient of a random ``fraction`` of rows."""

    iterations: int = 60
    step: float = 10.0
    fraction: float = 1.0


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights, one per dense vector slot. Without training examples, the weights are empty and margins are 0.

    ``category_margins`` holds the category slots' total margin contribution for each category, with unknown last.
    """

    weights: list[float]
    n_updates: int
    category_margins: Sequence[float] = (0.0,)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` of label 1 and ``prediction``. Supports streaming DataFrames."""
        margin_index = pmod(slot_column(df), lit(len(self.category_margins)))
        margin = get(constant_array(self.category_margins), margin_index)
        if self._numeric_weights:
            margin += dot(col("features"), constant_array(self._numeric_weights))
        return df.withColumn("margin", margin).withColumns(
            {
                "probability": sigmoid(col("margin")),
                "prediction": (col("margin") > 0).cast("int"),
            }
        )

    def predict(
        self, features: np.ndarray, slots: np.ndarray | int = UNKNOWN_SLOT
    ) -> np.ndarray:
        """Predict whether each row of a numeric feature matrix is class 1, given its category slot."""
        margins = (
            features @ self._numeric_weights
            if self.weights
            else np.zeros(len(features))
        )
        return margins + np.take(self.category_margins, slots) > 0

    @property
    def _numeric_weights(self) -> list[float]:
        return self.weights[len(self.category_margins) - 1 :]


def fit_logistic(
    examples: DataFrame,
    grid: Sequence[GradientDescentSettings],
    seed: int = DEFAULT_SEED,
    categories: CategorySlots = NO_CATEGORIES,
) -> list[LogisticModel]:
    """Fit one model per entry of ``grid``, in as many passes as the longest run needs.

    Settings that differ only in their number of iterations use snapshots of the same run.
    """
    longest_settings = {
        (settings.step, settings.fraction): settings for settings in sorted(grid)
    }
    with _cached_as_blocks(examples, seed, categories) as blocks:
        runs = dict(
            zip(
                longest_settings,
                _run_gradient_descent(blocks, list(longest_settings.values())),
            )
        )
    return [
        runs[step, fraction].model_after(iterations, categories)
        for iterations, step, fraction in grid
    ]


def compute_loss_history(
    examples: DataFrame,
    grid: Sequence[GradientDescentSettings],
    seed: int = DEFAULT_SEED,
    categories: CategorySlots = NO_CATEGORIES,
) -> DataFrame:
    """Return the ``update_length`` and the resulting ``log_loss`` over all examples for each update of each run."""
    rows = []
    with _cached_as_blocks(examples, seed, categories) as blocks:
        for run in _run_gradient_descent(blocks, grid):
            if not run.updates:
                continue
            weight_history = _Folded.of(
                np.array([update.weights for update in run.updates]), categories
            )
            *losses, n_examples = blocks.total(partial(_loss_sums, weight_history))
            _, step, fraction = run.settings
            for update, loss in zip(run.updates, losses):
                rows.append(
                    (step, fraction, update.iteration, loss / n_examples, update.length)
                )
    schema = "step double, fraction double, iteration int, log_loss double, update_length double"
    return create_local_df(examples.sparkSession, rows, schema)


def mean_log_loss(scored_df: DataFrame) -> float | None:
    """Compute the mean log loss from ``label`` and ``margin``. Numerically stable for any finite margin."""
    margin = col("margin")
    loss = (
        greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - col("label") * margin
    )
    return scored_df.agg(avg(loss)).first()[0]


class _GradientUpdate(NamedTuple):
    iteration: int
    weights: np.ndarray
    length: float


@dataclass
class _DescentHistory:
    """The current weights and update history of one gradient descent run."""

    settings: GradientDescentSettings
    weights: np.ndarray
    updates: list[_GradientUpdate] = field(default_factory=list)

    def __post_init__(self) -> None:
        iterations, step, fraction = self.settings
        if iterations < 1 or step <= 0 or not 0 < fraction <= 1:
            raise ValueError(
                f"iterations and step must be positive and fraction in (0, 1]: {self.settings}"
            )

    def wants(self, iteration: int) -> bool:
        threshold = TOLERANCE * max(np.linalg.norm(self.weights), 1.0)
        has_converged = len(self.updates) > 1 and self.updates[-1].length < threshold
        return iteration <= self.settings.iterations and not has_converged

    def advance(self, iteration: int, gradient: np.ndarray) -> None:
        delta = self.settings.step / math.sqrt(iteration) * gradient
        self.weights = self.weights - delta
        self.updates.append(
            _GradientUpdate(iteration, self.weights, float(np.linalg.norm(delta)))
        )

    def model_after(self, iterations: int, categories: CategorySlots) -> LogisticModel:
        applied_updates = [
            update for update in self.updates if update.iteration <= iterations
        ]
        weights = (
            applied_updates[-1].weights
            if applied_updates
            else np.zeros_like(self.weights)
        )
        [margins] = _Folded.of(weights[None], categories).category_margins
        return LogisticModel(weights.tolist(), len(applied_updates), margins.tolist())


class _Folded(NamedTuple):
    """Weight vectors converted to per-category margins and numeric weights for scoring compact examples."""

    category_margins: np.ndarray
    numeric_weights: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray, categories: CategorySlots) -> "_Folded":
        category_weights, numeric_weights = np.split(weights, [categories.size], axis=1)
        margin_deltas = np.pad(
            category_weights * (categories.present - categories.absent),
            [(0, 0), (0, 1)],
        )
        return cls(
            (category_weights @ categories.absent)[:, None] + margin_deltas,
            numeric_weights,
        )

    def margins(self, slots: np.ndarray, features: np.ndarray) -> np.ndarray:
        return self.category_margins[:, slots] + self.numeric_weights @ features.T


# The sampling keys, labels, category slots and numeric feature matrix of a few thousand examples.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class _ExampleBlocks(NamedTuple):
    """All examples as blocks. ``n_slots`` is the dense vector length, or 0 if there are no examples."""

    frame: DataFrame
    n_tasks: int
    n_slots: int
    categories: CategorySlots

    def total(self, block_fn: Callable[[_Block], np.ndarray]) -> np.ndarray:
        return sum_over_blocks(self.frame, self.n_tasks, block_fn)


@contextmanager
def _cached_as_blocks(
    examples: DataFrame, seed: int, categories: CategorySlots
) -> Iterator[_ExampleBlocks]:
    sampling_key = xxhash64(lit(f"batches {seed}"), "line_id").alias("key")
    keyed_df = examples.select(sampling_key, "label", slot_column(examples), "features")
    with cached(
        keyed_df.mapInArrow(_to_blocks, "n_numerics int, n_values bigint, block binary")
    ) as blocks:
        n_slots, n_values = blocks.agg(
            F.max("n_numerics") + categories.size, F.sum("n_values")
        ).first()
        if n_slots is None:
            log.warning(
                "there are no examples to fit; the model will call every page class 0"
            )
        # Each pass does little work per value, so use only enough tasks to keep the cluster busy.
        n_tasks = min(
            math.ceil((n_values or 1) / MIN_VALUES_PER_TASK),
            4 * get_parallelism(blocks),
        )
        yield _ExampleBlocks(
            blocks.select("block").coalesce(n_tasks), n_tasks, n_slots or 0, categories
        )


def _to_blocks(batches: Batches) -> Batches:
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        labels = batch["label"].to_numpy().astype(np.int8)
        features = as_matrix(batch["features"])
        block = keys, labels, batch["slot"].to_numpy(), features
        yield serialize_block(
            block,
            n_numerics=np.int32(features.shape[1]),
            n_values=np.int64(features.size + len(keys)),
        )


def _run_gradient_descent(
    blocks: _ExampleBlocks, grid: Sequence[GradientDescentSettings]
) -> list[_DescentHistory]:
    """Run gradient descent from zero weights for each grid entry, sharing each pass over the data."""
    runs, (absent, present) = [
        _DescentHistory(settings, np.zeros(blocks.n_slots)) for settings in grid
    ], blocks.categories
    for iteration in count(1):
        active_runs = [run for run in runs if run.wants(iteration)]
        if not active_runs or not blocks.n_slots:
            return runs
        weights = _Folded.of(
            np.array([run.weights for run in active_runs]), blocks.categories
        )
        fractions = np.array([run.settings.fraction for run in active_runs])
        for run, sums in zip(
            active_runs,
            blocks.total(partial(_gradient_sums, weights, fractions, iteration)),
        ):
            category_residuals, numeric_gradient, [n_sampled] = np.split(
                sums, [len(absent) + 1, -1]
            )
            if n_sampled:
                category_gradient = (
                    category_residuals.sum() * absent
                    + category_residuals[:-1] * (present - absent)
                )
                run.advance(
                    iteration,
                    np.concatenate([category_gradient, numeric_gradient]) / n_sampled,
                )


def _gradient_sums(
    weights: _Folded, fractions: np.ndarray, iteration: int, block: _Block
) -> np.ndarray:
    """Return one row per run: the sample's residual sums by category, numeric gradient sums, and size."""
    keys, labels, slots, features = block
    sample_mask = _uniform_from_keys(keys, iteration) < fractions[:, None]
    with np.errstate(over="ignore"):
        residuals = (
            1.0 / (1.0 + np.exp(-weights.margins(slots, features))) - labels
        ) * sample_mask
    n_margins = weights.category_margins.shape[1]
    category_residuals = [
        np.bincount(slots % n_margins, row, n_margins) for row in residuals
    ]
    return np.column_stack(
        [category_residuals, residuals @ features, sample_mask.sum(axis=1)]
    )


def _loss_sums(weights: _Folded, block: _Block) -> np.ndarray:
    """Return the block's total log loss for each weight vector, followed by its example count."""
    _, labels, slots, features = block
    margins = weights.margins(slots, features)
    return np.append(
        (np.logaddexp(0.0, margins) - labels * margins).sum(axis=1), len(labels)
    )


def _uniform_from_keys(keys: np.ndarray, iteration: int) -> np.ndarray:
    """Return the ``iteration``-th value in [0, 1) of the SplitMix64 sequence seeded by each key."""
    bits = keys + np.uint64(iteration * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11) / 2.0**53
