"""Binary decision trees on continuous feature slots, trained with ``pyspark.ml``.

Examples are compact rows with a ``label`` of 0 or 1, ``slot`` and ``features``. They are expanded to full vectors
only for training, since ``pyspark.ml`` bins every slot of every example anyway.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from tallyfit.frames import cached, get_parallelism
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.operators.blocks import as_matrix
from tallyfit.operators.examples import (
    NO_CATEGORIES,
    UNKNOWN_SLOT,
    CategorySlots,
    slot_column,
)
from tallyfit.storage import temporary_folder

log = logging.getLogger(__name__)

# Each training task builds and shuffles histograms for all active nodes, so it needs many rows to amortize that cost.
EXAMPLES_PER_TASK = 500_000

# Above this depth, cache each example's node id instead of traversing from the root at every level.
MIN_DEPTH_TO_CACHE = 10

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("node_id", "i8"),
        ("depth", "i4"),
        ("slot", "i4"),
        ("threshold", "f8"),
        ("n_pages", "i8"),
        ("n_positive", "i8"),
    ]
)

# Declare both classes so that the model is binary even if the training data contains only one label.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class TreeSettings(NamedTuple):
    """Tree hyperparameters. ``impurity`` is gini or entropy. Each slot has fewer than ``max_bins`` split candidates."""

    impurity: str = "entropy"
    max_depth: int = 10
    max_bins: int = 10


@dataclass(frozen=True, eq=False)
class Tree:
    """A fitted tree stored as an array of ``NODE_DTYPE`` records sorted by id. The depth limit bounds its size.

    The root has id 1. Rows whose value in ``slot`` is at most ``threshold`` go to child ``2 * node_id``
    and the rest to ``2 * node_id + 1``; the slot of a leaf is ``LEAF``. The counts refer to the training
    pages that reach the node. The first ``n_categories`` slots are one-hot encoded categories.
    """

    nodes: np.ndarray
    n_categories: int = 0

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence]) -> Self:
        return cls(np.array([tuple(row) for row in rows], NODE_DTYPE))

    def cut_at(self, max_depth: int) -> Self:
        """Return the tree truncated to ``max_depth``, equivalent to fitting with that lower depth limit."""
        nodes = self.nodes[self.nodes["depth"] <= max_depth]
        nodes["slot"][nodes["depth"] == max_depth] = LEAF
        return type(self)(nodes, self.n_categories)

    def as_table(self) -> pa.Table:
        return pa.table({name: self.nodes[name].copy() for name in NODE_DTYPE.names})

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes with their majority label as ``prediction``. Leaves have a null slot and threshold."""
        nodes = spark.createDataFrame(self.as_table())
        split_cols = {
            name: when(col("slot") != LEAF, col(name)) for name in ("slot", "threshold")
        }
        return nodes.withColumns(
            {
                **split_cols,
                "prediction": (2 * col("n_positive") > col("n_pages")).cast("int"),
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``prediction``, which is 0 on a tie. Supports streaming DataFrames."""

        @arrow_udf("double")
        def probability(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return (
                pa.array(self.probabilities(as_matrix(features), slots.to_numpy()))
                for features, slots in batches
            )

        scored_df = df.withColumn(
            "probability", probability("features", slot_column(df))
        )
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )

    def predict(
        self, features: np.ndarray, slots: np.ndarray | int = UNKNOWN_SLOT
    ) -> np.ndarray:
        """Predict whether each row is class 1 from its numeric features and category slot."""
        return self.probabilities(features, np.broadcast_to(slots, len(features))) > 0.5

    def probabilities(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the fraction of training pages with label 1 in each example's leaf."""
        node_ids = self.nodes["node_id"].copy()
        split_slots = self.nodes["slot"]
        thresholds = self.nodes["threshold"]
        node_idx = np.zeros(len(features), dtype=np.intp)
        while len(rows := np.flatnonzero(split_slots[node_idx] != LEAF)):
            node = node_idx[rows]
            values = (slots[rows] == split_slots[node]).astype(np.float64)
            cols = split_slots[node] - self.n_categories
            values[cols >= 0] = features[rows[cols >= 0], cols[cols >= 0]]
            node_idx[rows] = np.searchsorted(
                node_ids, 2 * node_ids[node] + (values > thresholds[node])
            )
        return self.nodes["n_positive"][node_idx] / np.maximum(
            self.nodes["n_pages"][node_idx], 1
        )


def fit_trees(
    examples: DataFrame,
    grid: Sequence[TreeSettings],
    seed: int = DEFAULT_SEED,
    categories: CategorySlots = NO_CATEGORIES,
) -> list[Tree]:
    """Return one fitted tree per entry of ``grid``.

    Trees are built greedily from the root, so a shallow tree matches the top levels of a deeper one. Only the
    deepest tree for each impurity and bin limit is fitted, and the others are derived by truncating it.
    """
    n_examples = examples.count()
    if n_examples == 0:
        log.warning(
            "there are no examples to fit; the tree will call every page class 0"
        )
        return [Tree.from_rows([(1, 0, LEAF, 0.0, 0, 0)]) for _ in grid]

    # Each fit caches a binned copy of the data, so run only enough concurrent fits to use otherwise idle cores.
    deepest_settings = {
        (settings.impurity, settings.max_bins): settings for settings in sorted(grid)
    }
    n_cores = get_parallelism(examples)
    n_tasks = max(
        math.ceil(n_examples / EXAMPLES_PER_TASK), n_cores // len(deepest_settings), 2
    )
    n_concurrent = math.ceil(3 * n_cores / n_tasks)

    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    full_vectors = array_to_vector(categories.full_vectors(examples)).alias("features")
    train_df = examples.select(label, full_vectors).coalesce(n_tasks)

    @inheritable_thread_target(examples.sparkSession)
    def fit_tree(settings: TreeSettings) -> Tree:
        impurity, max_depth, max_bins = settings
        estimator = DecisionTreeClassifier(
            impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed
        )
        estimator.setCacheNodeIds(max_depth > MIN_DEPTH_TO_CACHE).setCheckpointInterval(
            -1
        )
        return Tree(
            _read_nodes(examples.sparkSession, estimator.fit(train_df)), categories.size
        )

    with cached(train_df), ThreadPoolExecutor(n_concurrent) as pool:
        train_df.count()
        trees = dict(
            zip(deepest_settings, pool.map(fit_tree, deepest_settings.values()))
        )
    return [
        trees[settings.impurity, settings.max_bins].cut_at(settings.max_depth)
        for settings in grid
    ]


def _read_nodes(
    spark: SparkSession, model: DecisionTreeClassificationModel
) -> np.ndarray:
    """Save the model and read back its nodes, since only the saved format exposes their class counts to Python."""
    with temporary_folder(spark, "tree") as temp_dir:
        model.save(f"{temp_dir}/model")
        nodes_df = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
            "id",
            "leftChild",
            "rightChild",
            f"if(leftChild < 0, {LEAF}, split.featureIndex) AS slot",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            "rawCount AS n_pages",
            "impurityStats[1] AS n_positive",
        )
        _, left, right, *values = (
            column.to_numpy() for column in nodes_df.toArrow().sort_by("id").columns
        )

    levels, node_idx, node_ids = [], np.array([0]), np.array([1])
    while len(node_idx):
        depths = np.full(len(node_idx), len(levels))
        levels.append(
            np.rec.fromarrays(
                [node_ids, depths, *(column[node_idx] for column in values)],
                dtype=NODE_DTYPE,
            )
        )
        is_internal = left[node_idx] >= 0
        node_ids = (2 * node_ids[is_internal, None] + [0, 1]).ravel()
        node_idx = np.column_stack(
            [left[node_idx[is_internal]], right[node_idx[is_internal]]]
        ).ravel()
    return np.concatenate(levels)
