"""The alternating least squares (ALS) update: solve for one side's factors while the other side's are fixed.

The vector ``v`` of a user or movie with ``n`` ratings ``r`` minimises the sum of ``(r - v.x)^2`` plus
``penalty * n * |v|^2``, where ``x`` is the rating's fixed-side vector. It therefore solves the normal
equations ``(sum of x x' + penalty * n * I) v = sum of r x``. These sums allow partial aggregation in
each task, so an id's ratings never have to be shuffled to a single partition.

Equations are stored *packed*, as the upper triangle of the matrix with the right-hand side as the last column.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.operators.blocks import Batches, as_matrix, as_vectors
from tallyfit.operators.joins import lookup_join

# Rating pairs as matrices of fixed-side indices, rating counts and rating sums, with one row per id being solved.
# Ids with the same number of pairs share a batch, which is processed in one batched matrix multiplication.
PairBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def solve_factors(
    pairs: DataFrame, id_col: str, fixed_factors: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Solve for the factors of each id in ``id_col`` that has a pair matching ``fixed_factors``.

    ``pairs`` comes from ``aggregate_rating_pairs``. ``fixed_factors`` has the other side's id as its first
    column, plus ``features``. Returns the id column, ``n_ratings`` and ``features``.
    """
    fixed_id_col = fixed_factors.columns[0]
    terms = [
        (
            f"sum(n_ratings * double(features[{i}]) * features[{j}])"
            if j < rank
            else f"sum(rating_sum * features[{i}])"
        )
        for i, j in zip(*_packed_indices(rank))
    ]
    equations = (
        lookup_join(
            pairs, fixed_factors.select(fixed_id_col, "features"), [fixed_id_col]
        )
        .groupBy(id_col)
        .agg(F.sum("n_ratings").alias("n"), expr(f"array({', '.join(terms)})"))
    )

    def solve_batches(batches: Batches) -> Batches:
        for ids, n_ratings, packed in (batch.columns for batch in batches):
            vectors = solve_normal_equations(
                as_matrix(packed), rank, penalty * n_ratings.to_numpy()
            )
            yield pa.record_batch(
                {id_col: ids, "n_ratings": n_ratings, "features": as_vectors(vectors)}
            )

    return equations.mapInArrow(
        solve_batches, f"{id_col} bigint, n_ratings bigint, features array<double>"
    )


def packed_size(rank: int) -> int:
    """Return the number of values in one packed system of equations."""
    return rank * (rank + 3) // 2


def batch_pairs_by_id(
    ids: np.ndarray,
    fixed_indices: np.ndarray,
    n_ratings: np.ndarray,
    rating_sums: np.ndarray,
) -> tuple[np.ndarray, list[PairBatch]]:
    """Group pairs by id and batch the ids by pair count. Return the ids, in batch row order, and the batches."""
    columns = (
        fixed_indices.astype(np.int32),
        n_ratings.astype(np.min_scalar_type(n_ratings.max())),
        rating_sums,
    )
    sort_order = np.argsort(ids * (fixed_indices.max() + 1) + fixed_indices)
    unique_ids, starts, sizes = np.unique(
        ids[sort_order], return_index=True, return_counts=True
    )
    batches = []
    for size in np.unique(sizes):
        pair_indices = sort_order[starts[sizes == size, None] + np.arange(size)]
        batches.append(tuple(column[pair_indices] for column in columns))
    return unique_ids[np.argsort(sizes, kind="stable")], batches


def build_normal_equations(
    batches: list[PairBatch], fixed_factors: np.ndarray
) -> np.ndarray:
    """Build the packed normal equations for each row of the batches."""
    rank = fixed_factors.shape[1]
    flat_indices = np.ravel_multi_index(_packed_indices(rank), (rank + 1, rank + 1))

    # Add a column for the rating sums so that one matrix product yields both sides of the equations.
    padded_factors = np.pad(fixed_factors, [(0, 0), (0, 1)])
    equations = []
    for fixed_indices, n_ratings, rating_sums in batches:
        vectors = padded_factors.take(fixed_indices, axis=0)
        weighted = vectors * n_ratings[..., None]
        weighted[..., rank] = rating_sums
        equations.append(
            (vectors.mT @ weighted)
            .reshape(len(fixed_indices), -1)
            .take(flat_indices, axis=1)
        )
    return np.concatenate(equations)


def solve_normal_equations(
    packed: np.ndarray, rank: int, ridge: np.ndarray
) -> np.ndarray:
    """Solve each row of packed equations after adding its ``ridge`` term to the diagonal."""
    if not np.isfinite(packed).all():
        raise OverflowError(
            "some ratings are so large that their squares exceed double precision"
        )
    offsets = np.zeros((rank, rank + 1), dtype=np.intp)
    offsets[_packed_indices(rank)] = np.arange(packed_size(rank))
    matrices = packed.take(np.maximum(offsets[:, :rank], offsets[:, :rank].T), axis=1)
    matrices[:, range(rank), range(rank)] += ridge[:, None]
    return np.linalg.solve(matrices, packed.take(offsets[:, rank:], axis=1))[..., 0]


def _packed_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(rank, m=rank + 1)
