"""Block-based ALS for any number of users, for use when the movie factors are small enough to broadcast.

User-movie pairs are partitioned by user once and cached. In each iteration, every task solves for its
users' factors against the broadcast movie factors and accumulates their contributions to the movies'
normal equations. Only these partial sums are shuffled, by movie shard, to the tasks that solve for the
movie factors. This limits skew: a hot movie is spread across all tasks, and a hot user has at most one
pair per movie.

Iterations process one block at a time and work best with a few large tasks. Grouping and sorting the pairs
holds all of a task's rows at once, so blocks are built in small partitions and then repartitioned.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyfit.frames import cached, get_parallelism
from tallyfit.operators.blocks import (
    BLOCK_SCHEMA,
    Batches,
    as_matrix,
    as_vectors,
    collect_blocks,
    serialize_block,
    deserialize_blocks,
)
from tallyfit.operators.least_squares import (
    PairBatch,
    packed_size,
    solve_normal_equations,
    batch_pairs_by_id,
    build_normal_equations,
)
from tallyfit.operators.ratings import MOVIE, USER
from tallyfit.storage import staged

EQUATION_BYTES_PER_TASK = 256 << 20
MIN_PRODUCTS_PER_TASK = 1_200_000
MIN_RATINGS_PER_SHUFFLED_EQUATION = 5
MAX_RATINGS_PER_TASK = 8_000_000
RATINGS_PER_PART = 1_000_000
PAIRS_PER_BLOCK = 250_000
BATCHES_PER_COMBINE = 50
BYTES_PER_SHARD = 4 << 20
MIN_SHUFFLE_BLOCK_BYTES = 8 << 10


class TrainingRun(NamedTuple):
    """A single ALS training run. ``stops`` maps each model name to the iteration at which to snapshot it."""

    rank: int
    penalty: float
    stops: dict[str, int]

    @property
    def n_iterations(self) -> int:
        return max(self.stops.values())

    def stopping_at(self, iteration: int) -> list[str]:
        return [name for name, n_iter in self.stops.items() if n_iter == iteration]


class _Block(NamedTuple):
    """All pairs for a subset of users, stored twice: batched by user and by row index in the movie table."""

    user_ids: np.ndarray
    user_counts: np.ndarray
    by_user: list[PairBatch]
    movie_rows: np.ndarray
    by_movie: list[PairBatch]

    def solve_users(self, movie_factors: np.ndarray, penalty: float) -> np.ndarray:
        return solve_normal_equations(
            build_normal_equations(self.by_user, movie_factors),
            movie_factors.shape[1],
            penalty * self.user_counts,
        )


def fits_in_memory(
    n_movies: int, runs: Sequence[TrainingRun], broadcast_bytes: int
) -> bool:
    """Return whether all models' movie factors can be broadcast and their normal equations fit in one task."""
    factor_bytes = 8 * n_movies * sum(run.rank * len(run.stops) for run in runs)
    return (
        factor_bytes <= broadcast_bytes
        and _equation_bytes(n_movies, runs) <= EQUATION_BYTES_PER_TASK
    )


def fit(
    ratings: DataFrame, start: DataFrame, runs: Sequence[TrainingRun]
) -> tuple[DataFrame, DataFrame]:
    """Fit all runs and return user and movie tables with ``n_ratings`` and one factor column per model snapshot.

    ``start`` holds the initial factors as ``movie_id, n_ratings, features`` for every rated movie.
    Callers must check ``fits_in_memory`` first.
    """
    movie_table = start.toArrow().sort_by(MOVIE)
    movie_counts = movie_table["n_ratings"].to_numpy()
    initial_factors = as_matrix(
        movie_table["features"], width=max(run.rank for run in runs)
    )
    n_ratings = int(movie_counts.sum())
    n_tasks = _task_count(n_ratings, len(movie_counts), runs, get_parallelism(ratings))
    n_shards = _shard_count(
        _equation_bytes(len(movie_table), runs), n_tasks, get_parallelism(ratings)
    )

    run_states = [(run, initial_factors[:, : run.rank]) for run in runs]
    user_inputs, movie_columns = {}, {}
    with cached(
        _build_user_blocks(ratings, movie_table[MOVIE].to_numpy(), n_ratings, n_tasks)
    ) as blocks:
        for iteration in range(1, max(run.n_iterations for run in runs) + 1):
            active_runs, old_factors = zip(*run_states)
            new_factors = _run_iteration(
                blocks, active_runs, old_factors, movie_counts, n_shards
            )
            for run, old, new in zip(active_runs, old_factors, new_factors):
                for name in run.stopping_at(iteration):
                    user_inputs[name], movie_columns[name] = (
                        old,
                        run.penalty,
                    ), as_vectors(new)
            run_states = [
                (run, new)
                for run, new in zip(active_runs, new_factors)
                if iteration < run.n_iterations
            ]

        # User factors stay local to their tasks during training, so recompute them for each model snapshot.
        users = staged(_user_table(blocks, user_inputs))

    movies = pa.table(
        {MOVIE: movie_table[MOVIE], "n_ratings": movie_counts, **movie_columns}
    )
    return users, ratings.sparkSession.createDataFrame(movies)


def _build_user_blocks(
    ratings: DataFrame, movie_ids: np.ndarray, n_ratings: int, n_tasks: int
) -> DataFrame:
    """Build the user blocks and distribute them across ``n_tasks`` partitions.

    Each combines the same number of intermediate partitions of up to about ``RATINGS_PER_PART`` ratings.
    """
    n_partitions = n_tasks * max(math.ceil(n_ratings / (n_tasks * RATINGS_PER_PART)), 1)
    broadcast_ids = ratings.sparkSession.sparkContext.broadcast(movie_ids)

    def to_blocks(batches: Batches) -> Batches:
        return (
            serialize_block(tuple(_to_block(table, broadcast_ids.value)))
            for table in _rebatch_by_user(batches)
        )

    # Aggregate duplicate pairs before and after a single shuffle, so no task receives all of a hot user's raw ratings.
    pair_schema = f"{USER} bigint, {MOVIE} bigint, n_ratings bigint, rating_sum double"
    by_user = ratings.mapInArrow(_aggregate_duplicate_pairs, pair_schema).repartition(
        n_partitions, USER
    )
    pairs = by_user.groupBy(USER, MOVIE).agg(
        *(F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
    )
    blocks = pairs.sortWithinPartitions(USER).mapInArrow(to_blocks, BLOCK_SCHEMA)
    if n_partitions == n_tasks:
        return blocks
    return (
        blocks.withColumn("task", spark_partition_id() % n_tasks)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def _aggregate_duplicate_pairs(batches: Batches) -> Batches:
    while batch_group := list(islice(batches, BATCHES_PER_COMBINE)):
        grouped = pa.Table.from_batches(batch_group).group_by(
            [USER, MOVIE], use_threads=False
        )
        pairs = grouped.aggregate([("rating", "count"), ("rating", "sum")])
        yield from pairs.rename_columns({"rating_count": "n_ratings"}).to_batches()


def _rebatch_by_user(batches: Batches) -> Iterator[pa.Table]:
    """Regroup user-sorted batches into tables of about ``PAIRS_PER_BLOCK`` rows, splitting only between users."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        user_ids = batch[USER].to_numpy()
        last_user_start = int(np.searchsorted(user_ids, user_ids[-1]))
        if (
            last_user_start
            and sum(map(len, pending)) + last_user_start >= PAIRS_PER_BLOCK
        ):
            yield pa.Table.from_batches([*pending, batch[:last_user_start]])
            pending, batch = [], batch[last_user_start:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _to_block(pairs: pa.Table, movie_ids: np.ndarray) -> _Block:
    user_ids, user_indices = np.unique(pairs[USER].to_numpy(), return_inverse=True)
    movie_indices = np.searchsorted(movie_ids, pairs[MOVIE].to_numpy())
    n_ratings = pairs["n_ratings"].to_numpy()
    rating_sums = pairs["rating_sum"].to_numpy()
    user_counts = np.bincount(user_indices, n_ratings).astype(np.int64)

    user_order, by_user = batch_pairs_by_id(
        user_indices, movie_indices, n_ratings, rating_sums
    )
    movie_rows, by_movie = batch_pairs_by_id(
        movie_indices, user_order.argsort()[user_indices], n_ratings, rating_sums
    )
    return _Block(
        user_ids[user_order], user_counts[user_order], by_user, movie_rows, by_movie
    )


def _run_iteration(
    blocks: DataFrame,
    runs: Sequence[TrainingRun],
    movie_factors: Sequence[np.ndarray],
    movie_counts: np.ndarray,
    n_shards: int,
) -> list[np.ndarray]:
    """Perform one ALS iteration for all runs and return their updated movie factors."""
    broadcast_factors = blocks.sparkSession.sparkContext.broadcast(movie_factors)
    offsets = np.linspace(0, len(movie_counts), n_shards + 1).astype(int)
    shard_slices = [slice(start, end) for start, end in zip(offsets, offsets[1:])]

    def init_equations(n_movies: int) -> list[np.ndarray]:
        return [np.zeros((n_movies, packed_size(run.rank))) for run in runs]

    def sum_movie_equations(batches: Batches) -> Batches:
        totals = init_equations(len(movie_counts))
        is_rated = np.zeros(len(movie_counts), dtype=bool)
        for block in map(_Block._make, deserialize_blocks(batches)):
            is_rated[block.movie_rows] = True
            for run, factors, total in zip(runs, broadcast_factors.value, totals):
                total[block.movie_rows] += build_normal_equations(
                    block.by_movie, block.solve_users(factors, run.penalty)
                )
        for shard, rows in enumerate(shard_slices):
            rated_indices = np.flatnonzero(is_rated[rows])
            yield serialize_block(
                (rated_indices, [total[rows][rated_indices] for total in totals]),
                shard=np.int32(shard),
            )

    def solve_shard(batches: Batches) -> Batches:
        counts = movie_counts[shard_slices[TaskContext.get().partitionId()]]
        totals = init_equations(len(counts))
        for rated_indices, partial_sums in deserialize_blocks(batches):
            for total, partial_sum in zip(totals, partial_sums):
                total[rated_indices] += partial_sum
        yield serialize_block(
            [
                solve_normal_equations(total, run.rank, run.penalty * counts)
                for run, total in zip(runs, totals)
            ]
        )

    equations = blocks.mapInArrow(sum_movie_equations, "shard int, block binary")
    shards = collect_blocks(
        equations.repartitionById(n_shards, "shard").mapInArrow(
            solve_shard, BLOCK_SCHEMA
        )
    )
    broadcast_factors.destroy()
    return [np.concatenate(factor_shards) for factor_shards in zip(*shards)]


def _user_table(
    blocks: DataFrame, inputs: dict[str, tuple[np.ndarray, float]]
) -> DataFrame:
    """Build the user table with one factor column per ``name: (movie_factors, penalty)`` entry in ``inputs``."""
    broadcast_inputs = blocks.sparkSession.sparkContext.broadcast(inputs)

    def solve_users(batches: Batches) -> Batches:
        for block in map(_Block._make, deserialize_blocks(batches)):
            columns = {
                name: as_vectors(block.solve_users(*args))
                for name, args in broadcast_inputs.value.items()
            }
            yield pa.record_batch(
                {USER: block.user_ids, "n_ratings": block.user_counts, **columns}
            )

    factor_schema = ", ".join(f"{name} array<double>" for name in inputs)
    return blocks.mapInArrow(
        solve_users, f"{USER} bigint, n_ratings bigint, {factor_schema}"
    )


def _equation_bytes(n_movies: int, runs: Sequence[TrainingRun]) -> int:
    return 8 * n_movies * sum(packed_size(run.rank) for run in runs)


def _task_count(
    n_ratings: int, n_movies: int, runs: Sequence[TrainingRun], parallelism: int
) -> int:
    """Choose a task count for the combined workload of all runs.

    Each task shuffles normal equations for every movie in its partition, so fewer tasks mean less shuffle data.
    """
    compute_limit = (
        n_ratings * sum(packed_size(run.rank) for run in runs) // MIN_PRODUCTS_PER_TASK
    )
    shuffle_limit = n_ratings // (MIN_RATINGS_PER_SHUFFLED_EQUATION * max(n_movies, 1))
    return max(
        min(compute_limit, shuffle_limit, parallelism),
        math.ceil(n_ratings / MAX_RATINGS_PER_TASK),
        2,
    )


def _shard_count(equation_bytes: int, n_tasks: int, parallelism: int) -> int:
    """Choose a shard count that distributes the normal equations without creating tiny shuffle blocks."""
    target_shards = math.ceil(n_tasks * equation_bytes / BYTES_PER_SHARD)
    return max(
        min(target_shards, parallelism, equation_bytes // MIN_SHUFFLE_BLOCK_BYTES), 1
    )
