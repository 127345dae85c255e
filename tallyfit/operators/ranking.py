"""Exact top-``n`` search of candidate vectors by dot product with each query vector.

Both sides are hash-partitioned by id into blocks of bounded size. A task processes one *tile* (a query block
paired with a candidate block) at a time and emits only each query's top ``n``; a window merges the results
across tiles. No vector is broadcast or collected, so either side may be very large, and the scored cross product
is never materialized as rows. Within a tile, candidates whose norm is too small to make the top ``n`` are pruned.

Excluded (``barred``) pairs can far outnumber a tile's vectors, so a tile is never fully loaded. Its candidates are
read first and held in memory, while its queries are streamed in small *slices*, each with its own excluded pairs.
A pair reaches its tile in a single shuffle, unless duplicates would overload that tile and must be removed first.
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from itertools import groupby, pairwise
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyfit.frames import get_parallelism
from tallyfit.operators.blocks import Batches, as_matrix
from tallyfit.operators.hot_keys import RowEstimate, estimate_rows
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.tile_search import MATCH_SCHEMA, best_matches

VECTORS_PER_BLOCK = 1 << 17
EXCLUDED_PAIRS_PER_TILE = 1 << 22
BARRED_PAIRS_PER_SLICE = 1 << 18
BARRED_PAIRS_OF_A_HOT_QUERY = 1 << 15
MOST_HOT_QUERIES = 1 << 10
MIN_PAIRS_PER_TASK = 1 << 23
COPIES_WORTH_A_SHUFFLE = 16
DEDUP_RATIO_THRESHOLD = 0.1
TASKS_PER_CORE = 32


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    barred: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """Return the top ``n`` candidates for each query, ordered by descending score, then ascending id.

    Both DataFrames have a unique id as their first column and a ``features`` column. ``barred`` lists
    id pairs to exclude. The result has the query id, ``rank``, the candidate id and ``score``.

    Instead of ``barred``, pass ``within`` to name a zero-based group id column in both DataFrames. Each query
    is then scored only against candidates in its own group, and a candidate may appear in several groups.
    """
    if n < 1:
        raise ValueError(f"a list needs at least one place, not {n}")
    if barred is not None and within is not None:
        raise ValueError("pairs cannot be barred within groups")
    query_id = queries.columns[0]
    candidate_id = candidates.columns[0]
    group = (lit(0) if within is None else col(within)).alias("group")
    queries = queries.select(col(query_id).alias("query"), "features", group)
    candidates = candidates.select(
        col(candidate_id).alias("candidate"), "features", group
    )
    n_excluded = 0
    if barred is not None:
        pairs = (
            barred.select(query_id, candidate_id)
            .toDF("query", "candidate")
            .filter(isnotnull("query"))
        )
        size = estimate_rows(
            pairs, "query", BARRED_PAIRS_OF_A_HOT_QUERY, MOST_HOT_QUERIES
        )
        pairs = _deduplicate_hot_queries(
            lookup_join(pairs, candidates.select("candidate"), ["candidate"], "semi"),
            size,
        )
        n_excluded = size.n_rows
    if within is None:
        tiling = _Tiling.to_fit(
            queries.count(), candidates.count(), n_excluded, get_parallelism(queries)
        )
    else:
        tiling = _Tiling.to_fit_groups(queries, candidates)

    tiled_df = tiling.place(queries, _RowType.QUERY).unionByName(
        tiling.place(candidates, _RowType.CANDIDATE)
    )
    if barred is not None:
        tiled_df = tiled_df.unionByName(
            tiling.place(pairs.select("*", group), _RowType.BARRED_PAIR)
        )

    slices_per_tile = tiling.slices_per_tile
    matches_df = tiling.deliver(tiled_df).mapInArrow(
        lambda batches: _rank_tiles(batches, slices_per_tile, n), MATCH_SCHEMA
    )
    if tiling.candidate_blocks > 1:
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "candidate")
        )
        matches_df = matches_df.withColumn("rank", rank).filter(col("rank") <= n)
    return matches_df.toDF(query_id, "rank", candidate_id, "score")


def _deduplicate_hot_queries(pairs: DataFrame, size: RowEstimate) -> DataFrame:
    """Deduplicate the excluded pairs of hot queries. Duplicates do not affect results, so the rest skip this shuffle.

    All pairs are deduplicated if the rest also have a high duplicate ratio, or if the hot key list reaches its limit.
    """
    n_non_hot_rows = size.n_rows - sum(size.hot_keys.values())
    has_many_duplicates = (
        n_non_hot_rows - size.n_distinct > DEDUP_RATIO_THRESHOLD * n_non_hot_rows
    )
    if has_many_duplicates or len(size.hot_keys) == MOST_HOT_QUERIES:
        return pairs.distinct()
    is_hot = col("query").isin(list(size.hot_keys))
    return pairs.filter(~is_hot).unionByName(pairs.filter(is_hot).distinct())


class _RowType(IntEnum):
    QUERY = 0
    CANDIDATE = 1
    BARRED_PAIR = 2


class _Tiling(NamedTuple):
    query_blocks: int
    candidate_blocks: int
    n_tasks: int
    query_slices: int

    @classmethod
    def to_fit(
        cls, n_queries: int, n_candidates: int, n_excluded: int, n_cores: int
    ) -> Self:
        """Choose enough blocks to bound per-tile memory and keep the cluster utilized."""
        candidate_blocks = max(math.ceil(n_candidates / VECTORS_PER_BLOCK), 1)
        n_tiles = max(
            min(n_queries * n_candidates / MIN_PAIRS_PER_TASK, n_cores),
            n_excluded / EXCLUDED_PAIRS_PER_TILE,
        )
        query_blocks = math.ceil(
            max(n_queries / VECTORS_PER_BLOCK, n_tiles / candidate_blocks, 1)
        )
        n_tiles = query_blocks * candidate_blocks
        query_slices = max(
            math.ceil(n_excluded / (n_tiles * BARRED_PAIRS_PER_SLICE)), 1
        )
        return cls(
            query_blocks,
            candidate_blocks,
            min(n_tiles, TASKS_PER_CORE * n_cores),
            query_slices,
        )

    @classmethod
    def to_fit_groups(cls, queries: DataFrame, candidates: DataFrame) -> Self:
        """Choose a tiling that splits every group into as many blocks as the largest group needs."""
        union_df = queries.select("group", lit(1).alias("is_query")).union(
            candidates.select("group", lit(0))
        )
        sizes_df = union_df.groupBy("group").agg(
            F.sum("is_query").alias("queries"), count("*").alias("all")
        )
        group_stats = sizes_df.agg(
            count("*"), F.max("queries"), F.max(col("all") - col("queries"))
        ).first()
        n_groups, n_queries, n_candidates = (size or 1 for size in group_stats)
        tiling = cls.to_fit(n_queries, n_candidates, 0, 1)
        n_cores = get_parallelism(queries)
        target_tasks = max(
            math.ceil(n_groups * n_queries * n_candidates / MIN_PAIRS_PER_TASK), n_cores
        )
        return tiling._replace(
            n_tasks=min(
                target_tasks, n_groups * tiling.n_tiles, TASKS_PER_CORE * n_cores
            )
        )

    @property
    def n_tiles(self) -> int:
        """The number of tiles in each group."""
        return self.query_blocks * self.candidate_blocks

    @property
    def slices_per_tile(self) -> int:
        """The number of slices per tile. Slices are numbered tile by tile, with each tile's candidate slice first."""
        return 1 + self.query_slices

    def place(self, rows: DataFrame, role: _RowType) -> DataFrame:
        """Assign each row a ``tile``. Rows with no id column for one side are replicated to all blocks of that side."""
        replication_factor = {
            _RowType.QUERY: self.candidate_blocks,
            _RowType.CANDIDATE: self.query_blocks,
        }.get(role, 1)
        if replication_factor > COPIES_WORTH_A_SHUFFLE:
            # A small input has few partitions. Repartition so that a few tasks do not write all the replicas.
            rows = rows.repartition(self.n_tasks, rows.columns[0])

        def assign_block(id_col: str, n_blocks: int) -> Column:
            if id_col in rows.columns:
                return pmod(xxhash64(id_col), lit(n_blocks))
            return explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))

        tile = (
            col("group") * self.n_tiles
            + col("query_block") * self.candidate_blocks
            + col("candidate_block")
        )
        defaults = {"query": lit(0), "candidate": lit(0), "features": lit(None)}
        return (
            rows.withColumn("query_block", assign_block("query", self.query_blocks))
            .withColumn(
                "candidate_block", assign_block("candidate", self.candidate_blocks)
            )
            .withColumns(
                {
                    name: default
                    for name, default in defaults.items()
                    if name not in rows.columns
                }
            )
            .select(
                tile.alias("tile"),
                lit(role.value).alias("role"),
                col("query").cast("bigint"),
                col("candidate").cast("bigint"),
                "features",
            )
        )

    def deliver(self, tiled_df: DataFrame) -> DataFrame:
        """Repartition rows by ``tile`` and sort each partition by ``slice``.

        Derived columns are computed after the shuffle to reduce the amount of data shuffled.
        """
        query_slice = 1 + pmod(F.hash("query"), lit(self.query_slices))
        slice_in_tile = when(col("role") == _RowType.CANDIDATE.value, 0).otherwise(
            query_slice
        )
        # Empty arrays rather than nulls: long runs of null arrays are very slow to convert to Arrow.
        features = when(col("role") == _RowType.BARRED_PAIR.value, array()).otherwise(
            col("features")
        )
        # Tiles are small but compute-heavy, so assign partitions explicitly rather than by data size.
        return (
            tiled_df.repartitionById(
                self.n_tasks, (col("tile") % self.n_tasks).cast("int")
            )
            .withColumn("slice", col("tile") * self.slices_per_tile + slice_in_tile)
            .drop("tile")
            .sortWithinPartitions("slice")
            .withColumn("features", features)
        )


def _rank_tiles(batches: Batches, slices_per_tile: int, n: int) -> Batches:
    for _, slices in groupby(
        _iter_slices(batches), lambda rows: _slice_number(rows) // slices_per_tile
    ):
        candidates = _filter_by_role(next(slices), _RowType.CANDIDATE)
        if not len(candidates):
            continue
        candidate_ids = candidates["candidate"].to_numpy()
        candidate_vectors = as_matrix(candidates["features"])
        for rows in slices:
            queries = _filter_by_role(rows, _RowType.QUERY)
            excluded_pairs = _filter_by_role(rows, _RowType.BARRED_PAIR)
            if len(queries):
                yield from best_matches(
                    queries["query"].to_numpy(),
                    as_matrix(queries["features"]),
                    candidate_ids,
                    candidate_vectors,
                    n,
                    excluded_pairs if len(excluded_pairs) else None,
                ).to_batches()


def _iter_slices(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``slice`` into one table per slice."""
    sub_batches = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["slice"]).run_ends.to_pylist()]
        )
    )
    return (
        pa.Table.from_batches(slice_batches)
        for _, slice_batches in groupby(sub_batches, _slice_number)
    )


def _slice_number(rows: pa.RecordBatch | pa.Table) -> int:
    return rows["slice"][0].as_py()


def _filter_by_role(rows: pa.Table, role: _RowType) -> pa.Table:
    return rows.filter(pc.equal(rows["role"], role.value))
