"""Near-duplicate detection with HyperMinHash.

Documents with the same shingle set are merged into one *node*. Nodes that match on a band of their compressed
registers share an LSH *bucket*. Two passes cover every pair in a bucket without materializing the pairs:

1. Each node is compared with the *pivot* (the smallest node id) of each of its buckets. This connects large
   clusters of near duplicates in linear time.
2. If a bucket still contains several components, each node outside the largest is compared with all the others.

Both passes partition their nodes into tiles of bounded size. Each tile is first filtered by collision-corrected
similarity estimates, and only the remaining nodes are joined with their full shingle sets to verify the edges.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import lengths_to_offsets, to_binary_array
from tallyfit.llm.components import EDGE_SCHEMA, connected_components
from tallyfit.llm.documents import (
    DOC_KEY_TYPE,
    doc_id_sort_key,
    doc_key,
    select_kept_documents,
    map_slices,
    valid_utf8_text,
)
from tallyfit.llm.groups import explode_range, salted_group_join
from tallyfit.llm.hyperminhash import N_BUCKETS, CandidateFilter, shingle_sets, sketch
from tallyfit.llm.tiles import PEER, PROBE, TARGET, confirm_tiles, screen_tiles
from tallyfit.llm.workspace import Workspace, workspace
from tallyfit.operators.blocks import as_vectors
from tallyfit.operators.joins import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of short texts per tile side. Longer texts are weighted more, so fewer fit.
NODES_PER_SIDE = 512
SHINGLES_PER_SHORT_TEXT = 2000

_SKETCH_SCHEMA = f"doc_key {DOC_KEY_TYPE}, set_id binary, n_shingles bigint, registers binary, bands array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    nodes_per_side: int = NODES_PER_SIDE,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component, nulls last), ``kept`` (true for the one document that supplies that id), ``doc_key`` and ``n_rows``.
    ASCII letters are lowercased. A text shorter than ``shingle_words`` has one shingle; a text with no words has none
    and never matches. Rows with the same id and text form one document with ``n_rows`` above 1.

    There are no false positive edges. The false negative rate for a pair exactly at the threshold is below 1 in 100,000.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie above 0 and at most at 1"
        )
    texts = docs.select(doc_key(), valid_utf8_text())
    screen = CandidateFilter(threshold)

    with workspace(docs.sparkSession, "near-dedup") as work:
        sketches = map_slices(
            texts,
            partial(_compute_sketches, shingle_words=shingle_words, screen=screen),
            _SKETCH_SCHEMA,
        )
        rows = work.stage(sketches.withColumn("row_no", monotonically_increasing_id()))
        documents = work.stage(_assign_node_ids(rows, work))
        representatives = documents.filter(
            (col("node") == col("row_no")) & (col("n_shingles") > 0)
        )
        members = work.stage(
            _build_lsh_buckets(
                rows.join(representatives.select("row_no"), "row_no", "semi"), work
            )
        )

        candidates = rows.withColumnRenamed("row_no", "node").join(
            members.select("node").distinct(), "node"
        )
        candidates = work.stage(candidates.drop("set_id"))
        candidate_texts = lookup_join(
            texts, candidates.select("doc_key", "node"), ["doc_key"]
        ).select("node", "text")
        compute_shingles = partial(_compute_shingle_sets, shingle_words=shingle_words)
        shingles = work.stage(
            map_slices(
                candidate_texts.distinct(),
                compute_shingles,
                "node bigint, shingles binary",
            )
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            with_sketches = _partition_by_tile(
                tiles.join(candidates.drop("doc_key"), "node")
            )
            filtered = with_sketches.mapInArrow(
                partial(screen_tiles, screen=screen), with_sketches.schema
            )
            return _partition_by_tile(filtered.join(shingles, "node")).mapInArrow(
                partial(confirm_tiles, screen=screen), EDGE_SCHEMA
            )

        components = connected_components(
            work.stage(find_edges(_build_pivot_tiles(members, nodes_per_side, work))),
            work,
        )
        remaining_edges = work.stage(
            find_edges(
                _build_remaining_tiles(members, components, nodes_per_side, work)
            )
        )
        if not remaining_edges.isEmpty():
            components = connected_components(
                components.unionByName(remaining_edges), work
            )
        return work.keep(
            _assign_component_ids(_with_component(documents, components), work)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row of ``docs`` per cluster found by ``find_near_duplicates``."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, threshold)
    )


def _compute_sketches(
    part: pa.RecordBatch, shingle_words: int, screen: CandidateFilter
) -> list:
    hashes, sizes = shingle_sets(part.column("text"), shingle_words)
    set_ids = [
        xxhash.xxh3_128_digest(shingles)
        for shingles in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]
    sketches = sketch(hashes, sizes)
    registers = to_binary_array(sketches.ravel(), np.arange(len(sizes) + 1) * N_BUCKETS)
    return [
        part.column("doc_key"),
        set_ids,
        sizes,
        registers,
        as_vectors(screen.band_keys(sketches)),
    ]


def _compute_shingle_sets(part: pa.RecordBatch, shingle_words: int) -> list:
    hashes, sizes = shingle_sets(part.column("text"), shingle_words)
    return [part.column("node"), to_binary_array(hashes, lengths_to_offsets(sizes))]


def _assign_node_ids(rows: DataFrame, work: Workspace) -> DataFrame:
    """Return each document's first ``row_no`` and its ``node``, the first row with the same 128-bit set digest."""
    set_groups = rows.groupBy("set_id").agg(
        F.min("row_no").alias("first_row"), count("*").alias("size")
    )
    duplicate_sets = work.stage(set_groups.filter("size > 1"))
    joined = salted_group_join(
        rows.drop("registers", "bands"),
        duplicate_sets,
        ["set_id"],
        "size",
        "row_no",
        "left",
    )
    node = coalesce(when(col("n_shingles") > 0, col("first_row")), "row_no")
    return joined.groupBy("doc_key", "n_shingles").agg(
        count("*").alias("n_rows"),
        F.min("row_no").alias("row_no"),
        F.min(node).alias("node"),
    )


def _build_lsh_buckets(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per ``node`` in each multi-node bucket, with ``band``, ``bulk`` (size weight) and ``pivot``."""
    weight = (1 + col("n_shingles") / SHINGLES_PER_SHORT_TEXT).cast("int").alias("bulk")
    members = nodes.select(
        col("row_no").alias("node"), weight, posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return salted_group_join(
        members, work.stage(buckets.filter("size > 1")), ["bucket"], "size", "node"
    ).drop("size")


def _build_pivot_tiles(
    members: DataFrame, nodes_per_side: int, work: Workspace
) -> DataFrame:
    """Build tiles that compare each pivot with the other nodes in its buckets."""
    non_pivots = (
        members.filter(col("node") != col("pivot"))
        .select("pivot", "node", "bulk")
        .distinct()
    )
    pivots = work.stage(non_pivots.groupBy("pivot").agg(F.sum("bulk").alias("size")))
    n_sides = ceil(col("size") / nodes_per_side)
    probes = pivots.select(
        "pivot",
        col("pivot").alias("node"),
        explode_range(n_sides).alias("side"),
        _role_literal(PROBE),
    )
    targets = salted_group_join(non_pivots, pivots, ["pivot"], "size", "node").select(
        "pivot", "node", _assign_tile_side(n_sides).alias("side"), _role_literal(TARGET)
    )
    tile = xxhash64("pivot", "side").alias("tile")
    return probes.union(targets).select(
        tile, "node", "role", col("node").alias("component"), lit(0).alias("band")
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, nodes_per_side: int, work: Workspace
) -> DataFrame:
    """Build tiles that compare the nodes outside a bucket's largest component with all nodes in the bucket."""
    # Exclude pivots, which have already been compared with every node in their bucket.
    members = work.stage(
        _with_component(
            members.filter(col("node") != col("pivot")).drop("pivot"), components
        )
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("bulk").alias("size")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "size").alias("largest"),
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("stray_size"),
    )
    unresolved = salted_group_join(
        members,
        work.stage(buckets.filter("stray_size > 0")),
        ["bucket"],
        "size",
        "node",
    )
    unresolved = work.stage(unresolved)

    is_outside_largest = col("component") != col("largest")
    n_rows = ceil(col("stray_size") / nodes_per_side)
    n_columns = ceil(col("size") / nodes_per_side)
    probes = unresolved.filter(is_outside_largest).select(
        "*",
        _assign_tile_side(n_rows).alias("row"),
        explode_range(n_columns).alias("column"),
        _role_literal(PROBE),
    )
    target_role = when(is_outside_largest, PEER).otherwise(TARGET).alias("role")
    targets = unresolved.select(
        "*",
        explode_range(n_rows).alias("row"),
        _assign_tile_side(n_columns).alias("column"),
        target_role,
    )
    tile = xxhash64("bucket", "row", "column").alias("tile")
    return probes.union(targets).select(tile, "node", "role", "component", "band")


def _assign_component_ids(documents: DataFrame, work: Workspace) -> DataFrame:
    groups = documents.groupBy("component").agg(
        min_by("doc_key", doc_id_sort_key()).alias("keep_key"), count("*").alias("size")
    )
    joined = salted_group_join(
        documents,
        work.stage(groups.filter("size > 1")),
        ["component"],
        "size",
        "doc_key",
        "left",
    )
    keep_key = coalesce("keep_key", "doc_key")
    return joined.select(
        col("doc_key.doc_id").alias("doc_id"),
        "n_shingles",
        keep_key["doc_id"].alias("component_id"),
        (col("doc_key") == keep_key).alias("kept"),
        "doc_key",
        "n_rows",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        lookup_join(df, components, ["node"], "left")
        .withColumn("component", coalesce("other", "node"))
        .drop("other")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "node", "role")


def _assign_tile_side(n_sides: Column) -> Column:
    return pmod(xxhash64("node"), n_sides)


def _role_literal(role: int) -> Column:
    return lit(role).alias("role")
