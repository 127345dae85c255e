"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from tallyfit.llm.groups import salted_group_join, rebatch
from tallyfit.llm.workspace import Workspace

# This many edges take about 100 MB of memory in one task.
EDGES_PER_TASK = 1_000_000

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(
    links: DataFrame, ws: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node of its component, given materialized (``node``, ``other``) edges.

    The minimum node itself gets no row. Each task first contracts its edges into stars, about ``edges_per_task``
    at a time, so a dense cluster shuffles only one edge per node. Overlapping stars are then merged by alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The number of iterations grows logarithmically with the size of the largest component.
    """
    coalesced = links.select("node", "other").coalesce(
        max(1, math.ceil(links.count() / edges_per_task))
    )
    stars = coalesced.mapInArrow(
        lambda batches: map(_contract_edges, rebatch(batches, edges_per_task)),
        EDGE_SCHEMA,
    )

    links = ws.stage(_canonicalize_edges(stars))
    while not _is_forest_of_stars(links):
        symmetric = links.unionByName(
            links.select(col("other").alias("node"), col("node").alias("other"))
        )
        min_neighbours = ws.stage(_find_min_neighbours(symmetric))
        links = ws.stage(
            _canonicalize_edges(
                _relink_to_min_neighbour(
                    min_neighbours, symmetric.filter(col("other") > col("node"))
                )
            )
        )

        min_neighbours = ws.stage(_find_min_neighbours(links))
        edges_to_min = min_neighbours.select("node", col("lowest").alias("other"))
        links = ws.stage(
            _canonicalize_edges(
                _relink_to_min_neighbour(min_neighbours, links).unionByName(
                    edges_to_min
                )
            )
        )
    return links


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return links.filter(col("node") != col("other")).select(*endpoints).distinct()


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        F.min(least("node", "other")).alias("lowest"), count("*").alias("degree")
    )


def _relink_to_min_neighbour(min_neighbours: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each edge with one from ``other`` to the minimum of ``node`` and its neighbours."""
    joined = salted_group_join(links, min_neighbours, ["node"], "degree", "other")
    return joined.select(col("other").alias("node"), col("lowest").alias("other"))


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select("node", lit(1).alias("down")).union(
        links.select("other", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("degree")
    )
    return degrees.filter((col("down") > 0) & (col("degree") > 1)).isEmpty()


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on one batch and return an edge from each non-root node to its local component's minimum."""
    nodes, node_indices = np.unique(
        np.stack([column.to_numpy() for column in links.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoint_roots := roots[node_indices]).size and (
        endpoint_roots[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )
