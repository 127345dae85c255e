"""Approximate top-``n`` search by dot product that scores each query against a shortlist of candidates.

Queries with similar directions rank candidates similarly. A few sampled queries act as *pivots*, and each query
uses the shortlist of its nearest pivot by cosine similarity. A shortlist holds the candidates that score within
a margin of the pivot's own top ``n``. The margin is calibrated on the exact rankings of a second sample.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, forall

from tallyfit.functions.sampling import DEFAULT_SEED, deterministic_uniform
from tallyfit.operators.blocks import Batches, as_matrix, as_vectors
from tallyfit.operators.ranking import top_matches

log = logging.getLogger(__name__)

N_PIVOTS = 256
N_PROBES = 512

# Shortlist thresholds are lowered by this fraction of the candidate norm so that rounding error drops no candidates.
_ROUNDING_TOLERANCE = 1e-9


def approx_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    recall: float = 0.96,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate ``top_matches``, with ``recall`` as the target fraction of rows that are in the true top ``n``.

    Every query still gets ``n`` rows with exact scores. Shortlists grow as needed to meet the target recall.
    They are joined to the queries by pivot, so only the pivots are shipped to all tasks.
    """
    pivots, thresholds = _calibrate_shortlists(queries, candidates, n, recall, seed)

    def assign_nearest_pivot(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "pivot", (as_matrix(batch["features"]) @ pivots.T).argmax(axis=1)
            )

    def assign_shortlists(batches: Batches) -> Batches:
        for batch in batches if len(pivots) else ():
            row_idx, pivot_idx = np.nonzero(
                as_matrix(batch["features"]) @ pivots.T >= thresholds
            )
            yield batch.take(row_idx).append_column("pivot", pivot_idx)

    def add_pivot(df: DataFrame, assign_fn) -> DataFrame:
        df = df.select(df.columns[0], "features")
        return df.mapInArrow(assign_fn, f"{df.schema.toDDL()}, pivot bigint")

    return top_matches(
        add_pivot(queries, assign_nearest_pivot),
        add_pivot(candidates, assign_shortlists),
        n,
        within="pivot",
    )


def _calibrate_shortlists(
    queries: DataFrame, candidates: DataFrame, n: int, recall: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``N_PIVOTS`` unit-norm pivots sampled from the queries, and each shortlist's score threshold."""
    is_zero = forall("features", lambda x: x == 0)
    sample_df = queries.orderBy(
        is_zero, deterministic_uniform(seed, queries.columns[0])
    ).limit(N_PIVOTS + N_PROBES)
    vectors = as_matrix(sample_df.select("features").toArrow()["features"])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = (vectors / np.where(norms > 0, norms, 1.0))[
        : max(np.count_nonzero(norms), 1)
    ]
    pivots = unit_vectors[:N_PIVOTS]

    indexed_sample = pa.table(
        {"position": np.arange(len(unit_vectors)), "features": as_vectors(unit_vectors)}
    )
    exact_df = top_matches(
        queries.sparkSession.createDataFrame(indexed_sample), candidates, n
    )
    matches = (
        candidates.join(broadcast(exact_df), candidates.columns[0])
        .select("position", "features")
        .toArrow()
    )
    thresholds = np.full(len(pivots), np.inf)
    if not len(matches):
        return pivots, thresholds

    positions = matches["position"].to_numpy()
    match_vectors = as_matrix(matches["features"])
    is_probe = positions >= len(pivots)
    nearest_pivot = np.where(
        is_probe, (unit_vectors @ pivots.T).argmax(axis=1)[positions], positions
    )
    scores = (pivots[nearest_pivot] * match_vectors).sum(axis=1)
    np.minimum.at(thresholds, nearest_pivot[~is_probe], scores[~is_probe])
    score_gaps = (thresholds[nearest_pivot] - scores)[is_probe].clip(0)
    margin = (
        np.quantile(score_gaps, recall, method="higher") if len(score_gaps) else 0.0
    )
    log.info(
        "shortlists reach down to %.3g below each of %d pivots' own top %d",
        margin,
        len(pivots),
        n,
    )
    return (
        pivots,
        thresholds
        - margin
        - _ROUNDING_TOLERANCE * np.linalg.norm(match_vectors, axis=1).max(),
    )
