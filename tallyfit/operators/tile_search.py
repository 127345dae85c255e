"""Task-local top-``n`` search over one block of queries and one block of candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "query bigint, rank int, candidate bigint, score double"

_SCORES_PER_CHUNK = 1 << 17


def best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    n: int,
    excluded_pairs: pa.Table | None = None,
) -> pa.Table:
    """Return the exact top ``n`` for each query, skipping the ``query, candidate`` pairs in ``excluded_pairs``."""
    norm_order = np.argsort(-np.linalg.norm(candidates, axis=1))
    candidate_ids, candidates = candidate_ids[norm_order], candidates[norm_order]
    excluded = (
        None
        if excluded_pairs is None
        else _excluded_indices_by_query(query_ids, candidate_ids, excluded_pairs)
    )
    batches = [
        rank_pairs(
            query_ids[rows],
            queries[rows],
            candidate_ids[columns],
            candidates[columns],
            n,
        )
        for rows, columns in _iter_candidate_pairs(
            queries, candidate_ids, candidates, n, excluded
        )
    ]
    return pa.Table.from_batches(batches).combine_chunks()


def rank_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    n: int,
) -> pa.RecordBatch:
    """Score row-aligned query and candidate pairs and return each query's top ``n``.

    Rounding in a fast matrix product can vary with a row's position, so matrix products are used only to
    select pairs. Here the terms are summed in a fixed order, so identical vectors get identical scores.
    """
    scores = sum((queries * candidates).T)
    order = np.lexsort((candidate_ids, -scores, query_ids))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_ids[order], query_ids[order]
    )
    top_idx = order[ranks <= n]
    ranks = ranks[ranks <= n].astype(np.int32)
    return pa.record_batch(
        {
            "query": query_ids[top_idx],
            "rank": ranks,
            "candidate": candidate_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _iter_candidate_pairs(
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    n: int,
    excluded: pa.ListArray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs that may make the top ``n``. Candidates must be sorted by descending norm."""
    query_norms = np.linalg.norm(queries, axis=1)
    candidate_norms = np.linalg.norm(candidates, axis=1)
    tolerance = 1e-12 * query_norms * candidate_norms[0]
    id_ranks = candidate_ids.argsort().argsort()

    def score_chunk(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return scores for the ``width`` largest-norm candidates and a lower bound on each row's n-th best score."""
        scores = queries[rows] @ candidates[:width].T
        # A zero query vector scores all candidates equally, so break ties by id.
        scores[query_norms[rows] == 0] = -id_ranks[:width]
        if excluded is not None:
            chunk_excluded = excluded.take(rows)
            row_idx = chunk_excluded.value_parent_indices().to_numpy()
            col_idx = chunk_excluded.flatten().to_numpy()
            scores[row_idx[col_idx < width], col_idx[col_idx < width]] = -np.inf
        return scores, _top_n_lower_bound(scores, n) - tolerance[rows]

    # Probe the largest-norm candidates for a lower bound on the score. A dot product cannot exceed the product
    # of the norms (Cauchy-Schwarz), so the bound limits how many candidates each query has to scan.
    probe_widths = np.full(
        len(queries), min(len(candidates), max(16 * n, len(candidates) // 16))
    )
    scan_widths = np.empty_like(probe_widths)
    for rows, width in _iter_row_chunks(probe_widths):
        _, lower_bounds = score_chunk(rows, width)
        min_norms = np.divide(
            lower_bounds,
            query_norms[rows],
            out=np.zeros(len(rows)),
            where=lower_bounds > 0,
        )
        scan_widths[rows] = np.searchsorted(-candidate_norms, -min_norms, side="right")

    for rows, width in _iter_row_chunks(scan_widths):
        scores, lower_bounds = score_chunk(rows, width)
        flat_idx = np.flatnonzero(
            scores >= np.maximum(lower_bounds, np.finfo(float).min)[:, None]
        )
        yield rows[flat_idx // width], flat_idx % width


def _top_n_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a close lower bound on each row's n-th highest score: the n-th highest of its column-group maxima."""
    n_groups = min(8 * n, scores.shape[1])
    group_size = scores.shape[1] // n_groups
    maxima = (
        scores[:, : n_groups * group_size].reshape(-1, group_size, n_groups).max(axis=1)
    )
    return np.sort(maxima, axis=1)[:, max(n_groups - n, 0)]


def _iter_row_chunks(widths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the row indices and maximum width of each chunk of similar-width rows whose scores fit in CPU cache."""
    rows = np.argsort(-widths)
    while len(rows):
        width = int(widths[rows[0]])
        chunk, rows = np.split(rows, [max(_SCORES_PER_CHUNK // width, 8)])
        yield chunk, width


def _excluded_indices_by_query(
    query_ids: np.ndarray, candidate_ids: np.ndarray, pairs: pa.Table
) -> pa.ListArray:
    """Return the indices of the excluded candidates for each query."""
    pairs = pairs.filter(pc.is_in(pairs["query"], pa.array(query_ids)))
    rows = pc.index_in(pairs["query"], pa.array(query_ids)).to_numpy()
    columns = pc.index_in(pairs["candidate"], pa.array(candidate_ids)).to_numpy()
    offsets = np.append(0, np.bincount(rows, minlength=len(query_ids)).cumsum())
    return pa.ListArray.from_arrays(offsets, columns[rows.argsort()])
