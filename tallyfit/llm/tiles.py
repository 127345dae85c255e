"""Similarity join within a tile (a bounded group of shingle sets) without materializing the candidate pairs."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import lengths_to_offsets, flatten_bytes
from tallyfit.llm.groups import iter_sorted_groups
from tallyfit.llm.hyperminhash import N_BUCKETS, CandidateFilter
from tallyfit.operators.blocks import Batches

# Each probe is compared with every target and with peers that have a higher node id. Peers also act as probes elsewhere.
PROBE, TARGET, PEER = range(3)

# Approximate number of candidate shingles looked up per batch for each probe.
SHINGLES_PER_STEP = 1 << 14


def screen_tiles(batches: Batches, screen: CandidateFilter) -> Batches:
    """Filter each tile to rows in at least one candidate pair that passes the sketch filter."""
    for tile in iter_sorted_groups(batches, "tile"):
        in_candidate_pair = np.zeros(len(tile), bool)
        for probe, candidates in _iter_candidate_pairs(
            tile, tile.column("component").to_numpy(), screen
        ):
            in_candidate_pair[probe] = in_candidate_pair[candidates] = True
        if in_candidate_pair.any():
            yield tile.filter(in_candidate_pair)


def confirm_tiles(batches: Batches, screen: CandidateFilter) -> Batches:
    """Yield edges verified by exact Jaccard similarity. Connected pairs are skipped, so a tile's edges form a forest."""
    threshold = Fraction(screen.threshold).limit_denominator(10_000)
    for tile in iter_sorted_groups(batches, "tile"):
        data, offsets = flatten_bytes(tile.column("shingles"))
        shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        nodes = tile.column("node").to_numpy()
        components = tile.column("component").to_numpy().copy()
        edges = []
        for probe, candidates in _iter_candidate_pairs(tile, components, screen):
            batch_size = 1 + SHINGLES_PER_STEP // len(shingle_sets[probe])
            while len(
                candidates := candidates[components[candidates] != components[probe]]
            ):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                for match in batch[
                    _meets_jaccard_threshold(
                        threshold, shingle_sets[probe], [shingle_sets[i] for i in batch]
                    )
                ]:
                    if components[match] != components[probe]:
                        components[components == components[match]] = components[probe]
                        edges.append((nodes[probe], nodes[match]))
        if edges:
            yield pa.record_batch(list(np.array(edges).T), names=["node", "other"])


def _iter_candidate_pairs(
    tile: pa.RecordBatch, components: np.ndarray, screen: CandidateFilter
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with its candidates in other components. Pairs sharing an earlier LSH band are handled there."""
    roles, nodes, sizes = (
        tile.column(name).to_numpy() for name in ("role", "node", "n_shingles")
    )
    sketches = (
        flatten_bytes(tile.column("registers"))[0]
        .view(np.uint16)
        .reshape(-1, N_BUCKETS)
    )
    bands = tile.column("bands").flatten().to_numpy().reshape(len(tile), -1)
    earlier_bands = bands[:, : tile.column("band")[0].as_py()]
    for probe in np.flatnonzero(roles == PROBE):
        is_candidate = (roles == TARGET) | (roles == PEER) & (nodes > nodes[probe])
        candidates = np.flatnonzero(is_candidate & (components != components[probe]))
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        if len(candidates):
            candidates = candidates[
                screen.may_link(
                    sketches[probe],
                    sizes[probe],
                    sketches[candidates],
                    sizes[candidates],
                )
            ]
        if len(candidates):
            yield probe, candidates


def _meets_jaccard_threshold(
    threshold: Fraction, shingles: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of candidates whose exact Jaccard similarity to the sorted ``shingles`` meets the threshold."""
    sizes = np.array([len(candidate) for candidate in candidate_sets])
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes * threshold.denominator >= threshold.numerator * (
        len(shingles) + sizes - intersection_sizes
    )
