"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each bucket stores its minimum hash, interpreted as a fraction, in a
16-bit register with a floating-point encoding: the leading-zero count plus one, then the mantissa bits after the
leading one. An empty bucket stores 0.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    hash_strings,
    split_words,
    run_start_mask,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS

# Tolerances for a pair exactly at the threshold: the probability that it shares no LSH band, and the number of
# standard deviations its estimate may fall below the threshold.
MISS_PROBABILITY = 1e-5
ESTIMATE_DEVIATIONS = 5

_FRACTION_BITS = 52
_BUCKET_SHIFT = np.uint64(64 - BUCKET_BITS)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes as one flat array, and the count per text.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle containing all its words;
    a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.owners, minlength=len(texts))

    # Zero-pad each text to keep shingles from crossing into the next one and to complete a short text's shingle.
    padding = shingle_words - 1
    starts = lengths_to_offsets(n_words + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = padded[: starts[-1]]
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes, padded[shift : shift + starts[-1]])

    n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, n_shingles)
    )
    sets = [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers for each of the sorted sets concatenated in ``hashes``."""
    slots = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes) + (
        hashes >> _BUCKET_SHIFT
    ).astype(np.int64)
    min_indices = np.flatnonzero(run_start_mask(slots))
    fraction = (
        hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _FRACTION_BITS)
    )
    significand, bit_length = np.frexp(np.maximum(fraction, 1).astype(np.float64))
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sizes) * N_BUCKETS, np.uint16)
    registers[slots[min_indices]] = (
        _FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def expected_collisions(size: np.ndarray | int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint, non-empty sets of the given sizes."""
    rate, other_rate = (
        np.asarray(n)[..., None] / N_BUCKETS for n in (size, other_sizes)
    )
    low = 0.5 ** np.arange(1, 33)
    step = low / (1 << MANTISSA_BITS)
    # Bucket minima are exponentially distributed, so probabilities over an exponent's mantissas form a geometric series.
    total_rate = rate + other_rate
    first_term = (
        np.expm1(-rate * step)
        * np.expm1(-other_rate * step)
        * np.exp(-total_rate * low)
    )
    return N_BUCKETS * (
        first_term * np.expm1(-total_rate * low) / np.expm1(-total_rate * step)
    ).sum(axis=-1)


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one sketch to each of ``others``, correcting for register collisions."""
    matches, occupied = _compare_registers(registers, others)
    return (matches - expected_collisions(size, other_sizes)) / occupied


def _compare_registers(
    registers: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of sketches, count the matching non-empty registers and the buckets occupied in either."""
    is_equal = others == registers
    both_empty = np.count_nonzero(is_equal[:, registers == 0], axis=1)
    return np.count_nonzero(is_equal, axis=1) - both_empty, N_BUCKETS - both_empty


@dataclass(frozen=True)
class CandidateFilter:
    """Selects candidate pairs whose Jaccard similarity may reach ``threshold``, using only their sketches."""

    threshold: float

    @cached_property
    def band_width(self) -> int:
        """The largest number of registers per band that keeps the false negative rate within ``MISS_PROBABILITY``."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (N_BUCKETS // width)
            for width in range(1, 17)
        }
        return max(
            (
                width
                for width, miss_rate in miss_rates.items()
                if miss_rate <= MISS_PROBABILITY
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return N_BUCKETS // self.band_width

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Hash each LSH band of each sketch's compressed registers, with a distinct seed per band."""
        densified = self._fill_empty_buckets(sketches).astype(np.uint64)
        keys = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for column in range(self.band_width):
            keys = combine_hashes(
                keys, densified[:, column * self.n_bands : (column + 1) * self.n_bands]
            )
        return keys.view(np.int64)

    def may_link(
        self,
        registers: np.ndarray,
        size: int,
        others: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of ``others`` whose estimated similarity is not significantly below the threshold."""
        matches, occupied = _compare_registers(registers, others)
        cutoff = (
            self.threshold
            - ESTIMATE_DEVIATIONS
            * math.sqrt(self.threshold * (1 - self.threshold))
            / occupied**0.5
        )
        indices = np.flatnonzero(matches >= cutoff * occupied)
        if not len(indices) or self.threshold == 1:
            return indices
        return indices[
            estimate_jaccard(registers, size, others[indices], other_sizes[indices])
            >= cutoff[indices]
        ]

    def _fill_empty_buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Densify sketches by filling each empty bucket with the register and index of an occupied bucket.

        Each bucket uses the first occupied source in its own fixed random order. Two small sets then match in a
        bucket with probability equal to their similarity, instead of matching wherever both are empty.
        """
        densified = np.arange(N_BUCKETS, dtype=np.uint32) << 16 | sketches
        for row, registers in zip(densified, sketches):
            occupied = np.flatnonzero(registers)
            if 0 < len(occupied) < N_BUCKETS:
                row[:] = row[self._lenders[occupied].min(axis=0) & (N_BUCKETS - 1)]
        return densified

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Densification table: ``[a, b]`` packs the rank of ``a`` as a source for ``b``, with ``a`` in the low bits."""
        buckets = np.arange(N_BUCKETS, dtype=np.uint64)
        sort_keys = combine_hashes(buckets[:, None] + np.uint64(1), buckets[None, :])
        np.fill_diagonal(sort_keys, 0)
        ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        return (ranks << BUCKET_BITS | np.arange(N_BUCKETS)[:, None]).astype(np.uint16)
