"""Composable polynomial fingerprints.

The fingerprint of the bytes b0, b1, ... is the sum of ``bi * base**i`` modulo a prime. A chunk that starts at
``offset`` therefore contributes its own fingerprint times ``base**offset``, so the chunks of a large text can be
hashed by different tasks and summed in any order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import flatten_bytes

# Longer chunks could overflow a 64-bit sum of products.
MAX_CHUNK_BYTES = 1 << 24


@dataclass(frozen=True)
class Polynomial:
    """A polynomial hash function. ``modulus`` must be a prime below 2**31."""

    base: int
    modulus: int

    def shifted_hashes(self, chunks: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return each chunk's contribution to its text's fingerprint, given the chunk's byte offset."""
        data, bounds = flatten_bytes(chunks)
        powers = self.powers(np.arange(np.diff(bounds).max(initial=0)))
        hashes = [
            data[start:stop] @ powers[: stop - start]
            for start, stop in zip(bounds, bounds[1:])
        ]
        return (
            np.array(hashes, np.int64)
            % self.modulus
            * self.powers(offsets)
            % self.modulus
        )

    def powers(self, exponents: np.ndarray) -> np.ndarray:
        """Compute ``base ** exponents % modulus`` by repeated squaring."""
        result = np.ones(len(exponents), np.int64)
        square = self.base % self.modulus
        for bit in range(int(exponents.max(initial=0)).bit_length()):
            result = np.where(
                exponents >> bit & 1, result * square % self.modulus, result
            )
            square = square * square % self.modulus
        return result


# The two largest primes below 2**31, each with an arbitrary base. Together they give a 62-bit fingerprint.
POLYNOMIALS = (
    Polynomial(1_583_458_089, 2_147_483_647),
    Polynomial(784_588_716, 2_147_483_629),
)
