"""Varint encoding for lists of integers in [0, 2**56): seven data bits and one continuation bit per byte."""

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import lengths_to_offsets, flatten_bytes, to_binary_array


def encode_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list ``values[offsets[i]:offsets[i + 1]]`` as one binary value."""
    values = values.astype(np.int64, copy=False)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.ones((len(values), max_bytes), bool)
    n_bytes = np.ones(len(values), np.uint8)
    for byte_index in range(max_bytes - 1):
        has_more = is_used[:, byte_index + 1] = values > 0x7F
        encoded[:, byte_index] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values, n_bytes = values >> 7, n_bytes + has_more
    encoded[:, -1] = values
    return to_binary_array(
        encoded.ravel()[is_used.ravel()], lengths_to_offsets(n_bytes)[offsets]
    )


def decode_lists(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded lists into a flat array of values and the list offsets."""
    data, byte_offsets = flatten_bytes(encoded)
    ends = np.flatnonzero(data <= 0x7F)
    n_bytes = np.diff(ends, prepend=-1)
    int64_windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    words = int64_windows[ends - n_bytes + 1] & ((1 << (8 * n_bytes - 1)) - 1)
    values = words & 0x7F
    for byte_index in range(1, n_bytes.max(initial=0)):
        values |= (words >> byte_index) & (0x7F << (7 * byte_index))
    return values, np.searchsorted(ends, byte_offsets)


def encode_sorted_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each list, then apply ``encode_lists``. Lists must be non-empty and in ascending order."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_lists(deltas, offsets)


def decode_sorted_lists(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = decode_lists(encoded)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
