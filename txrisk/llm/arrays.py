"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multiplier of the rolling hash, and the shifts and multipliers of the SplitMix64 finaliser.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that match on all `keys`."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds, np.float64))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64) + _ROLLING_HASH_MULTIPLIER
    for shift, multiplier in _MIX_STEPS:
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def extend_rolling_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash with the hash of its next element."""
    return hashes * _ROLLING_HASH_MULTIPLIER + next_hashes


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and row offsets of a string or binary array. The array must not contain nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from `data` and the byte `offsets` of its rows."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
