"""NumPy helpers for hashing and for ragged arrays, which store variable-length rows contiguously.

A ragged array is indexed by ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(limit)`` by their high 32 bits, preserving order."""
    return ((hashes >> 32) * np.asarray(limit, np.uint64) >> 32).view(np.int64)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = read_uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    row_idx, chunk_idx = ragged_indices(extra_chunk_counts)
    span = long_spans[row_idx]
    offset = 8 * (chunk_idx + 1)
    chunks = (
        windows[starts[span] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(chunks) + offset.view(np.uint64)),
        lengths_to_offsets(extra_chunk_counts),
    )
    return mix64(hashes + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. Trailing windows are truncated."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows[:-shift] *= GOLDEN_RATIO_64
        windows[:-shift] += hashes[shift:]
    return windows


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero, and booleans count as 0 or 1."""
    dtype = dtype or (np.int64 if values.dtype == bool else values.dtype)
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with their frequencies, or their summed ``counts`` if given."""
    order = None if counts is None else np.argsort(keys)
    sorted_keys = np.sort(keys) if order is None else keys[order]
    offsets = np.append(np.flatnonzero(is_run_start(sorted_keys)), len(keys))
    totals = (
        np.diff(offsets)
        if order is None
        else row_sums(counts[order], offsets, np.int64)
    )
    return sorted_keys[offsets[:-1]], totals


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a key that appears more than once."""
    order = np.argsort(keys)
    repeat_idx = np.flatnonzero(~is_run_start(keys[order]))
    duplicated = np.zeros(len(keys), bool)
    duplicated[order[repeat_idx]] = duplicated[order[repeat_idx - 1]] = True
    return duplicated


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def to_long_list_array(rows: list[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit integers to an ``array<long>`` column."""
    values = np.concatenate(
        [np.empty(0, np.int64), *(row.view(np.int64) for row in rows)]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )
