"""Minimizer-based sampling of suffix positions for finding long repeated substrings.

A *window* is the ``length`` bytes starting at a given position. Its *anchor* is its minimizer
(Roberts et al., 2004): the position, among the first ``reach``, whose k-mer has the smallest hash.
Equal windows have their anchors at the same offset. Two windows are therefore equal if and only if
the bytes before their anchors match over that offset and the suffixes at their anchors match over
the remainder.

An anchor's *phrase* is the ``length // 2`` bytes starting at the anchor. It lies within every
window of that anchor and determines the position of the next anchor. As a result, the phrase
sequences starting at two anchors compare the same way as their suffixes, and ``DEPTH`` phrases
always reach the end of a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from fitsync.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    read_uint64_windows,
    merge_spans,
    is_run_start,
)

DEPTH = 9

# position, at: the anchor's byte offset in its bundle and in the excerpt.
# nearest, farthest: min and max distance back to its window starts (none if nearest > farthest).
# crowded: whether the next anchor is close.
# stands_for: the number of preceding bytes of a periodic run that this anchor also represents.
ANCHOR_DTYPE = np.dtype(
    [
        ("position", "i8"),
        ("at", "i8"),
        ("nearest", "i4"),
        ("farthest", "i4"),
        ("crowded", "?"),
        ("stands_for", "i8"),
    ]
)

_POSITION_BITS = 24
_POSITION_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class AnchorConfig:
    length: int

    @property
    def phrase(self) -> int:
        return self.length // 2

    @property
    def reach(self) -> int:
        return self.phrase - self._hashed_bytes

    @property
    def margin(self) -> int:
        """Bytes of zero padding on each side of a bundle, so no anchor's context is truncated."""
        return 3 * self.length

    @property
    def _hashed_bytes(self) -> int:
        return min(8, self.phrase // 2)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted anchor positions and the start of each anchor's first window."""
        uint64_windows = read_uint64_windows(data)
        anchors = []
        first_windows = []
        num_windows = len(data) - self.length
        for start in range(0, num_windows, _POSITION_BATCH_SIZE):
            stop = min(start + _POSITION_BATCH_SIZE, num_windows) + self.reach - 1
            # Pack the position into the low bits, so the minimum also gives the argmin.
            min_hashes = (
                uint64_windows[start:stop] & LOW_BYTE_MASKS[self._hashed_bytes]
                ^ GOLDEN_RATIO_64
            ) * GOLDEN_RATIO_64
            min_hashes &= ~np.uint64(2**_POSITION_BITS - 1)
            min_hashes |= np.arange(stop - start, dtype=np.uint64)
            width = 1
            while width < self.reach:
                shift = min(width, self.reach - width)
                min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
                width = width + shift
            run_starts = np.flatnonzero(is_run_start(min_hashes))
            anchors.append(
                start + (min_hashes[run_starts] % 2**_POSITION_BITS).view(np.int64)
            )
            first_windows.append(start + run_starts)
        anchors = np.concatenate(anchors)
        first_windows = np.concatenate(first_windows)
        return anchors[is_run_start(anchors)], first_windows[is_run_start(anchors)]

    def phrase_keys(self, excerpt: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the phrases as sort keys. Closely spaced anchors use a full window instead."""
        keys = sliding_window_view(excerpt, self.length)[anchors["at"]]
        keys[~anchors["crowded"], self.phrase :] = 0
        return to_fixed_width_strings(keys)

    def is_crowded(self, gaps: np.ndarray) -> np.ndarray:
        return gaps < math.ceil((self.length - self.phrase) / (DEPTH - 1))


class AnchoredBundle:
    """A bundle's concatenated texts, with their anchors and the hash of each anchor's phrase."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, config: AnchorConfig):
        self._rule = config
        self._bounds = bounds + config.margin
        self._data = np.pad(data, config.margin)
        self._positions, self._first_windows = config.find(self._data)
        raw_bytes = self._data.tobytes()
        phrase_length = config.phrase
        self.phrase_hashes = np.array(
            [
                xxhash.xxh3_64_intdigest(raw_bytes[pos : pos + phrase_length])
                for pos in self._positions.tolist()
            ],
            np.uint64,
        )

    def excerpts(
        self, is_repeated_phrase: np.ndarray, max_anchors: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the anchors to sort in batches of ``max_anchors``, with their surrounding bytes.

        Each excerpt also includes the first anchors of the next, only to complete its own suffixes.
        """
        config = self._rule
        required_anchors = self._needed_anchors(is_repeated_phrase)
        for batch_start in range(0, len(required_anchors), max_anchors):
            anchors = required_anchors[
                batch_start : batch_start + max_anchors + DEPTH - 1
            ].copy()
            anchors["nearest"][max_anchors:], anchors["farthest"][max_anchors:] = 1, 0
            positions = anchors["position"] + config.margin
            starts, ends = merge_spans(
                positions - config.reach, positions + config.length
            )
            span_idx = np.searchsorted(starts, positions, side="right") - 1
            anchors["at"] = (
                lengths_to_offsets(ends - starts)[span_idx]
                + positions
                - starts[span_idx]
            )
            yield np.concatenate(
                [self._data[a:b] for a, b in zip(starts, ends)]
            ), anchors

    def _needed_anchors(self, is_repeated_phrase: np.ndarray) -> np.ndarray:
        """Select the anchors to include in the suffix array.

        A window can repeat only if its anchor's phrase does. These anchors are kept, along with
        the subsequent anchors whose phrases complete their windows.
        """
        config, positions = self._rule, self._positions
        anchors = np.zeros(len(positions), ANCHOR_DTYPE)
        anchors["position"] = positions - config.margin
        anchors["crowded"] = config.is_crowded(np.diff(positions, append=positions[-1]))
        min_distance, max_distance = self._distances()
        is_candidate = is_repeated_phrase & (min_distance <= max_distance)
        anchors["nearest"] = np.where(is_candidate, min_distance, 1)
        anchors["farthest"] = np.where(is_candidate, max_distance, 0)

        required_end = np.maximum.accumulate(
            np.where(is_candidate, positions + config.length, 0)
        )
        is_required = is_candidate | np.append(
            False, (positions + config.phrase < required_end)[:-1]
        )
        is_redundant = is_candidate & anchors["crowded"] & self._has_two_periods_to_go()
        last_retained_position = np.maximum.accumulate(
            np.where(is_redundant, 0, positions)
        )
        anchors["stands_for"][1:] = (positions - last_retained_position)[:-1]

        return anchors[is_required & ~is_redundant]

    def _own_texts(self) -> tuple[np.ndarray, np.ndarray]:
        text_idx = np.searchsorted(self._bounds, self._positions, side="right") - 1
        text_idx = np.clip(text_idx, 0, len(self._bounds) - 2)
        return self._bounds[text_idx], self._bounds[text_idx + 1]

    def _distances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum distance from each anchor back to its window starts.

        Windows that cross a text boundary are excluded.
        """
        text_starts, text_ends = self._own_texts()
        first_start = np.maximum(self._first_windows, text_starts)
        last_start = np.minimum(
            np.append(self._first_windows[1:], 0) - 1, text_ends - self._rule.length
        )
        return self._positions - last_start, self._positions - first_start

    def _has_two_periods_to_go(self) -> np.ndarray:
        """Flag anchors in a periodic run whose windows equal those of the next two anchors.

        A periodic run has an anchor in every period. The next anchor can represent the flagged
        one, and the anchor after that still identifies its windows as repeats.
        """
        positions = self._positions
        is_first_in_run = is_run_start(self.phrase_hashes)
        run_ends = (
            positions[np.roll(is_first_in_run, -1)][np.cumsum(is_first_in_run) - 1]
            + self._rule.phrase
        )
        periods = np.diff(positions, prepend=0)
        text_starts, text_ends = self._own_texts()
        fits_two_periods = positions + 2 * periods + self._rule.length <= np.minimum(
            run_ends, text_ends
        )
        return (
            ~is_first_in_run & fits_two_periods & (positions - periods >= text_starts)
        )


def to_fixed_width_strings(byte_matrix: np.ndarray) -> np.ndarray:
    """Convert a byte matrix to one fixed-width string per row."""
    return np.ascontiguousarray(byte_matrix).view(f"S{byte_matrix.shape[1]}").ravel()


def to_byte_matrix(strings: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(strings)
        .view(np.uint8)
        .reshape(len(strings), strings.itemsize)
    )
