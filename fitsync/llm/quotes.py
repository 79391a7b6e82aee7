"""An exact word n-gram index over reference items, used to find where texts quote them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fitsync.llm.arrays import (
    distinct,
    is_run_start,
    hash_to_range,
    ragged_indices,
    window_hashes,
)
from fitsync.llm.latent import Terms

_SLOTS_PER_NGRAM = 16
_MATCH_BATCH_SIZE = 2**14


class NgramMatches(NamedTuple):
    """The text index and item index of each matching n-gram, with its word offset in both."""

    text: np.ndarray
    in_text: np.ndarray
    item: np.ndarray
    in_item: np.ndarray


class NgramIndex:
    """Index of each item's distinct n-grams, with n = ``words[item]``.

    An item with fewer than n words is indexed as a single n-gram.
    """

    def __init__(self, items: Terms, words: np.ndarray):
        lengths = np.diff(items.bounds)
        item_idx, offsets = ragged_indices(lengths)
        widths = np.minimum(lengths, words)[item_idx]
        self._widths = distinct(widths).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            np.copyto(hashes, window_hashes(items.hashes, width), where=widths == width)
        starts = np.flatnonzero(offsets + widths <= lengths[item_idx])
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        starts = starts[is_run_start(hashes[starts]) | is_run_start(item_idx[starts])]
        self._hashes = hashes[starts]
        self._runs = np.stack(
            [item_idx[starts], offsets[starts], widths[starts]]
        ).astype(np.int32)
        # Prefilter: most n-grams in a text hash to an empty slot and skip the binary search.
        self._taken = np.zeros(_SLOTS_PER_NGRAM * len(starts) + 1, bool)
        self._taken[hash_to_range(self._hashes, len(self._taken))] = True

    def find(self, terms: Terms) -> Iterator[NgramMatches]:
        """Yield all matches in the texts, in batches because many items may share an n-gram."""
        for width in self._widths:
            hashes = window_hashes(terms.hashes, width)
            candidates = np.flatnonzero(
                self._taken[hash_to_range(hashes, len(self._taken))]
            )
            first_hits = np.searchsorted(self._hashes, hashes[candidates])
            hit_counts = (
                np.searchsorted(self._hashes, hashes[candidates], "right") - first_hits
            )
            batch_starts = np.flatnonzero(
                is_run_start(np.cumsum(hit_counts) // _MATCH_BATCH_SIZE)
            )
            for batch in np.split(np.arange(len(candidates)), batch_starts[1:]):
                candidate_idx, hit_offsets = ragged_indices(hit_counts[batch])
                word_idx = candidates[batch[candidate_idx]]
                item_idx, item_offsets, widths = self._runs[
                    :, first_hits[batch[candidate_idx]] + hit_offsets
                ]
                text_idx = np.searchsorted(terms.bounds, word_idx, "right") - 1
                is_valid = (widths == width) & (
                    word_idx + width <= terms.bounds[text_idx + 1]
                )
                matches = (
                    text_idx,
                    word_idx - terms.bounds[text_idx],
                    item_idx,
                    item_offsets,
                )
                yield NgramMatches(*(column[is_valid] for column in matches))
