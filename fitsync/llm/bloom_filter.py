"""A log-frequency Bloom filter for approximate counts.

See Talbot and Osborne, "Smoothed Bloom filter language models" (2007). A key is inserted once for
every level where ``count >= 2 ** level``, and its count is read by probing successive levels until
the first miss. The filter never underestimates the number of levels. Each probe tests bits within
one 64-bit word, so it costs a single memory access.
"""

from __future__ import annotations

import numpy as np

from fitsync.llm.arrays import mix64, hash_to_range

# With five bits set per entry, the false positive rate is about 1% per probe.
BITS_PER_ENTRY = 12

_PATTERN_BITS = 13
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (mix64(np.arange(5 * 2**_PATTERN_BITS)) % 64).reshape(5, -1), axis=0
)


def counts_to_levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0)


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given keys and levels, as an array of 64-bit words."""
    bitset = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        np.bitwise_or.at(bitset, *_probe(keys[levels > level], level, len(bitset)))
    return bitset


def query_levels(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    levels = np.zeros(len(keys), np.int64)
    active_idx, level = np.arange(len(keys)), 0
    while len(keys):
        word_idx, mask = _probe(keys, level, len(bitset))
        hits = np.flatnonzero(bitset.take(word_idx) & mask == mask)
        active_idx, keys = active_idx[hits], keys[hits]
        levels[active_idx] = level = level + 1
    return levels


def _probe(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at ``level``.

    Keys are already hashes, so multiplying by a per-level odd constant mixes them sufficiently.
    """
    hashes = keys.astype(np.uint64) + 1
    hashes *= mix64(np.array([level])) | 1
    mask_idx = (hashes >> 32 - _PATTERN_BITS).view(np.int64) & len(_BIT_MASKS) - 1
    return hash_to_range(hashes, num_words), _BIT_MASKS.take(mask_idx)
