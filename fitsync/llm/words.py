"""Vectorised byte and word operations on Arrow text batches, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitsync.llm.arrays import hash_spans, mix64, is_duplicated, window_hashes

SPACE = ord(" ")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask matching space, tab, line feed, vertical tab, form feed and carriage return."""
    return (codes == SPACE) | ((codes >= 0x09) & (codes <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class WordSpans(NamedTuple):
    """Word offsets into ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split texts on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
        data, offsets = text_bytes(texts)
        if lower:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
                np.uint8
            ) * np.uint8(32)
        return cls.marked(data, offsets, ~is_whitespace(data))

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> WordSpans:
        """Build spans from the runs of bytes selected by ``word_mask``, split at text boundaries."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.per_text) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def in_repeated_window(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the words in any n-gram that occurs more than once in the same text."""
        ngram_starts = np.flatnonzero(self.remaining >= ngram_size)
        text_salt = np.repeat(mix64(np.arange(len(self.bounds) - 1)), self.per_text)
        duplicate_starts = ngram_starts[
            is_duplicated((window_hashes(hashes, ngram_size) + text_salt)[ngram_starts])
        ]
        is_repeated = np.zeros(len(hashes), bool)
        for offset in range(ngram_size):
            is_repeated[duplicate_starts + offset] = True
        return is_repeated
