"""Latent semantic vectors for passages, computed by a randomised SVD of their TF-IDF matrix.

The matrix ``A`` has one row per passage in the corpus and is never materialised. Signed feature
hashing preserves inner products and lets every rare word contribute to the leading components.
Each task computes its rows' contribution to ``A.T @ A @ Omega`` for a random ``Omega``. The sum has
a fixed size and yields the right singular vectors (Halko, Martinsson and Tropp, "Finding structure
with randomness", 2011, algorithm 5.5).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitsync.llm.arrays import lengths_to_offsets, mix64, ragged_indices
from fitsync.llm.batches import aggregate_texts
from fitsync.llm.words import WordSpans, text_bytes

PASSAGE_WORDS = 48
STRIDE = PASSAGE_WORDS // 2

# Frequencies are counted per hash bucket, and buckets map to fewer columns. The last bucket is padding.
_BUCKET_BITS = 18
_PADDING_BUCKET = 2**_BUCKET_BITS
_COLUMNS = 1024

_OVERSAMPLING = 8
_CACHE_BLOCK_ROWS = 24
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Terms:
    """Term hashes for a batch of texts, ignoring case and punctuation.

    Chinese and Japanese are written without spaces, so each of their characters is a term.
    ``unspaced`` is the number of such characters in each text.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE.take(data)
        # U+0080 to U+00BF and U+2000 to U+2FFF contain typographic spaces, quotes, dashes and symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        cjk_offsets, punctuation_offsets = _find_cjk_offsets(data)
        in_word[punctuation_offsets[:, None] + np.arange(3)] = False
        words = WordSpans.marked(
            data, np.concatenate([bounds, cjk_offsets, cjk_offsets + 3]), in_word
        )
        self.hashes = words.hashes()
        self.bounds = words.bounds[: len(bounds)]
        self.unspaced = np.diff(np.searchsorted(cjk_offsets, bounds))

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def blocks(self, width: int, at_least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms' hash buckets in rows padded to ``width``, and each text's row count.

        Terms are deduplicated within a row so that a repeated word does not dominate it.
        """
        lengths = np.diff(self.bounds)
        row_counts = np.maximum(-(-lengths // width), at_least)
        shifts = lengths_to_offsets(row_counts)[:-1] * width - self.bounds[:-1]
        buckets = np.full(row_counts.sum() * width, _PADDING_BUCKET, np.int32)
        buckets[np.arange(len(self.hashes)) + np.repeat(shifts, lengths)] = (
            _hash_to_bucket(self.hashes)
        )
        buckets = np.sort(buckets.reshape(-1, width), axis=1)
        buckets[:, 1:][buckets[:, 1:] == buckets[:, :-1]] = _PADDING_BUCKET
        return buckets, row_counts


class Passages(NamedTuple):
    """Overlapping passages, each with its text index, starting word offset and unit vector."""

    text: np.ndarray
    start: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    signed_idf: np.ndarray
    basis: np.ndarray

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        return np.abs(self.signed_idf[_hash_to_bucket(hashes)])

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of hash buckets onto the basis."""
        weights = self.signed_idf.take(buckets)[:, None, :]
        columns = buckets % _COLUMNS
        vectors = np.empty((len(buckets), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(buckets), _CACHE_BLOCK_ROWS):
            rows = slice(start, start + _CACHE_BLOCK_ROWS)
            np.matmul(
                weights[rows], self.basis.take(columns[rows], axis=0), out=vectors[rows]
            )
        return vectors[:, 0]

    def passages(self, terms: Terms) -> Passages:
        """Embed passages that overlap by half, projecting each block once and summing adjacent pairs."""
        buckets, row_counts = terms.blocks(STRIDE, at_least=2)
        block_vectors, (text_indices, block_indices) = self.project(
            buckets
        ), ragged_indices(row_counts)
        start_rows = np.flatnonzero(block_indices < row_counts[text_indices] - 1)
        vectors = (block_vectors[:-1] + block_vectors[1:])[start_rows]
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
            :, None
        ]
        return Passages(
            text_indices[start_rows], block_indices[start_rows] * STRIDE, vectors
        )

    def tf_idf(self, buckets: np.ndarray) -> np.ndarray:
        """Return the rows of ``A`` for these rows of hash buckets, before L2 normalisation."""
        rows = np.zeros((len(buckets), _COLUMNS), np.float32)
        flat_indices = buckets % _COLUMNS + _COLUMNS * np.arange(len(buckets))[:, None]
        np.add.at(
            rows.reshape(-1),
            flat_indices.ravel(),
            self.signed_idf.take(buckets).ravel(),
        )
        return rows


def fit_latent_space(
    docs: DataFrame, rank: int = 256, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on all passages, using two scans plus one per power iteration.

    The result is about 2 MB regardless of corpus size. If the corpus has fewer than ``rank``
    linearly independent passages, the space has only that many dimensions.
    """
    idf = _compute_signed_idf(docs)
    block_size = rank + _OVERSAMPLING
    block = np.random.default_rng(seed).normal(size=(_COLUMNS, block_size))
    probes = products = np.empty((_COLUMNS, 0))
    # Keep the probe vectors from every scan, as in block Krylov iteration (Musco and Musco, 2015).
    while probes.shape[1] < min(block_size * (1 + power_iterations), _COLUMNS):
        new_probes = np.linalg.qr(np.hstack([probes, block]))[0][:, probes.shape[1] :]
        block = _gram_product(
            docs, LatentSpace(idf, np.ascontiguousarray(new_probes, np.float32))
        )
        probes = np.hstack([probes, new_probes])
        products = np.hstack([products, block])

    eigvals, eigvecs = np.linalg.eigh(probes.T @ products)
    is_significant = eigvals > 1e-5 * eigvals[-1]
    singular_vectors = np.linalg.svd(
        products @ eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]), False
    )[0]
    return LatentSpace(
        idf, np.ascontiguousarray(singular_vectors[:, :rank], np.float32)
    )


def _gram_product(docs: DataFrame, probes: LatentSpace) -> np.ndarray:
    broadcast_probes = docs.sparkSession.sparkContext.broadcast(probes)

    def accumulate_product(acc: np.ndarray, texts: pa.Array) -> None:
        buckets = Terms(texts).blocks(PASSAGE_WORDS)[0]
        rows = broadcast_probes.value.tf_idf(buckets)
        squared_norms = np.maximum(np.einsum("ij,ij->i", rows, rows), 1e-9)
        acc += rows.T @ (
            broadcast_probes.value.project(buckets) / squared_norms[:, None]
        )

    return aggregate_texts(docs, accumulate_product, probes.basis.shape)


def _compute_signed_idf(docs: DataFrame) -> np.ndarray:
    def accumulate_frequencies(frequencies: np.ndarray, texts: pa.Array) -> None:
        buckets = Terms(texts).blocks(PASSAGE_WORDS)[0]
        np.add.at(frequencies, buckets[buckets != _PADDING_BUCKET], 1.0)
        frequencies[_PADDING_BUCKET] += len(buckets)

    # The padding bucket holds the total number of passages.
    frequencies = aggregate_texts(docs, accumulate_frequencies, (_PADDING_BUCKET + 1,))
    signs = np.where(mix64(np.arange(_PADDING_BUCKET + 1)) % 2, 1, -1)
    idf = np.log((2 + frequencies[_PADDING_BUCKET]) / (1 + frequencies))
    idf[_PADDING_BUCKET] = 0
    return (signs * idf).astype(np.float32)


def _find_cjk_offsets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of ideographs and kana, and of CJK punctuation (three bytes each)."""
    offsets = np.flatnonzero(data >= 0xE3)
    offsets = offsets[data[offsets] <= 0xEF]
    code_points = (data[offsets[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]) @ [
        4096,
        64,
        1,
    ]
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    is_letter = np.array(
        [chr(point).isalnum() for point in unique_points.tolist()], bool
    )[inverse]
    is_cjk = code_points < 0xA000
    is_full_width = (code_points >= 0xFF00) & (code_points <= 0xFF65)
    return offsets[is_cjk & is_letter], offsets[(is_cjk | is_full_width) & ~is_letter]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
