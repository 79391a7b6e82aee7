"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's spans covered by repeated windows, and the bytes outside those spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [raw[i : i + length] for i in range(len(raw) - length + 1)]
        for raw in encoded_texts
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    results = []
    for raw, text_windows in zip(encoded_texts, windows):
        covered = [False] * len(raw)
        for i, window in enumerate(text_windows):
            if window_counts[window] > 1:
                covered[i : i + length] = [True] * length
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(raw)), covered.__getitem__)
            if is_covered
        ]
        remaining = bytes(
            byte for byte, is_covered in zip(raw, covered) if not is_covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def build_shingles(text: str | None, width: int) -> set:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def cluster_by_similarity(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its connected component."""
    shingle_sets = [build_shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(shingle_sets, labels)]


def compute_base_counts(text: str | None) -> tuple:
    """Return the base quality counts and whether the base filter rejects the text.

    The counts are words, word characters, symbols, duplicate lines and words in repeated trigrams.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*split_words(text, True), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_per_text = [
        [counts[token] for token in [*split_words(text, True), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in freqs_per_text
    ]


def longest_common_subsequence(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for element in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if element == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def compute_simhash(text: str | None, width: int) -> int:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(majority))


def hamming_classes_of(fingerprints: list[int], max_distance: int) -> list[int]:
    """Cluster fingerprints by Hamming distance, labelling each with its cluster's lowest index."""
    points = np.array(fingerprints, np.uint64)
    labels = np.full(len(points), -1)
    for root in range(len(points)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            is_neighbour = (
                np.bitwise_count(points ^ points[stack.pop()]) <= max_distance
            )
            stack += np.flatnonzero(is_neighbour & (labels < 0)).tolist()
            labels[is_neighbour] = root
    return labels.tolist()


def compute_product_quantization(
    vectors: list[list[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
) -> tuple:
    """Return the codebooks and each vector's code and error. The first vectors seed the centroids."""
    width = math.ceil(max(map(len, vectors)) / num_subspaces)
    scaled = [[math.floor(Fraction(x) * 4096) for x in vector] for vector in vectors]
    padded = [vector + [0] * (num_subspaces * width - len(vector)) for vector in scaled]

    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, centroid))
            for centroid in codebook
        ]
        return min(distances), distances.index(min(distances))

    codebooks, encodings = [], []
    for start in range(0, num_subspaces * width, width):
        subvectors = [vector[start : start + width] for vector in padded]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for code in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == code
                ]
                codebook[code] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        encodings.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(code for _, code in pairs), sum(error for error, _ in pairs))
        for pairs in zip(*encodings)
    ]


def find_collocations(
    rows: list[tuple], min_count: int, max_words: int, nested_pct: int
) -> list[tuple]:
    """Return one tuple per collocation.

    Each holds the language, phrase, phrase count and the language's total word count, followed by
    the score, position, left count and right count of the phrase's lowest-scoring split.
    """
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            tokens = tuple(re.findall(rb"[^ \t]+", segment))
            word_totals[lang] += len(tokens)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tokens[i : i + size]) for i in range(len(tokens) - size + 1)
                )
    frequent = {key: count for key, count in counts.items() if count >= min_count}
    nested = {
        (lang, ngram[start:end])
        for (lang, ngram), count in frequent.items()
        for start, end in combinations(range(len(ngram) + 1), 2)
        if end - start < len(ngram)
        and 100 * count >= nested_pct * counts[lang, ngram[start:end]]
    }
    collocations = []
    for (lang, ngram), count in frequent.items():
        if len(ngram) > 1 and (lang, ngram) not in nested:
            splits = [
                (k, counts[lang, ngram[:k]], counts[lang, ngram[k:]])
                for k in range(1, len(ngram))
            ]
            weakest_split = min(
                (1000 * count * word_totals[lang] // (a * b), k, a, b)
                for k, a, b in splits
            )
            collocations.append(
                (
                    lang,
                    b" ".join(ngram).decode(),
                    count,
                    word_totals[lang],
                    *weakest_split,
                )
            )
    return sorted(collocations)
