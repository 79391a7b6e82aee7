"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Implements the method of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10

from fitsync.llm.arrays import (
    hash_spans,
    row_sums,
    is_run_start,
    count_by_key,
    ragged_indices,
)
from fitsync.llm.batches import to_pyarrow_schema, sliced, with_text_metrics
from fitsync.llm.sampling import SampleLimit, build_sampling_keys
from fitsync.llm.storage import workspace
from fitsync.llm.words import WordSpans, is_utf8_start_byte
from fitsync.operators.joins import lookup_join

UNDETERMINED = "und"
NGRAM_LENGTHS = (5, 4, 3, 2, 1)
TRAINING_SAMPLE = SampleLimit(documents=10_000, text_bytes=32 * 1024**2)

# The log10 frequency assigned to a feature that is absent from a language's training data.
UNSEEN_LOG_FREQUENCY = -8.0

# Sentinel n-gram length under which whole-word features are counted.
_WORD_FEATURE = 0


@dataclass(frozen=True)
class _FrequencyTable:
    """Log frequencies in CSR layout: feature ``i`` has entries ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray
    language: np.ndarray
    above_unseen: np.ndarray

    def add_to(
        self, scores: np.ndarray, rows: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Add the mean score of each row's known features to ``scores`` in place.

        Returns a mask of the rows with at least one known feature.
        """
        hashes = hashes.view(np.int64)
        feature_idx = np.minimum(
            np.searchsorted(self.features, hashes), len(self.features) - 1
        )
        is_known = self.features[feature_idx] == hashes
        feature_idx = feature_idx[is_known]
        rows = rows[is_known]
        known_counts = np.bincount(rows, minlength=len(scores))
        match_idx, offset = ragged_indices(
            self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        )
        entry_idx = self.bounds[feature_idx][match_idx] + offset
        row_idx = rows[match_idx]
        np.add.at(
            scores,
            (row_idx, self.language[entry_idx]),
            self.above_unseen[entry_idx] / known_counts[row_idx],
        )
        return known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    tables: dict[int, _FrequencyTable]

    def word_scores(self, vocabulary: _Vocabulary) -> np.ndarray:
        """Score each word, backing off to its longest known n-grams if no language has the word."""
        scores = np.zeros((len(vocabulary.hashes), len(self.languages)))
        unscored = np.arange(len(scores))
        for length in (_WORD_FEATURE, *NGRAM_LENGTHS):
            if len(unscored) and length in self.tables:
                is_scored = self.tables[length].add_to(
                    scores, *vocabulary.features(unscored, length)
                )
                unscored = unscored[~is_scored[unscored]]
        return scores


def train_language_model(
    docs: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE
) -> LanguageModel:
    """Train a model from word and character n-gram counts per ``lang``, ignoring null labels.

    ``sample_limit`` caps the training sample and is split evenly across languages so that rare ones
    are represented. Duplicate rows count once. Features are not pruned, so the limit also bounds
    the size of the broadcast model: each character adds at most six entries.
    """
    labelled = docs.filter(col("lang").isNotNull())
    sampling_keys = lookup_join(
        build_sampling_keys(labelled, "lang"),
        labelled.groupBy("lang").count(),
        ["lang"],
    )
    examples = sample_limit.take(
        labelled, sampling_keys.withColumn("draw", col("draw") * col("count"))
    )
    with workspace(docs.sparkSession) as store:
        counts = store(_count_features(examples))
        totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
        log_frequency = log10(col("n") / col("total")).alias("frequency")
        feature_stats = lookup_join(counts, totals, ["lang", "length"])
        return _build_model(
            feature_stats.select("length", "feature", "lang", log_frequency).toArrow()
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language given the text's words, and its ``score``.

    The score is the mean per-word likelihood (geometric mean) normalized across languages, so
    mixed-language texts score low. Ties, such as for an unseen script, resolve to the first
    language in code point order. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict:
        languages = np.array(broadcast_model.value.languages, object)
        if not len(languages):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        vocabulary = _Vocabulary(texts)
        offsets = vocabulary.words.bounds
        scores_by_lang = np.ascontiguousarray(
            broadcast_model.value.word_scores(vocabulary).T
        )
        sums = np.stack(
            [
                row_sums(scores[vocabulary.entry_of], offsets)
                for scores in scores_by_lang
            ]
        )
        means = sums / np.maximum(np.diff(offsets), 1)
        confidence = 1 / np.sum(10 ** (means - means.max(axis=0)), axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letters, languages[means.argmax(axis=0)], UNDETERMINED
            ),
            "score": np.where(has_letters, confidence, 0.0),
        }

    return with_text_metrics(
        docs, predict_batch, "lang_pred string, score double", slice_bytes=2 * 1024**2
    )


class _Vocabulary:
    """The distinct lowercased words (runs of Unicode letters and marks) in a batch of texts."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM ]+", " "
        )
        self.words = WordSpans.of(
            pc.binary_join_element_wise(" ", normalized.cast(pa.string()), " ", "")
        )
        self.hashes, self.entry_of = np.unique(self.words.hashes(), return_inverse=True)
        occurrence_idx = np.empty(len(self.hashes), np.int64)
        occurrence_idx[self.entry_of] = np.arange(len(self.entry_of))
        is_char_start = is_utf8_start_byte(self.words.data)
        self._characters = np.append(np.flatnonzero(is_char_start), len(is_char_start))
        byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
        self._first = byte_to_char[self.words.starts[occurrence_idx]]
        self._length = byte_to_char[self.words.ends[occurrence_idx]] - self._first

    def features(
        self, word_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each n-gram. Words are space-padded if ``length`` > 1."""
        if length == _WORD_FEATURE:
            return word_ids, self.hashes[word_ids]
        padding = int(length > 1)
        word_idx, offset = ragged_indices(
            np.maximum(self._length[word_ids] + 2 * padding - length + 1, 0)
        )
        start = self._first[word_ids][word_idx] - padding + offset
        spans = self._characters[start], self._characters[start + length]
        return word_ids[word_idx], hash_spans(self.words.data, *spans)


def _count_features(examples: DataFrame) -> DataFrame:
    schema = "lang string, length int, feature long, n long"
    arrow_schema = to_pyarrow_schema(schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 4 * 1024**2):
            for language in batch["lang"].unique():
                vocabulary = _Vocabulary(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                word_counts = np.bincount(vocabulary.entry_of)
                for length in (_WORD_FEATURE, *NGRAM_LENGTHS):
                    word_ids, hashes = vocabulary.features(
                        np.arange(len(word_counts)), length
                    )
                    features, counts = count_by_key(
                        hashes.view(np.int64), word_counts[word_ids]
                    )
                    key_cols = [
                        pa.repeat(language, len(counts)),
                        np.full(len(counts), length),
                    ]
                    yield pa.record_batch([*key_cols, features, counts], arrow_schema)

    partial_counts = examples.select("lang", "text").mapInArrow(count_batches, schema)
    return partial_counts.groupBy("lang", "length", "feature").agg(
        F.sum("n").alias("n")
    )


def _build_model(frequencies: pa.Table) -> LanguageModel:
    languages = sorted(frequencies["lang"].unique().to_pylist())
    tables = {}
    for length in frequencies["length"].unique().to_pylist():
        entries = frequencies.filter(pc.equal(frequencies["length"], length)).sort_by(
            "feature"
        )
        features = entries["feature"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(features))
        tables[length] = _FrequencyTable(
            features[run_starts],
            np.append(run_starts, len(features)),
            pc.index_in(entries["lang"], pa.array(languages)).to_numpy(),
            np.maximum(
                entries["frequency"].to_numpy() - UNSEEN_LOG_FREQUENCY, 0
            ).astype(np.float32),
        )
    return LanguageModel(tuple(languages), tables)
