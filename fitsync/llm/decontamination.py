"""Detect verbatim and paraphrased benchmark items in a corpus.

Document and benchmark passages are compared by cosine similarity in a latent semantic space (see
``latent``). A short quote barely affects that similarity, so quotes are also found by exact n-gram
lookup (see ``quotes``). Each candidate is then verified at the word level in the task that read the
document, so document text is never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fitsync.llm.arrays import distinct, is_run_start, window_hashes
from fitsync.llm.batches import (
    to_pyarrow_schema,
    row_key,
    sliced,
    temp_column_name,
    sanitized_text,
)
from fitsync.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    Terms,
    fit_latent_space,
)
from fitsync.llm.quotes import NgramIndex
from fitsync.llm.storage import stored
from fitsync.operators.joins import lookup_join

# Approximate text size of a benchmark block. Each block is broadcast for one scan of the corpus,
# and its index is about 15 times the size of its text.
BLOCK_BYTES = 4 * 1024**2

# Cosine similarities are computed in 32 MB tiles, regardless of text length.
_QUERY_BATCH_SIZE = 2048
_PASSAGE_BATCH_SIZE = 4096

# ``phrase`` holds the phrase hash when a short item matches on rarity alone; otherwise it is null.
_EVIDENCE_SCHEMA = "cosine double, coverage double, answer_found boolean, phrase long"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching a document span to a benchmark item.

    *Coverage* is the length of the longest common word subsequence divided by the item's length.
    Coverage of at least ``copied`` is always a match. Coverage of at least ``reworded`` is a match
    if the span also contains ``answer_share`` of the answer's words. Items without an answer use
    the rarest third of their words instead. A quote of ``quoted_words`` consecutive words matches
    regardless of cosine similarity; two Chinese or Japanese characters count as one word in it.

    Passages with a similarity of at least ``cosine`` are verified. For an item that fills only a
    fraction of a passage, this threshold is scaled by the square root of that fraction. Items
    shorter than ``min_words`` can occur by chance, so they must appear verbatim (in a text of any
    length) and either have their answer nearby or make up ``short_share`` of the text. Otherwise
    the item must be rare: the summed IDF of its words must exceed the maximum single-word IDF, and
    it must not be a *common phrase*, meaning one that matches this way in more than
    ``common_texts`` distinct texts and in more than ``common_share`` of all documents.
    """

    cosine: float = 0.4
    copied: float = 0.9
    reworded: float = 0.55
    answer_share: float = 0.5
    quoted_words: int = 13
    min_words: int = 8
    short_share: float = 0.5
    common_texts: int = 10
    common_share: float = 1e-5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching document and benchmark item, with evidence from the best match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``key`` (the
    document's ``row_key``), ``item_id``, ``cosine``, ``coverage`` and ``answer_found``. Case and
    punctuation are ignored. Null and empty texts never match on either side, and duplicate rows or
    items are reported once. If an id has several texts, the one with the highest coverage provides
    the evidence. ``space`` is fitted on the documents if not provided.
    """
    matches = find_matches(docs, benchmark, thresholds, space, block_bytes)
    return matches.filter("NOT common_phrase").drop("common_phrase")


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``find_leaks``, but keep common phrases and flag them in ``common_phrase``."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        "item_id", sanitized_text(), answer.cast("string").alias("answer")
    )
    items = items.distinct()
    item_bytes = (
        octet_length("text") + zeroifnull(octet_length("answer")) + PASSAGE_WORDS
    )
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    )
    space = space or fit_latent_space(docs)

    texts = docs.select(row_key().alias("key"), sanitized_text())
    evidence_schema = StructType.fromDDL(_EVIDENCE_SCHEMA)
    schema = StructType(
        [texts.schema["key"], items.schema["item_id"], *evidence_schema]
    )
    block_matches = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block, space, thresholds)
        )
        block_matches.append(stored(_search_index(texts, index, schema)))
        index.destroy()
    matches = _flag_common_phrases(
        reduce(DataFrame.union, block_matches), docs, thresholds
    )
    output_cols = "cosine", "coverage", "answer_found", "common_phrase"
    best = F.max(
        struct(~col("common_phrase"), col("coverage").alias("rank"), *output_cols)
    )
    best_matches = matches.groupBy("key", "item_id").agg(best.alias("best"))
    return best_matches.select(
        "key", "item_id", *[f"best.{name}" for name in output_cols]
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids`` and the maximum ``coverage`` (0 if no match)."""
    key_col = temp_column_name()
    leaks_by_doc = leaks.groupBy(col("key").alias(key_col)).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    flagged = (
        docs.drop("item_ids", "coverage")
        .withColumn(key_col, row_key())
        .join(leaks_by_doc, key_col, "left")
    )
    return flagged.drop(key_col).withColumns(
        {
            "contaminated": col("coverage").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "coverage": zeroifnull("coverage"),
        }
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    key_col = temp_column_name()
    leaked_keys = leaks.select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(leaked_keys, key_col, "left_anti")
        .drop(key_col)
    )


def lcs_length(first: list, second: list) -> int:
    """Return the longest common subsequence length, using one bit per element of ``first``.

    See Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
    """
    position_masks: dict = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for element in second:
        if matches := unmatched & position_masks.get(element, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


class _BenchmarkIndex:
    """Search index over the terms, answers and passage vectors of a block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, thresholds: LeakThresholds):
        self._space = space
        self._rule = thresholds
        self._ids = items["item_id"].to_pylist()
        self._items = Terms(items["text"].combine_chunks())
        self._answers = Terms(items["answer"].combine_chunks())
        passages = space.passages(self._items)
        word_counts = np.diff(self._items.bounds)[passages.text]
        fill_ratio = np.minimum((word_counts - passages.start) / PASSAGE_WORDS, 1)
        fill_ratio[word_counts < thresholds.min_words] = thresholds.short_share
        self._item, self._start, self._vectors = (
            column[word_counts > 0] for column in passages
        )
        self._limits = (
            thresholds.cosine * np.sqrt(fill_ratio[word_counts > 0])
        ).astype(np.float32)
        lengths = np.maximum(np.diff(self._items.bounds), 1)
        terms_per_word = lengths / (lengths - self._items.unspaced / 2)
        self._quoted_terms = np.rint(thresholds.quoted_words * terms_per_word).astype(
            np.int64
        )
        self._quotes = NgramIndex(self._items, self._quoted_terms)
        self._highest_idf = np.abs(space.signed_idf).max()

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield the text index and best evidence for each matching text and item."""
        terms, best, checked = Terms(texts), {}, set()
        passages = self._space.passages(terms)
        candidates = chain(self._close(passages), self._quoted(terms, passages))
        for text_idx, item_idx, start, cosine in candidates:
            current_best = best.get((text_idx, item_idx), {"coverage": 0})
            # Verification extends half an item length to either side, so one check covers all
            # start offsets within a quarter of an item length.
            bucket_size = len(self._items.of(item_idx)) // 4 + 1
            if (
                current_best["coverage"] < 1
                and (text_idx, item_idx, start // bucket_size) not in checked
            ):
                if bucket_size > STRIDE:
                    checked.add((text_idx, item_idx, start // bucket_size))
                evidence = self._check(terms.of(text_idx), item_idx, start)
                if evidence and evidence["coverage"] > current_best["coverage"]:
                    best[text_idx, item_idx] = {
                        **evidence,
                        "item_id": self._ids[item_idx],
                        "cosine": cosine,
                    }
        return ((text_idx, evidence) for (text_idx, _), evidence in best.items())

    def _close(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, item's start word offset, cosine) for similar passages."""
        for query_slice, passage_slice in product(
            _batch_slices(len(self._item), _QUERY_BATCH_SIZE),
            _batch_slices(len(passages.text), _PASSAGE_BATCH_SIZE),
        ):
            cosines = passages.vectors[passage_slice] @ self._vectors[query_slice].T
            hits = np.flatnonzero(cosines >= self._limits[query_slice])
            passage_idx, query_idx = np.divmod(hits, cosines.shape[1])
            passage_idx = passage_idx + passage_slice.start
            query_idx = query_idx + query_slice.start
            start = passages.start[passage_idx] - self._start[query_idx]
            candidates = (
                passages.text[passage_idx],
                self._item[query_idx],
                start,
                cosines.take(hits),
            )
            yield from zip(*(column.tolist() for column in candidates))

    def _quoted(
        self, terms: Terms, passages: Passages
    ) -> Iterator[tuple[int, int, int, float]]:
        """Like ``_close``, but for exact quotes, deduplicated by text, item and offset bucket."""
        for quotes in self._quotes.find(terms):
            start = quotes.in_text - quotes.in_item
            keys = start // STRIDE, quotes.item, quotes.text
            order = np.lexsort(keys)
            unique_idx = order[
                np.any([is_run_start(key[order]) for key in keys], axis=0)
            ]
            text_idx, text_offset, item_idx, item_offset = (
                column[unique_idx] for column in quotes
            )
            text_vectors = passages.vectors[
                _find_passage_index(passages.text, text_idx, text_offset)
            ]
            query_vectors = self._vectors[
                _find_passage_index(self._item, item_idx, item_offset)
            ]
            candidates = (
                text_idx,
                item_idx,
                start[unique_idx],
                np.einsum("ij,ij->i", text_vectors, query_vectors),
            )
            yield from zip(*(column.tolist() for column in candidates))

    def _check(self, text_terms: np.ndarray, item_idx: int, start: int) -> dict | None:
        item_terms = self._items.of(item_idx)
        thresholds = self._rule
        margin = len(item_terms) // 2
        span = text_terms[max(start - PASSAGE_WORDS // 2 - margin, 0) :]
        span = span[: len(item_terms) + 2 * margin + 3 * PASSAGE_WORDS // 2].tolist()
        if (
            len(item_terms) * thresholds.quoted_words
            < thresholds.min_words * self._quoted_terms[item_idx]
        ):
            return self._check_short(span, item_idx, len(text_terms))
        item_words = item_terms.tolist()
        span_words = set(span)
        if sum(word in span_words for word in item_words) < min(
            thresholds.reworded * len(item_words), thresholds.quoted_words
        ):
            return None
        coverage = lcs_length(item_words, span) / len(item_words)
        answer_words = self._answer_words(item_idx)
        answer_found = len(answer_words & span_words) >= thresholds.answer_share * len(
            answer_words
        )
        if coverage >= (
            thresholds.reworded if answer_found else thresholds.copied
        ) or _runs(item_words, self._quoted_terms[item_idx]) & _runs(
            span, self._quoted_terms[item_idx]
        ):
            return {"coverage": coverage, "answer_found": answer_found}
        return None

    def _check_short(
        self, span: list[int], item_idx: int, text_length: int
    ) -> dict | None:
        item_terms = self._items.of(item_idx)
        thresholds = self._rule
        item_words = item_terms.tolist()
        if tuple(item_words) not in _runs(span, len(item_words)):
            return None
        # A question may contain its own answer, so only the surrounding words count.
        context = Counter(span) - Counter(item_words)
        answer_words = set(self._answers.of(item_idx).tolist())
        answer_found = len(
            answer_words & context.keys()
        ) >= thresholds.answer_share * len(answer_words)
        evidence = {"coverage": 1.0, "answer_found": answer_found}
        if (answer_words and answer_found) or len(
            item_words
        ) >= thresholds.short_share * text_length:
            return evidence
        if self._space.rarity(distinct(item_terms)).sum() > self._highest_idf:
            return evidence | {
                "phrase": window_hashes(item_terms, len(item_words)).view(np.int64)[0]
            }
        return None

    def _answer_words(self, item_idx: int) -> set[int]:
        words = self._answers.of(item_idx)
        if not len(words):
            words = np.unique(self._items.of(item_idx))
            rarity_order = np.argsort(-self._space.rarity(words), kind="stable")
            words = words[rarity_order[: math.ceil(len(words) / 3)]]
        return set(words.tolist())


def _flag_common_phrases(
    matches: DataFrame, docs: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Flag phrases by document frequency, since rare words can still form a common phrase."""
    phrase_matches = matches.filter("phrase IS NOT NULL")
    other_matches = matches.filter("phrase IS NULL").withColumn(
        "common_phrase", lit(False)
    )
    if phrase_matches.isEmpty():
        return other_matches
    max_texts = max(thresholds.common_texts, thresholds.common_share * docs.count())
    is_common = (count_distinct("key.text_hash") > max_texts).alias("common_phrase")
    phrase_flags = phrase_matches.groupBy("phrase").agg(is_common)
    return other_matches.unionByName(
        lookup_join(phrase_matches, phrase_flags, ["phrase"])
    )


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _find_passage_index(
    passage_text_idx: np.ndarray, text_idx: np.ndarray, word_offset: np.ndarray
) -> np.ndarray:
    """Return the index of each text's last passage that starts at or before ``word_offset``.

    ``passage_text_idx`` maps each passage to its text.
    """
    last_passage = np.searchsorted(passage_text_idx, text_idx, "right") - 1
    return np.minimum(
        np.searchsorted(passage_text_idx, text_idx) + word_offset // STRIDE,
        last_passage,
    )


def _runs(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(length))))


def _search_index(texts: DataFrame, index: Broadcast, schema: StructType) -> DataFrame:
    arrow_schema = to_pyarrow_schema(schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            matches = index.value.search(batch["text"])
            rows = [
                {**evidence, "key": batch["key"][idx].as_py()}
                for idx, evidence in matches
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return texts.mapInArrow(search_batches, schema)
