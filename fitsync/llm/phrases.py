"""Compute exact counts of all frequent phrases (n-grams), one phrase length at a time.

Frequent words are ranked by frequency, and each bundle of texts is encoded as a sequence of those
ranks. Adjacent pairs are counted in tiles (see ``pair_tiles``). The frequent pairs are then ranked
to form the next sequence, in which adjacent entries overlap in all but one word. A phrase can be
frequent only if both of these subphrases are (the Apriori property), so the sequences shrink
without losing any frequent phrase.

Counts are pre-aggregated per bundle, so even a word that makes up a third of the corpus causes no
skew. Words are shuffled as rows, and the far more numerous pairs as lists (see ``pair_lists``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8, split

from fitsync.llm.arrays import lengths_to_offsets, distinct
from fitsync.llm.batches import to_pyarrow_schema, sanitized_text
from fitsync.llm.bundles import (
    iter_rows,
    pack_bundles,
    compute_shard_count,
    unpack_bundle,
)
from fitsync.llm.pair_lists import find_frequent_pairs
from fitsync.llm.pair_tiles import count_pairs
from fitsync.llm.storage import MaterializeFn, workspace
from fitsync.llm.words import WordSpans, text_bytes
from fitsync.operators.ordered import OrderedGroups

UNKNOWN_LANGUAGE = "und"

# Larger bundles count more text at once, which makes more tiles dense.
BUNDLE_BYTES = 4 * 1024**2

# Larger vocabularies are not broadcast; each bundle is joined to only the entries it contains.
MAX_BROADCAST_BYTES = 16 * 1024**2

_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_DELIMITER_BYTE & ~np.isin(np.arange(256), list(b" \t"))

# Sentinel that marks segment boundaries and infrequent entries in a sequence.
_GAP_ID = -1

_SEQUENCE_SCHEMA = "bundle long, ids binary, sequence binary, bytes long"


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    materialize: MaterializeFn,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return total ``words`` per ``lang`` and a DataFrame of frequent phrases for each length.

    Lengths start at one. Every phrase has an ``id`` and a ``count``. Single words also have
    ``lang`` and ``word``. Longer phrases have ``left`` and ``right``, the ids of the prefix
    (without the last word) and the suffix (without the first word).
    """
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    key_parts = split("key", " ", 2)
    key_columns = {"word": key_parts[0], "lang": key_parts[1]}
    with workspace(docs.sparkSession) as materialize_temp:
        bundles = materialize_temp(
            pack_bundles(
                docs.select(lang.alias("lang"), sanitized_text()), bundle_bytes
            )
        )
        word_counts = materialize_temp(_aggregate_counts(bundles, _BundleWords))
        lang_totals = materialize(
            word_counts.withColumns(key_columns)
            .groupBy("lang")
            .agg(F.sum("count").alias("words"))
        )
        levels = [materialize(_rank_by_frequency(word_counts, min_count))]
        sequences = materialize(
            _encode_bundles(bundles, _BundleWords, levels[0], max_broadcast_bytes)
        )
    for length in range(2, max_words + 1):
        frequent_pairs = materialize(_frequent_adjacent_pairs(sequences, min_count))
        levels.append(materialize(_rank_by_frequency(frequent_pairs, min_count)))
        if length < max_words:
            sequences = materialize(
                _encode_bundles(
                    sequences, _BundlePairs, levels[-1], max_broadcast_bytes
                )
            )
    return lang_totals, [levels[0].withColumns(key_columns).drop("key"), *levels[1:]]


class _BundleWords:
    """The tokenized words of a bundle of texts, keyed by ``"<word> <lang>"``."""

    KEYS = "key string"
    KEY_BYTES = "octet_length(key) + 4"

    def __init__(self, bundle: dict):
        rows = unpack_bundle(bundle)
        keys = []
        sequences = []
        for lang in rows["lang"].unique():
            texts = pc.ascii_lower(rows["text"].filter(pc.equal(rows["lang"], lang)))
            data, offsets = text_bytes(texts)
            in_word = _IS_WORD_BYTE[data]
            words = WordSpans.marked(data, offsets, in_word)
            buffers = map(
                pa.py_buffer,
                (lengths_to_offsets(words.ends - words.starts), data[in_word]),
            )
            encoded = pa.LargeStringArray.from_buffers(
                len(words.ends), *buffers
            ).dictionary_encode()
            boundaries = np.searchsorted(
                words.starts, np.flatnonzero(_IS_DELIMITER_BYTE[data])
            )
            boundaries = distinct(np.append(boundaries, words.bounds[1:]))
            key_indices = encoded.indices.to_numpy() + sum(map(len, keys))
            sequences.append(np.insert(key_indices, boundaries, _GAP_ID))
            distinct_words = encoded.dictionary.cast(pa.string())
            keys.append(pc.binary_join_element_wise(distinct_words, lang.as_py(), " "))
        self._keys = pa.concat_arrays(keys)
        self._sequence = np.concatenate(sequences)

    def counts(self) -> list:
        return [self._keys, np.bincount(self._sequence[self._sequence != _GAP_ID])]

    def places_in(self, vocab: pa.Table) -> np.ndarray:
        """Return the row index in ``vocab`` for each position, or ``_GAP_ID`` if there is none."""
        vocab_indices = pc.index_in(
            self._keys, vocab["key"].cast(pa.string())
        ).fill_null(_GAP_ID)
        return np.append(vocab_indices.to_numpy(), _GAP_ID)[self._sequence]


class _BundlePairs:
    """The adjacent pairs in a bundle's sequence, whose entries index into its sorted ``ids``."""

    KEYS = "left long, right long"
    KEY_BYTES = "16"

    def __init__(self, bundle: dict):
        self._ids = np.frombuffer(bundle["ids"], np.int64)
        self._sequence = np.frombuffer(bundle["sequence"], np.int32)
        self._starts = np.flatnonzero(
            (self._sequence[:-1] != _GAP_ID) & (self._sequence[1:] != _GAP_ID)
        )
        self._ends = self._sequence[self._starts], self._sequence[self._starts + 1]

    def counts(self) -> list:
        return list(count_pairs(self._ids, *self._ends))

    def places_in(self, vocab: pa.Table) -> np.ndarray:
        left, right = (
            pc.index_in(vocab[side], pa.array(self._ids)) for side in ("left", "right")
        )
        vocab_keys = pc.add(pc.multiply(left.cast(pa.int64()), len(self._ids)), right)
        pair_keys = self._ends[0].astype(np.int64) * len(self._ids) + self._ends[1]
        vocab_indices = np.full(len(self._sequence), _GAP_ID)
        vocab_indices[self._starts] = (
            pc.index_in(pair_keys, vocab_keys).fill_null(_GAP_ID).to_numpy()
        )
        return vocab_indices


_Level = type[_BundleWords] | type[_BundlePairs]


def _count_per_bundle(bundles: DataFrame, level_cls: _Level) -> DataFrame:
    schema = f"{level_cls.KEYS}, count long, bundle long"
    arrow_schema = to_pyarrow_schema(schema)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in iter_rows(batch):
                counts = level_cls(bundle).counts()
                bundle_ids = np.full(len(counts[0]), bundle["bundle"])
                yield pa.record_batch([*counts, bundle_ids], arrow_schema)

    return bundles.mapInArrow(count_keys, schema)


def _aggregate_counts(bundles: DataFrame, level_cls: _Level) -> DataFrame:
    key_cols = to_pyarrow_schema(level_cls.KEYS).names
    return (
        _count_per_bundle(bundles, level_cls)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
    )


def _frequent_adjacent_pairs(sequences: DataFrame, min_count: int) -> DataFrame:
    def extract_pairs(batch: pa.RecordBatch) -> Iterator[list]:
        return (_BundlePairs(bundle).counts() for bundle in iter_rows(batch))

    num_shards = compute_shard_count(sequences.agg(F.sum("bytes")).first()[0])
    return find_frequent_pairs(sequences, extract_pairs, num_shards, min_count)


def _rank_by_frequency(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent keys of a materialized table, with a 0-based ``id`` by descending count."""
    frequent_df = counts_df.filter(col("count") >= min_count).withColumn(
        "corpus", lit(0)
    )
    ordered = OrderedGroups.of(
        frequent_df, ["corpus"], [desc("count"), *counts_df.columns[:-1]]
    )
    return ordered.numbered("id").select(
        *counts_df.columns, (col("id") - 1).alias("id")
    )


def _encode_bundles(
    bundles: DataFrame, level_cls: _Level, vocab_df: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Encode each bundle as a sequence of the ids of its frequent keys."""
    vocab_df = vocab_df.drop("count")

    def encode_bundle(bundle: dict, vocab: pa.Table) -> pa.RecordBatch:
        ids, sequence = _compact_sequence(
            vocab["id"].to_numpy(), level_cls(bundle).places_in(vocab)
        )
        row = {
            "bundle": bundle["bundle"],
            "ids": ids.tobytes(),
            "sequence": sequence.tobytes(),
        }
        return pa.RecordBatch.from_pylist([row | {"bytes": sequence.nbytes}])

    if (
        vocab_df.selectExpr(f"sum({level_cls.KEY_BYTES} + 8)").first()[0] or 0
    ) <= max_broadcast_bytes:
        broadcast_vocab = bundles.sparkSession.sparkContext.broadcast(
            vocab_df.toArrow().sort_by("id")
        )

        def encode_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                encode_bundle(bundle, broadcast_vocab.value)
                for batch in batches
                for bundle in iter_rows(batch)
            )

        return bundles.mapInArrow(encode_with_broadcast, _SEQUENCE_SCHEMA)

    def encode_cogroup(bundle: pa.Table, vocab: pa.Table) -> pa.Table:
        return pa.table(encode_bundle(next(iter_rows(bundle)), vocab.sort_by("id")))

    bundle_vocabs = (
        _count_per_bundle(bundles, level_cls)
        .drop("count")
        .join(vocab_df, vocab_df.drop("id").columns)
    )
    bundle_vocabs = bundle_vocabs.withColumnRenamed("bundle", "holder").groupBy(
        "holder"
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(bundle_vocabs)
        .applyInArrow(encode_cogroup, _SEQUENCE_SCHEMA)
    )


def _compact_sequence(
    ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop isolated entries, collapse consecutive gaps into one, and remove unused ids."""
    is_frequent = indices != _GAP_ID
    is_pair = np.pad(is_frequent[:-1] & is_frequent[1:], 1)
    has_neighbour = (is_pair[:-1] | is_pair[1:])[: len(indices)]
    is_used = np.zeros(len(ids), bool)
    is_used[indices[has_neighbour]] = True
    remapped = np.append(np.cumsum(is_used) - 1, _GAP_ID)[
        np.where(has_neighbour, indices, _GAP_ID)
    ]
    return ids[is_used], remapped[has_neighbour | np.roll(has_neighbour, 1)].astype(
        np.int32
    )
