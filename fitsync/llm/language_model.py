"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text.
Tokens are counted exactly, keyed by 63-bit hashes. Counts of longer n-grams, including singletons,
are quantised into the filter (see ``bloom_filter``). Counts are discounted at lookup time, which
limits overfitting to the training texts.

The model grows with the corpus, so it is sharded. Its most frequent entries are also broadcast as
a bounded-size cache. Each worker checks the cache first and queries the shards only on a miss.
The shards are stored bucketed, so only the lookup requests are shuffled, never the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8, octet_length, zeroifnull
from pyspark.sql.types import StructType

from fitsync.llm.arrays import (
    GOLDEN_RATIO_64,
    row_sums,
    is_run_start,
    hash_to_range,
    count_by_key,
    ragged_indices,
)
from fitsync.llm.batches import sliced, sanitized_text
from fitsync.llm.blocks import Records, ShuffleRoute, unpack_blocks, select
from fitsync.llm.bloom_filter import (
    build_filter,
    counts_to_levels,
    query_levels,
    levels_to_counts,
)
from fitsync.llm.bundles import (
    BUNDLE_BYTES,
    ShardLookup,
    Step,
    hash_to_address,
    iter_rows,
    map_with_shard_lookup,
    pack_bundles,
    compute_shard_count,
    unpack_bundle,
)
from fitsync.llm.storage import stored, persist_bucketed
from fitsync.llm.words import WordSpans
from fitsync.operators.sizes import task_count

# Maximum number of broadcast entries, at 17 bytes each in transit. A quarter of them are tokens.
BROADCAST_ENTRIES = 2**20

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# A token's key is both halves of its hash, with ``upper`` always odd. For n-grams ``upper`` is zero.
_KEY_LAYOUT = {"upper": "u4", "lower": "u4"}
_TOKEN_FLAG = np.uint64(2**32)
_END_TOKEN = GOLDEN_RATIO_64 | _TOKEN_FLAG

# Tokens use ``count`` and n-grams use ``levels``. The unused column is zero and compresses well.
_RESPONSE_LAYOUT = {"count": "i8", "levels": "u1"}

# Extra levels added to broadcast n-grams to guard against false-positive cache hits.
_GUARD_LEVELS = 4

_SCORING_WAVES = 2

# Each bucket is built or queried by a single task, so the bucket count scales with the corpus.
_SHARDS_PER_BUCKET = 4


@dataclass(frozen=True)
class CorpusTotals:
    order: int
    shards: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A sharded model. Each ``parts`` row holds one shard's tokens, counts, filter and top n-grams."""

    parts: DataFrame
    totals: CorpusTotals


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation parameters. More frequent contexts get a higher weight.

    A context's weight relative to lower orders approaches ``weight``, and is half of that at
    ``half_count``. ``discount`` is subtracted from each count first.
    """

    weight: float = 0.6
    half_count: float = 200.0
    discount: float = 0.75


def train_ngram_model(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count the n-grams of up to ``order`` tokens in every text, without deduplicating rows."""
    texts = docs.select(sanitized_text())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = compute_shard_count(total_bytes)
    num_senders = total_bytes // BUNDLE_BYTES
    route = ShuffleRoute.between(
        docs.sparkSession, num_senders, num_shards, {**_KEY_LAYOUT, "count": "u1"}
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BUNDLE_BYTES):
            keys_by_length = _Tokens(batch["text"]).keys(
                order, num_shards, only_whole=True
            )
            keys, counts = zip(
                *(
                    _split_counts_to_uint8(*count_by_key(group))
                    for group in keys_by_length
                )
            )
            shard_ids, records = _keys_to_records(keys, num_shards)
            records["count"] = np.concatenate(counts)
            yield route.blocks(TaskContext.get().partitionId(), shard_ids, records)

    def build_shard(blocks: pa.Table) -> pa.Table:
        records = unpack_blocks(blocks, route.last.layout)
        is_token = records["upper"] > 0
        hashes, counts = count_by_key(
            _token_hashes(select(records, is_token)), records["count"][is_token]
        )
        ngrams, inverse = _deduplicate_keys(records["lower"][~is_token])
        levels = counts_to_levels(
            np.bincount(inverse, records["count"][~is_token])
        ).astype(np.int8)
        top_indices = np.argsort(-levels, kind="stable")[
            : math.ceil(BROADCAST_ENTRIES / num_shards)
        ]
        shard_row = {
            "shard": blocks["shard"][0].as_py(),
            "hashes": hashes.tobytes(),
            "counts": counts.tobytes(),
            "filter": build_filter(ngrams, levels).tobytes(),
            "top": ngrams[top_indices].tobytes(),
            "tokens": int(counts.sum()),
            "vocabulary": len(hashes),
        }
        return pa.Table.from_pylist([shard_row])

    schema = "shard long, hashes binary, counts binary, `filter` binary, top binary, "
    schema += "tokens long, vocabulary long"
    blocks = route.delivered(texts.mapInArrow(count_ngrams, route.schema))
    num_buckets = max(task_count(docs), math.ceil(num_shards / _SHARDS_PER_BUCKET))
    parts = (
        blocks.repartition(num_buckets, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )
    parts = persist_bucketed(parts, "shard", num_buckets)
    sums = parts.agg(
        *[zeroifnull(F.sum(name)) for name in ("tokens", "vocabulary")]
    ).first()
    return NgramModel(parts, CorpusTotals(order, num_shards, *sums))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Add a ``score`` column with the log10 probability of each whole text under the model.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under the add-one unigram fallback. A null or empty text consists of just the end
    token. Identical texts get identical scores, and a model trained on an empty corpus scores every
    text 0. ``broadcast_entries`` only affects how many lookups go to the shards, not the scores.
    """
    totals = model.totals
    cache = _FrequentEntryCache(_select_top_entries(model, broadcast_entries).toArrow())
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(cache)

    def score_bundle(bundle: dict) -> Step:
        rows = unpack_bundle(bundle)
        tokens = _Tokens(rows["text"])
        keys, inverses = zip(
            *map(_deduplicate_keys, tokens.keys(totals.order, totals.shards))
        )
        shard_ids, records = _keys_to_records(keys, totals.shards)
        counts = _counts(broadcast_cache.value.held(shard_ids, records))
        is_miss = counts == 0
        counts[is_miss] = _counts((yield shard_ids[is_miss], select(records, is_miss)))
        counts = np.split(counts, np.cumsum([len(group) for group in keys]))
        scores = _compute_scores(
            tokens,
            [group[idx] for group, idx in zip(counts, inverses)],
            totals,
            smoothing,
        )
        yield dict(zip(rows.column_names, rows.columns)) | scores

    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    docs = docs.drop(*score_schema.names).withColumn("text", make_valid_utf8("text"))
    lookup = ShardLookup(
        _KEY_LAYOUT,
        _RESPONSE_LAYOUT,
        _lookup_in_shard,
        model.parts.drop("top"),
        totals.shards,
    )
    schema = StructType([*docs.schema, *score_schema])
    return map_with_shard_lookup(
        stored(pack_bundles(docs)), score_bundle, lookup, schema, _SCORING_WAVES
    )


class _Tokens:
    """Token hashes for a batch of texts. The end token is also the context of a text's first word."""

    def __init__(self, texts: pa.Array):
        words = WordSpans.of(texts, lower=True)
        self.hashes = np.insert(
            words.hashes() | _TOKEN_FLAG, words.bounds[1:], _END_TOKEN
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self._places = ragged_indices(np.diff(self.bounds))[1]

    def ends_ngram(self, length: int) -> np.ndarray:
        return self._places >= length - 2

    def keys(
        self, order: int, num_shards: int, only_whole: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the token hashes, then for each length the addresses of n-grams ending at each token."""
        ngram_hashes = self.hashes
        yield ngram_hashes
        for length in range(2, order + 1):
            ngram_hashes = np.roll(ngram_hashes, 1) * GOLDEN_RATIO_64 + self.hashes
            yield hash_to_address(
                ngram_hashes[self.ends_ngram(length)] if only_whole else ngram_hashes,
                num_shards,
            )


class _FrequentEntryCache:
    """Cache of frequent tokens and n-grams. Returns the shard's value on a hit and zero on a miss."""

    def __init__(self, entries: pa.Table):
        is_token, keys, values = (column.to_numpy() for column in entries.columns)
        self._hashes, self._counts = count_by_key(
            keys[is_token].view(np.uint64), values[is_token]
        )
        addresses = keys[~is_token]
        levels = values[~is_token] + _GUARD_LEVELS
        self._filter = build_filter(addresses, levels)
        self._misread = addresses[query_levels(self._filter, addresses) != levels]

    def held(self, shard_ids: np.ndarray, keys: Records) -> Records:
        addresses = shard_ids << 32 | keys["lower"]
        levels = np.maximum(query_levels(self._filter, addresses) - _GUARD_LEVELS, 0)
        hits = np.flatnonzero(levels)
        levels[hits[np.isin(addresses[hits], self._misread)]] = 0
        return _lookup_counts(keys, self._hashes, self._counts, levels)


def _select_top_entries(model: NgramModel, entries: int) -> DataFrame:
    """Select each shard's most frequent entries: (hash, count) for tokens, (address, levels) for n-grams."""
    shard_quota = max(entries // model.totals.shards, 4)

    def select_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_row in (row for batch in batches for row in iter_rows(batch)):
            hashes, counts, bloom_filter = _unpack_shard_arrays(shard_row)
            token_indices = np.argsort(-counts, kind="stable")[: shard_quota // 4]
            ngrams = np.frombuffer(shard_row["top"], np.uint32)[
                : shard_quota - len(token_indices)
            ].astype(np.int64)
            keys = np.append(
                hashes[token_indices].view(np.int64), shard_row["shard"] << 32 | ngrams
            )
            values = np.append(
                counts[token_indices], query_levels(bloom_filter, ngrams)
            )
            is_token = np.arange(len(keys)) < len(token_indices)
            yield pa.record_batch({"is_token": is_token, "key": keys, "held": values})

    top_entries = model.parts.mapInArrow(
        select_per_shard, "is_token boolean, key long, held long"
    )
    if shard_quota * model.totals.shards <= entries:
        return top_entries
    return top_entries.orderBy(
        expr("IF(is_token, log2(held), held)").desc(), "key"
    ).limit(entries)


def _unpack_shard_arrays(shard_row: dict) -> Iterator[np.ndarray]:
    dtypes = {"hashes": np.uint64, "counts": np.int64, "filter": np.uint64}
    return (np.frombuffer(shard_row[name], dtype) for name, dtype in dtypes.items())


def _lookup_in_shard(keys: Records, parts: list[dict]) -> Records:
    if not parts:
        return {
            name: np.zeros(len(keys["lower"]), dtype)
            for name, dtype in _RESPONSE_LAYOUT.items()
        }
    hashes, counts, bloom_filter = _unpack_shard_arrays(*parts)
    return _lookup_counts(
        keys, hashes, counts, query_levels(bloom_filter, keys["lower"])
    )


def _lookup_counts(
    keys: Records, hashes: np.ndarray, counts: np.ndarray, levels: np.ndarray
) -> Records:
    """Return ``levels`` for n-gram keys and exact counts for token keys found in ``hashes``."""
    is_token = keys["upper"] > 0
    token_counts = np.zeros(len(levels), np.int64)
    if len(hashes):
        query_hashes = _token_hashes(select(keys, is_token))
        indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
        token_counts[is_token] = counts[indices] * (hashes[indices] == query_hashes)
    return {"count": token_counts, "levels": np.where(is_token, 0, levels)}


def _counts(response: Records) -> np.ndarray:
    return response["count"] + levels_to_counts(response["levels"])


def _token_hashes(keys: Records) -> np.ndarray:
    return keys["upper"].astype(np.uint64) << 32 | keys["lower"]


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated keys and the inverse indices that reconstruct the input.

    Sorting each key's high bits packed with its index is several times faster than an argsort.
    This is exact for 32-bit keys. Wider keys may leave duplicates, which only cost an extra lookup.
    """
    index_bits = len(keys).bit_length()
    excess_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    high_bits = keys.astype(np.uint64) >> excess_bits << index_bits
    order = (
        np.sort(high_bits | np.arange(len(keys), dtype=np.uint64)).view(np.int64)
        & 2**index_bits - 1
    )
    sorted_keys = keys.take(order)
    inverse = np.empty_like(order)
    is_first = is_run_start(sorted_keys)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _keys_to_records(
    keys: Sequence[np.ndarray], num_shards: int
) -> tuple[np.ndarray, Records]:
    """Return each key's shard ID and 32-bit halves. ``keys`` is token hashes, then n-gram addresses."""
    token_hashes = keys[0]
    all_keys = np.concatenate([group.view(np.int64) for group in keys])
    shard_ids = all_keys >> 32
    upper = np.zeros(len(all_keys), np.uint32)
    shard_ids[: len(token_hashes)], upper[: len(token_hashes)] = (
        hash_to_range(token_hashes, num_shards),
        token_hashes >> 32,
    )
    return shard_ids, {"upper": upper, "lower": all_keys.astype(np.uint32)}


def _split_counts_to_uint8(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split counts into partial counts of at most 255, repeating keys to preserve their totals.

    The output is sorted by count, because runs of equal values compress very well in a shuffle.
    """
    overflow_keys = np.repeat(keys, counts // 255)
    partial_counts = np.append(counts % 255, np.full(len(overflow_keys), 255)).astype(
        np.uint8
    )
    order = np.argsort(partial_counts, kind="stable")
    return np.append(keys, overflow_keys)[order], partial_counts[order]


def _compute_scores(
    tokens: _Tokens,
    counts: list[np.ndarray],
    totals: CorpusTotals,
    smoothing: Smoothing,
) -> dict:
    unigram_prob = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    prob = unigram_prob
    adjusted_counts = np.maximum(counts[0] - smoothing.discount, 0)
    for length, ngram_counts in enumerate(counts[1:], 2):
        context_counts = np.roll(adjusted_counts, 1) * tokens.ends_ngram(length)
        ngram_counts = np.maximum(ngram_counts - smoothing.discount, 0)
        # An n-gram cannot be more frequent than its prefix or suffix; capping removes most false positives.
        adjusted_counts = np.minimum(
            ngram_counts, np.minimum(adjusted_counts, context_counts)
        )
        weight_per_count = smoothing.weight / (context_counts + smoothing.half_count)
        prob = (
            weight_per_count * adjusted_counts
            + (1 - weight_per_count * context_counts) * prob
        )
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": row_sums(counts[0] > 0, tokens.bounds),
        "base_score": row_sums(np.log10(unigram_prob), tokens.bounds),
        "score": row_sums(np.log10(prob), tokens.bounds),
    }
