"""Exact substring deduplication: remove long repeated byte strings using a suffix array.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A full
suffix array would be many times the size of the corpus, so this module builds a sparse one:

1. Select content-defined anchors, about four per window length (see ``anchors``). An anchor whose
   phrase is unique in the corpus cannot be part of a repeat and does not need to be sorted.
2. Sort the phrases and replace them with order-preserving integer symbols, then sort the suffixes
   of the symbol strings with the difference-cover algorithm (see ``suffix_array``).
3. Merge in the suffixes between anchors using the bytes that precede their anchor, and compare
   adjacent suffixes. When neighbours fall in different range partitions, compare their windows by
   128-bit digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, length, monotonically_increasing_id
from pyspark.sql.types import StructType

from fitsync.llm.anchors import (
    ANCHOR_DTYPE,
    DEPTH,
    AnchoredBundle,
    AnchorConfig,
    to_byte_matrix,
    to_fixed_width_strings,
)
from fitsync.llm.arrays import merge_spans, is_duplicated
from fitsync.llm.batches import to_pyarrow_schema
from fitsync.llm.blocks import Records
from fitsync.llm.bundles import (
    BUNDLE_BYTES,
    ShardLookup,
    Step,
    iter_rows,
    map_with_shard_lookup,
    pack_bundles,
    unpack_bundle,
    with_corpus_counts,
)
from fitsync.llm.storage import stored, workspace
from fitsync.llm.suffix_array import POSITION_BITS, SUFFIXES_PER_RANGE, SuffixSorter
from fitsync.llm.words import text_bytes

_OUTPUT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, text string"

# Bit flags for a window: it has a duplicate, or it may have one in another range partition.
_REPEATED, _AT_EDGE = 1, 2


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = 400,
    bundle_bytes: int = BUNDLE_BYTES,
    range_size: int = SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. A substring never spans documents, but it may repeat within
    one document and may overlap itself. All occurrences are removed, including the first, so no
    tie-breaking is needed and duplicate rows of at least ``min_bytes`` all become empty.
    ``bundle_bytes`` and ``range_size`` only affect task size.

    Adds ``n_bytes`` (the original length), ``spans`` (the removed byte ranges, end-exclusive) and
    ``kept`` (the remaining bytes). ``text`` is replaced with the remaining text, dropping any
    character split by a span boundary. A null text stays null and counts as zero bytes.
    """
    if not 4 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be between 4 and 4096")
    config = AnchorConfig(min_bytes)
    docs_df = docs_df.drop("n_bytes", "spans", "kept")
    bundles_df = stored(pack_bundles(docs_df, bundle_bytes))
    with workspace(docs_df.sparkSession) as materialize:
        excerpts_df = materialize(_extract_excerpts(bundles_df, config, range_size))
        sorter = SuffixSorter(
            materialize, excerpts_df.agg(F.sum("size")).first()[0] or 0, range_size
        )
        symbols_df = sorter.names(
            excerpts_df, lambda row: config.phrase_keys(*_read(row)), min_bytes
        )
        ranked_df = excerpts_df.join(sorter.ranks(symbols_df, DEPTH), "bundle")
        grouped_spans = _compare_across_ranges(
            materialize(_compare_within_ranges(ranked_df, config)), config
        ).groupBy("bundle")
        spans_df = stored(grouped_spans.agg(collect_list("spans").alias("spans")))
    return _remove_bundle_spans(
        bundles_df.join(spans_df, "bundle", "left"), docs_df.drop("text").schema
    )


def _extract_excerpts(
    bundles_df: DataFrame, config: AnchorConfig, max_anchors: int
) -> DataFrame:
    """Extract the excerpts to sort as new bundles, bounded regardless of text length or density."""

    def hash_phrases(batch: pa.RecordBatch) -> tuple[np.ndarray, AnchoredBundle]:
        anchored = AnchoredBundle(*text_bytes(batch["text"]), config)
        return anchored.phrase_hashes, anchored

    def build_excerpts(
        bundle: dict, _, anchored: AnchoredBundle, counts: np.ndarray
    ) -> dict:
        excerpts = list(anchored.excerpts(counts > 1, max_anchors))
        return {
            "origin": [bundle["bundle"]] * len(excerpts),
            "size": [len(anchors) for _, anchors in excerpts],
            "excerpt": [data.tobytes() for data, _ in excerpts],
            "anchors": [anchors.tobytes() for _, anchors in excerpts],
        }

    schema = "origin long, size long, excerpt binary, anchors binary"
    excerpts_df = with_corpus_counts(bundles_df, hash_phrases, build_excerpts, schema)
    return excerpts_df.withColumn("bundle", monotonically_increasing_id())


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["excerpt"], np.uint8), np.frombuffer(
        row["anchors"], ANCHOR_DTYPE
    )


def _compare_within_ranges(ranked_df: DataFrame, config: AnchorConfig) -> DataFrame:
    """Shuffle the bytes around each anchor to its suffix array range and compare them there."""

    def find_repeats(row: dict) -> Step:
        excerpt, anchors = _read(row)
        has_windows = anchors["nearest"] <= anchors["farthest"]
        anchors = anchors[has_windows]
        ranks = np.frombuffer(row["ranks"], np.int64)[has_windows]
        left_context = sliding_window_view(excerpt, config.reach)[
            anchors["at"] - config.reach, ::-1
        ]
        suffixes = {
            "place": ranks % 2**POSITION_BITS,
            "nearest": anchors["nearest"],
            "farthest": anchors["farthest"],
            "before": to_fixed_width_strings(
                left_context * (np.arange(config.reach) < anchors["farthest"][:, None])
            ),
            "prefix": to_fixed_width_strings(
                sliding_window_view(excerpt, config.length)[anchors["at"]]
            ),
        }
        flags = to_byte_matrix((yield ranks >> POSITION_BITS, suffixes)["findings"])
        anchor_idx, offsets = np.nonzero(flags & _AT_EDGE)
        starts = (anchors["at"][anchor_idx] - offsets).tolist()
        digests = (
            xxhash.xxh3_128_digest(row["excerpt"][start : start + config.length])
            for start in starts
        )
        yield {
            "bundle": [row["bundle"]],
            "origin": [row["origin"]],
            "spans": [_covered_spans(anchors, flags & _REPEATED, config).tobytes()],
            "edge_windows": [(anchors["position"][anchor_idx] - offsets).tobytes()],
            "edge_digests": [b"".join(digests)],
        }

    layout = {"place": "u4", "nearest": "i2", "farthest": "i2"}
    layout |= {"before": f"S{config.reach}", "prefix": f"S{config.length}"}
    lookup = ShardLookup(
        layout,
        {"findings": f"S{config.reach}"},
        lambda records, _: _compare_suffixes(records, config),
    )
    schema = "bundle long, origin long, spans binary, edge_windows binary, edge_digests binary"
    return map_with_shard_lookup(ranked_df, find_repeats, lookup, schema)


def _compare_suffixes(suffixes: Records, config: AnchorConfig) -> Records:
    """Return flags for each suffix in a range, one per offset where a window may start before it.

    Two windows at the same offset are equal if the bytes before their anchors match and every pair
    of adjacent suffixes between them shares a prefix that covers the rest of the window.
    """
    left_context = suffixes["before"]
    min_offsets = suffixes["nearest"]
    max_offsets = suffixes["farthest"]
    num_suffixes = len(left_context)
    right_lcp, right_ranks = _compute_lcp(
        suffixes["prefix"], np.argsort(suffixes["place"])
    )
    left_lcp, left_ranks = _compute_lcp(left_context, np.argsort(left_context))
    flags = np.zeros((config.reach, num_suffixes), np.uint8)
    for offset, offset_flags in enumerate(flags):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        group_ids = np.cumsum(right_lcp < config.length - offset)
        right_group = group_ids[right_ranks[rows]]
        left_group = np.cumsum(left_lcp < offset)[left_ranks[rows]]
        window_keys = right_group * (num_suffixes + 1) + left_group
        offset_flags[rows[is_duplicated(window_keys)]] = _REPEATED
        # The first and last groups may continue in other ranges, so flag one window per distinct
        # key for the cross-range comparison.
        edge_idx = np.flatnonzero(
            (right_group == group_ids[0]) | (right_group == group_ids[-1])
        )
        offset_flags[
            rows[edge_idx[np.unique(window_keys[edge_idx], return_index=True)[1]]]
        ] |= _AT_EDGE
    return {"findings": to_fixed_width_strings(flags.T)}


def _compute_lcp(
    strings: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest common prefix (LCP) array for ``order`` and each string's rank in it."""
    sorted_bytes = to_byte_matrix(strings[order])
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_bytes.shape[1]
    )
    return np.append(0, lcp).astype(np.int16), np.argsort(order)


def _covered_spans(
    anchors: np.ndarray, repeated: np.ndarray, config: AnchorConfig
) -> np.ndarray:
    """Return the start and end offsets of the spans covered by repeated windows.

    All windows of an anchor overlap, so each anchor contributes at most one span.
    """
    has_repeat = repeated.any(axis=1)
    anchors = anchors[has_repeat]
    repeated = repeated[has_repeat]
    max_offsets = config.reach - 1 - repeated[:, ::-1].argmax(axis=1)
    starts = anchors["position"] - max_offsets - anchors["stands_for"]
    ends = anchors["position"] - repeated.argmax(axis=1) + config.length
    return np.stack(merge_spans(starts, ends))


def _unpack_spans(spans: bytes) -> np.ndarray:
    return np.frombuffer(spans, np.int64).reshape(2, -1)


def _compare_across_ranges(compared_df: DataFrame, config: AnchorConfig) -> DataFrame:
    """Compare the windows at range boundaries by 128-bit digest.

    This avoids skew: a passage that occurs in a third of all documents can span many ranges.
    """
    digest_bytes = compared_df.agg(F.sum(length("edge_digests"))).first()[0] or 0
    num_shards = 1 + digest_bytes // BUNDLE_BYTES

    def add_edge_spans(row: dict) -> Step:
        digests = np.frombuffer(row["edge_digests"], "S16")
        responses = yield digests.view(np.int64)[::2] % num_shards, {"digest": digests}
        starts = np.frombuffer(row["edge_windows"], np.int64)[responses["repeated"]]
        spans = merge_spans(
            *np.hstack([_unpack_spans(row["spans"]), [starts, starts + config.length]])
        )
        yield {"bundle": [row["origin"]], "spans": [np.stack(spans).tobytes()]}

    def flag_duplicates(windows: Records, _: list) -> Records:
        return {"repeated": is_duplicated(windows["digest"])}

    lookup = ShardLookup({"digest": "S16"}, {"repeated": "?"}, flag_duplicates)
    return map_with_shard_lookup(
        compared_df, add_edge_spans, lookup, "bundle long, spans binary"
    )


def _remove_bundle_spans(
    bundles_df: DataFrame, passthrough_schema: StructType
) -> DataFrame:
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_OUTPUT_SCHEMA)])
    arrow_schema = to_pyarrow_schema(schema)
    passthrough_names = passthrough_schema.names

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in iter_rows(batch):
                rows = unpack_bundle(bundle)
                spans = merge_spans(
                    *np.hstack([*map(_unpack_spans, bundle["spans"] or [b""])])
                )
                passthrough_cols = {name: rows[name] for name in passthrough_names}
                yield pa.record_batch(
                    passthrough_cols | _remove_text_spans(rows["text"], *spans),
                    arrow_schema,
                )

    return bundles_df.mapInArrow(remove_spans, schema)


def _remove_text_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> dict:
    data, bounds = text_bytes(texts)
    raw_bytes = data.tobytes()
    removed_spans = list(zip(starts.tolist(), ends.tolist()))
    first_spans = np.searchsorted(ends, bounds[:-1], "right")
    stop_spans = np.searchsorted(starts, bounds[1:])
    spans, kept_bytes, kept_texts = [], [], []
    for (doc_start, doc_end), first, stop in zip(
        pairwise(bounds.tolist()), first_spans, stop_spans
    ):
        doc_spans = [
            (max(a, doc_start), min(b, doc_end))
            for a, b in removed_spans[first:stop]
            if doc_start < doc_end
        ]
        offsets = [
            doc_start,
            *(offset for span in doc_spans for offset in span),
            doc_end,
        ]
        segments = [raw_bytes[a:b] for a, b in zip(offsets[::2], offsets[1::2])]
        spans.append([(a - doc_start, b - doc_start) for a, b in doc_spans])
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    kept_texts = pa.array(kept_texts, pa.string(), mask=is_null)
    return {
        "n_bytes": np.diff(bounds),
        "spans": spans,
        "kept": kept_bytes,
        "text": kept_texts,
    }
