"""Exact clustering of documents by the Hamming distance between their SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002). Fingerprints are
deduplicated and then searched with vantage-point trees (see ``vantage_tree``). Each leaf of a
partitioning tree is a shard. A fingerprint has one home shard and is replicated to every other
shard its search radius overlaps, where it queries a tree of that shard's local fingerprints. The
partitioning tree is built from a sample, which affects shard balance but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fitsync.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    is_run_start,
    ragged_indices,
)
from fitsync.llm.batches import row_key, temp_column_name, with_text_metrics
from fitsync.llm.components import EDGES_PER_TASK, as_stars, find_connected_components
from fitsync.llm.storage import stored, workspace
from fitsync.llm.vantage_tree import VantageTree
from fitsync.llm.words import SPACE, WordSpans, is_whitespace
from fitsync.operators.joins import flag_possible_matches, lookup_join

HASH_SEED = 42
SHARD_SIZE = 250_000

# Fingerprints sampled per shard for the partitioning tree, which caps the sample at 32 MB.
_SAMPLE_PER_SHARD = 32
_MIN_SHARDS, _MAX_SHARDS = 32, 2**17

_LEAF_SIZE = 48
_MAX_COMPARISONS_PER_BATCH = 2**20
_QUERY_BATCH_SIZE = 2**18


def with_fingerprints(docs_df: DataFrame, words: int = 5) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half the shingle hashes.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle is ``words`` consecutive
    words joined by spaces, hashed with XXH64 and weighted by its frequency. A text with fewer words
    forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if words < 1:
        raise ValueError("A shingle needs at least one word")
    return with_text_metrics(
        docs_df,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, words)},
        "fingerprint long",
    )


def cluster_by_simhash(
    docs_df: DataFrame, words: int = 5, distance: int = 4, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints (see ``with_fingerprints``) differ in at most
    ``distance`` bits, so duplicate rows share a cluster, as do all null, empty and blank texts.
    ``component_id`` is the minimum ID in the cluster, and is null only if all its IDs are null.
    Other columns are ignored. ``shard_size`` only affects task size.
    """
    fingerprints_df = with_fingerprints(docs_df.select("doc_id", "text"), words)
    return cluster_by_hamming_distance(fingerprints_df, distance, shard_size)


def drop_simhash_duplicates(
    docs_df: DataFrame, words: int = 5, distance: int = 4
) -> DataFrame:
    """Keep one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the minimum ID is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and then arbitrarily. All null, empty and blank texts form one cluster. Only the texts
    that may be duplicates are shuffled.
    """
    key = struct(isnull("doc_id"), row_key())
    key_col = temp_column_name()
    candidate_col = temp_column_name()
    clusters_df = cluster_by_simhash(
        docs_df.select(key.alias("doc_id"), "text"), words, distance
    )
    grouped_keys = clusters_df.groupBy(
        col("doc_id").alias(key_col), expr("doc_id != component_id AS goes")
    )
    duplicates_df = stored(grouped_keys.count().filter("goes OR count > 1"))
    flagged_df = flag_possible_matches(
        docs_df.withColumn(key_col, key), duplicates_df, [key_col], candidate_col
    )
    candidates_df = flagged_df.filter(candidate_col).dropDuplicates([key_col])
    deduplicated_df = candidates_df.join(
        duplicates_df.filter("goes"), key_col, "left_anti"
    )
    return (
        flagged_df.filter(~col(candidate_col))
        .unionByName(deduplicated_df)
        .drop(key_col, candidate_col)
    )


def cluster_by_hamming_distance(
    fingerprints_df: DataFrame, distance: int = 4, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Like ``cluster_by_simhash``, for rows with a ``doc_id`` and a non-null ``fingerprint``."""
    if not 0 <= distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    # Salt the join key with the input partition ID to avoid skew on very frequent fingerprints.
    salted_key = ["fingerprint", "salt"]
    min_id = F.min("doc_id").alias("doc_id")
    with workspace(fingerprints_df.sparkSession) as materialize:
        salted_df = materialize(
            fingerprints_df.select(
                "doc_id", "fingerprint", spark_partition_id().alias("salt")
            )
        )
        salted_keys_df = materialize(salted_df.groupBy(*salted_key).agg(min_id))
        points_df = materialize(salted_keys_df.groupBy("fingerprint").agg(min_id))
        shard_tree = fingerprints_df.sparkSession.sparkContext.broadcast(
            _build_partitioning_tree(points_df, shard_size)
        )
        edges_df = materialize(
            _build_edges(
                _route_to_shards(points_df, shard_tree, distance), shard_tree, distance
            )
        )
        roots_df = find_connected_components(edges_df, materialize).withColumnRenamed(
            "node", "fingerprint"
        )

        connected_df = points_df.join(roots_df, "fingerprint")
        labeled_df = lookup_join(
            roots_df, connected_df.groupBy("root").agg(min_id), ["root"]
        ).drop("root")
        component_ids_df = (
            points_df.unionByName(labeled_df).groupBy("fingerprint").agg(min_id)
        )
        component_ids_df = component_ids_df.withColumnRenamed("doc_id", "component_id")
        clusters_df = salted_df.join(
            lookup_join(
                salted_keys_df.drop("doc_id"), component_ids_df, ["fingerprint"]
            ),
            salted_key,
        )
        return stored(clusters_df.select("doc_id", "fingerprint", "component_id"))


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = WordSpans.of(texts, lower=True)
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    in_word = np.ones(starts[-1], bool)
    in_word[starts[1:] - 1] = False
    normalized = np.full(starts[-1], SPACE, np.uint8)
    normalized[in_word] = words.data[~is_whitespace(words.data)]

    widths = np.minimum(words.per_text, shingle_size)
    shingle_counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    text_idx, offsets = ragged_indices(shingle_counts)
    first_word = words.bounds[text_idx] + offsets
    raw_bytes = normalized.tobytes()
    spans = zip(
        starts[first_word].data, (starts[first_word + widths[text_idx]] - 1).data
    )
    hash_iter = (
        xxh64_intdigest(raw_bytes[start:end], HASH_SEED) for start, end in spans
    )
    hashes = np.fromiter(hash_iter, np.uint64, len(first_word)).view(np.int64)
    bounds = lengths_to_offsets(shingle_counts)

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * row_sums(hashes >> bit & 1, bounds) > shingle_counts
        ).astype(np.int64) << bit
    return fingerprints


def _build_partitioning_tree(points_df: DataFrame, shard_size: int) -> VantageTree:
    num_points = max(points_df.count(), 1)
    num_shards = min(max(math.ceil(num_points / shard_size), _MIN_SHARDS), _MAX_SHARDS)
    sample_size = min(num_shards * _SAMPLE_PER_SHARD, num_points // 4)
    sample_df = points_df.filter(
        pmod(xxhash64("fingerprint"), lit(num_points)) < sample_size
    ).limit(sample_size)
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    return VantageTree(
        sample,
        _SAMPLE_PER_SHARD,
        levels_below=(num_points // max(sample_size, 1)).bit_length(),
    )


def _route_to_shards(
    points_df: DataFrame, shard_tree: Broadcast, distance: int
) -> DataFrame:
    """Return one row per fingerprint and ``shard`` to search; ``slack`` is the remaining radius."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            queries = batch["fingerprint"].to_numpy().view(np.uint64)
            initial_slack = np.full(len(queries), distance, np.int8)
            for leaf, leaf_queries, slack in shard_tree.value.reach(
                queries, initial_slack, distance
            ):
                shard_ids = np.full(len(slack), leaf.number, np.int32)
                columns = {
                    "shard": shard_ids,
                    "slack": slack,
                    "fingerprint": leaf_queries.view(np.int64),
                }
                yield pa.record_batch(columns)

    return points_df.select("fingerprint").mapInArrow(
        route, "shard int, slack byte, fingerprint long"
    )


def _build_edges(
    routed_df: DataFrame, shard_tree: Broadcast, distance: int
) -> DataFrame:
    """Build edges with the same connected components as the set of all pairs within ``distance``.

    A shard's local fingerprints sort first and are used to build its tree. Fingerprints replicated
    from other shards are then streamed as queries. Pairs are reduced to star graphs batch by batch,
    so a dense cluster never materializes all of its pairs.
    """

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for (shard_id, is_local), runs in groupby(
            _runs(batches, distance), itemgetter(0)
        ):
            if is_local:
                runs = list(runs)
                local_points = np.concatenate([queries for _, queries, _ in runs])
                tree = VantageTree(
                    local_points,
                    _LEAF_SIZE,
                    shard_tree.value.leaves[shard_id].free_bits,
                )
            for _, queries, slack in runs:
                for leaf, leaf_queries, _ in tree.reach(queries, slack, distance):
                    yield from _find_close_pairs(leaf_queries, leaf.points, distance)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            pa.record_batch(list(pairs), ["node", "neighbour"])
            for pairs in find_pairs(batches)
        )
        return map(as_stars, _coalesce_batches(edge_batches, EDGES_PER_TASK))

    sorted_df = routed_df.repartition("shard").sortWithinPartitions(
        "shard", desc("slack")
    )
    return sorted_df.mapInArrow(search_partition, "node long, root long").toDF(
        "node", "neighbour"
    )


def _runs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[tuple]:
    """Yield runs of consecutive rows that share a shard and are all local or all replicated."""
    for batch in _coalesce_batches(batches):
        shard_ids, slack, queries = (column.to_numpy() for column in batch.columns)
        run_starts = np.flatnonzero(
            is_run_start(shard_ids) | is_run_start(slack == distance)
        )
        for start, end in pairwise([*run_starts, len(batch)]):
            group_key = shard_ids[start], slack[start] == distance
            yield group_key, queries[start:end].view(np.uint64), slack[start:end]


def _find_close_pairs(
    queries: np.ndarray, points: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    batch_size = _MAX_COMPARISONS_PER_BATCH // len(points) + 1
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        distances = np.bitwise_count(points[:, None] ^ query_batch)
        point_idx, query_idx = np.divmod(
            np.flatnonzero((distances <= distance) & (distances > 0)), len(query_batch)
        )
        if len(point_idx):
            yield np.stack([points[point_idx], query_batch[query_idx]]).view(np.int64)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int = _QUERY_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Combine batches to about ``target_rows`` rows each, to amortize tree traversal."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
