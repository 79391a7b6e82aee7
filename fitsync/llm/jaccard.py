"""Exact near-duplicate clustering by Jaccard similarity of word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins"
(2012). Shingles are sorted by ascending corpus frequency. Two sets can only be similar if their
*prefixes*, the first few shingles in that order, share a shingle, referred to as a *token*. Sets
with the same prefix and size form a *group*. Group pairs go through size and positional filters
(Xiao et al., 2008) before being expanded to member pairs and verified.

A cluster of near-duplicates has a quadratic number of edges, but only a few are needed to connect
it. Members are therefore first verified against one centre set per token. After that, candidate
pairs are only generated for sets that are still in different connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitsync.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_long_list_array,
    row_sums,
    hash_to_range,
    window_hashes,
)
from fitsync.llm.batches import row_key, temp_column_name, sanitized_text
from fitsync.llm.bundles import BUNDLE_BYTES, pack_bundles, with_corpus_counts
from fitsync.llm.components import find_connected_components
from fitsync.llm.storage import MaterializeFn, stored, workspace
from fitsync.llm.words import WordSpans
from fitsync.operators.joins import flag_possible_matches, lookup_join

# Maximum number of rows that a row is compared with under one join key.
TILE_ROWS = 500

_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    Each shingle is ``words`` words long.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def allows(self, symmetric_diff: Column, sizes: Column) -> Column:
        """Return whether two sets match, given their symmetric difference and combined size."""
        return symmetric_diff * (100 + self.percent) <= sizes * (100 - self.percent)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bundle_bytes: int = BUNDLE_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the cluster), ``key`` (the row's ``row_key``) and ``representative``, which marks one key per
    cluster: the smallest id, with ties broken by the smallest text hash. A null id is used as the
    ``component_id`` only if the cluster has no other id. Other input columns are ignored.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle width becomes a single shingle. Null texts and texts without words have no shingles and
    never match. Shingles are compared by 64-bit hash. Duplicate rows are clustered like any other
    copies. ``bundle_bytes`` and ``tile_rows`` only affect task size.
    """
    with workspace(docs.sparkSession) as store:
        signatures = _compute_signatures(docs, similarity, bundle_bytes, store)
        sets = store(_deduplicate_sets(signatures))
        postings, members = store(_build_postings(sets, similarity)), _init_components(
            sets
        )

        edges = store(
            _verified(_pair_with_centres(members, postings), sets, similarity)
        )
        members = store(_merge_components(members, edges, store))
        group_pairs = store(_candidate_group_pairs(members, postings, tile_rows))
        pairs = store(_expand_group_pairs(group_pairs, members, similarity, tile_rows))
        edges = store(_verified(pairs, sets, similarity))
        clusters = _merge_components(members, edges, store).select(
            "group", "digest", "component"
        )

        is_candidate = col("digest").isNotNull()
        candidates = signatures.filter(is_candidate).select(
            "key", "size", "group", "digest"
        )
        clustered = store(candidates.join(clusters, ["group", "digest"]))
        labelled = lookup_join(
            clustered, clustered.groupBy("component").agg(_min_row_key()), ["component"]
        )
        singletons = signatures.filter(~is_candidate).select(
            "key", "size", col("key").alias("least")
        )
        return stored(
            singletons.unionByName(labelled.select(*singletons.columns)).select(
                "key.doc_id",
                col("size").alias("n_shingles"),
                col("least.doc_id").alias("component_id"),
                "key",
                (col("key") == col("least")).alias("representative"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily. Only texts that might be
    dropped are shuffled.
    """
    key_col = temp_column_name()
    flag_col = temp_column_name()
    clusters = cluster_near_duplicates(docs, similarity)
    key_counts = clusters.groupBy(col("key").alias(key_col), "representative").count()
    duplicate_keys = stored(key_counts.filter("NOT representative OR count > 1"))
    flagged = flag_possible_matches(
        docs.withColumn(key_col, row_key()), duplicate_keys, [key_col], flag_col
    )
    deduplicated = flagged.filter(flag_col).dropDuplicates([key_col])
    representatives = deduplicated.join(
        duplicate_keys.filter("NOT representative"), key_col, "left_anti"
    )
    return (
        flagged.filter(~col(flag_col))
        .unionByName(representatives)
        .drop(key_col, flag_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has one row per pair with ``doc_id``, ``other_id`` and ``jaccard``, where
    each set is identified by its smallest document id. The second maps every ``doc_id`` to that
    ``set_id``. Pairs are computed in tiles, but their number is quadratic in cluster size. If only
    clusters are needed, use ``cluster_near_duplicates``. Edge cases are handled as described there.
    """
    set_keys = ["group", "digest"]
    with workspace(docs.sparkSession) as store:
        signatures = _compute_signatures(docs, similarity, BUNDLE_BYTES, store)
        sets = store(_deduplicate_sets(signatures))
        group_pairs = _candidate_group_pairs(
            _init_components(sets), store(_build_postings(sets, similarity)), tile_rows
        )
        pairs = _expand_group_pairs(
            group_pairs, _init_components(sets), similarity, tile_rows
        )

        candidates = signatures.filter("digest IS NOT NULL")
        set_ids = store(
            candidates.groupBy(set_keys).agg(F.min("key.doc_id").alias("set_id"))
        )
        nodes = sets.join(set_ids, set_keys).select("node", "set_id")
        edges = (
            _verified(pairs, sets, similarity)
            .join(nodes, "node")
            .join(nodes.toDF("neighbour", "other_id"), "neighbour")
            .select(sort_array(array("set_id", "other_id")).alias("ids"), "jaccard")
            .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "jaccard")
        )
        singletons = signatures.filter("digest IS NULL").selectExpr(
            "key.doc_id", "key.doc_id AS set_id"
        )
        membership = (
            candidates.join(set_ids, set_keys)
            .select("key.doc_id", "set_id")
            .union(singletons)
        )
        return stored(edges.distinct()), stored(membership)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = WordSpans.of(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], width)[:1]
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _compute_signatures(
    docs: DataFrame,
    similarity: SimilarityConfig,
    bundle_bytes: int,
    store: MaterializeFn,
) -> DataFrame:
    """Compute each row's shingle count and, if it could match another row, its set and prefix.

    A prefix starts with the ``private`` shingles, which occur in no other row, so only their count
    is stored. A set whose prefix is entirely private cannot match and is pruned, as most sets are.
    """
    width = similarity.words
    percent = similarity.percent
    empty = np.empty(0, np.int64)

    def extract_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        sets = _build_shingle_sets(rows["text"], width)
        return np.concatenate(sets), sets

    def build_signatures(
        _, rows: pa.RecordBatch, sets: list[np.ndarray], counts: np.ndarray
    ) -> dict:
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        sizes = np.diff(offsets)
        num_private = row_sums(counts == 1, offsets)
        prefix_lengths = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
        prefixes, bitmaps, shingles = ([empty] * len(sets) for _ in range(3))
        for row in np.flatnonzero(num_private < prefix_lengths):
            rarity_order = np.argsort(
                counts[offsets[row] : offsets[row + 1]], kind="stable"
            )
            shingles[row], prefixes[row] = (
                sets[row],
                sets[row][rarity_order[num_private[row] : prefix_lengths[row]]],
            )
            bucket_counts = np.bincount(
                hash_to_range(sets[row], 64 * _BITMAP_WORDS), None, 64 * _BITMAP_WORDS
            )
            bitmaps[row] = np.packbits(bucket_counts % 2).view(np.int64)
        array_cols = {"prefix": prefixes, "bitmap": bitmaps, "shingles": shingles}
        base_cols = {"key": rows["key"], "size": sizes, "private": num_private}
        return base_cols | {
            name: to_long_list_array(values) for name, values in array_cols.items()
        }

    texts = docs.select(row_key().alias("key"), sanitized_text())
    signature_ddl = "size long, private long, prefix array<long>, bitmap array<long>, shingles array<long>"
    schema = StructType([texts.schema["key"], *StructType.fromDDL(signature_ddl)])
    hash_cols = {
        "group": xxhash64("size", "private", "prefix"),
        "digest": when(size("prefix") > 0, xxhash64("shingles")),
    }
    with workspace(docs.sparkSession) as temp_store:
        bundles = temp_store(pack_bundles(texts, bundle_bytes))
        return store(
            with_corpus_counts(
                bundles, extract_shingles, build_signatures, schema
            ).withColumns(hash_cols)
        )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets and assign each a ``node`` id.

    The ids are nondeterministic, so the result must be materialized.
    """
    unique_sets = (
        signatures.filter("digest IS NOT NULL")
        .drop("key")
        .dropDuplicates(["group", "digest"])
    )
    return unique_sets.withColumn("node", monotonically_increasing_id())


def _init_components(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "group", "digest", "node", "size", "bitmap", "node AS component"
    )


def _min_row_key() -> Column:
    return min_by("key", struct(col("key.doc_id").isNull(), "key")).alias("least")


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one posting per group and token that could be its first shared with a similar group.

    Only shingles from that token onward can overlap, which gives an upper bound on the size of a
    matching set: the posting's ``reach``. A token cannot be the first shared token of groups with
    the same ``previous`` token. A token's ``centre`` is the group with the largest slack
    (``reach - size``).
    """
    groups = sets.groupBy("group", "size", "private", "prefix").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    max_overlap = col("size") - col("private") - col("place")
    reach = (max_overlap * (100 + similarity.percent) / similarity.percent).cast(
        "long"
    ) - col("size")
    postings = (
        groups.select("*", posexplode("prefix").alias("place", "token"))
        .withColumns({"previous": get("prefix", col("place") - 1), "reach": reach})
        .drop("prefix", "private", "place")
    )
    slack = (col("reach") - col("size")).alias("spare")
    token_stats = postings.groupBy("token").agg(
        count("*").alias("groups"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct(slack, "leader", "size", "reach")).alias("centre"),
        expr("bool_or(previous IS NULL) OR min(previous) < max(previous)").alias(
            "can_be_first"
        ),
    )
    eligible_postings = lookup_join(
        postings, token_stats.filter("can_be_first"), ["token"], "inner"
    )
    return eligible_postings.filter(
        "reach >= least_size AND size <= most_reach"
    ).select(
        "token",
        "previous",
        "group",
        "size",
        "reach",
        "leader",
        "members",
        "groups",
        "centre",
    )


def _pair_with_centres(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each member with the centres of its tokens, falling back to its own group's leader."""
    partner = coalesce(
        when(
            expr("size <= centre.reach AND centre.size <= reach"), col("centre.leader")
        ),
        when(expr("size <= reach"), col("leader")),
    )
    partners = postings.select("group", partner.alias("partner")).distinct()
    pairs = members.join(partners, "group").filter("node != partner")
    return pairs.select(
        "node", "partner", "component", col("partner").alias("other_component")
    )


def _candidate_group_pairs(
    members: DataFrame, postings: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the group pairs that pass the filters and could still merge two components.

    Any such edge has an endpoint outside the ``hub``, the component of the token's centre. The
    probe side is therefore limited to groups with a member outside the hub, which avoids joining
    the hub with itself.
    """
    group_components = members.groupBy("group").agg(
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        )
    )
    hubs = members.select(col("node").alias("centre"), col("component").alias("hub"))
    enriched = lookup_join(postings, group_components, ["group"]).withColumn(
        "centre", col("centre.leader")
    )
    enriched = enriched.withColumn("tiles", ceil(col("groups") / tile_rows))
    probe_side = enriched.join(hubs, "centre").filter("NOT only_component <=> hub")
    index_side = enriched.withColumn("tile", pmod("group", "tiles"))
    pairs = (
        _replicate_across_tiles(probe_side)
        .alias("own")
        .join(index_side.alias("other"), ["token", "tile"])
    )
    return (
        pairs.filter("own.size <= other.reach AND other.size <= own.reach")
        .filter("(own.previous = other.previous) IS NOT TRUE")
        .filter("(own.only_component = other.only_component) IS NOT TRUE")
        .select(
            "own.group", "hub", col("other.group").alias("other_group"), "other.members"
        )
        .distinct()
    )


def _expand_group_pairs(
    group_pairs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Expand group pairs to member pairs in different components that pass the bitmap filter.

    Each shingle flips one bit in its set's bitmap, so the Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap
    filter", 2020).
    """
    num_tiles = ceil(col("members") / tile_rows)
    non_hub_members = group_pairs.join(members, "group").filter("component != hub")
    probe_side = _replicate_across_tiles(
        non_hub_members.withColumn("tiles", num_tiles)
    ).alias("own")
    group_sizes = members.groupBy("group").agg(count("*").alias("members"))
    index_side = lookup_join(members, group_sizes, ["group"]).withColumnRenamed(
        "group", "other_group"
    )
    index_side = index_side.withColumn("tile", pmod(xxhash64("node"), num_tiles)).alias(
        "other"
    )
    hamming_terms = (
        f"bit_count(own.bitmap[{i}] ^ other.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    return (
        probe_side.join(index_side, ["other_group", "tile"])
        .filter("other.component = hub OR other.component < own.component")
        .filter(
            similarity.allows(
                expr(" + ".join(hamming_terms)), expr("own.size + other.size")
            )
        )
        .select("own.node", "other.node", "own.component", "other.component")
        .toDF("node", "partner", "component", "other_component")
        .distinct()
    )


def _replicate_across_tiles(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets.

    Returns the components of each matching pair as ``node`` and ``neighbour``, with ``jaccard``.
    """
    partner_sets = sets.select(
        col("node").alias("partner"), col("shingles").alias("other_shingles")
    )
    joined = pairs.join(sets.select("node", "shingles"), "node").join(
        partner_sets, "partner"
    )
    total_size = size("shingles").cast("long") + size("other_shingles")
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    matches = joined.filter(similarity.allows(total_size - 2 * overlap, total_size))
    edges = matches.select(
        "component", "other_component", overlap / (total_size - overlap)
    )
    return edges.toDF("node", "neighbour", "jaccard")


def _merge_components(
    members: DataFrame, edges: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Merge the components connected by ``edges`` and relabel their members."""
    roots = find_connected_components(edges, store).withColumnRenamed(
        "node", "component"
    )
    with_roots = lookup_join(members, roots, ["component"])
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )
