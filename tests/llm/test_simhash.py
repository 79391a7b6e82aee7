"""Test SimHash fingerprints, vantage-point tree search and clustering against brute force."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fitsync.llm import queries
from fitsync.llm.simhash import (
    drop_simhash_duplicates,
    cluster_by_hamming_distance,
    cluster_by_simhash,
    with_fingerprints,
)
from fitsync.llm.vantage_tree import VantageTree
from tests.llm.brute_force import hamming_classes_of, compute_simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)
from tests.support import LARGE_DATA_CONF, session_settings


def flip_random_bits(
    rng: random.Random, fingerprint: int, num_flips: int, bit_width: int = 64
) -> int:
    return fingerprint ^ sum(
        1 << bit for bit in rng.sample(range(bit_width), num_flips)
    )


def generate_edge_case_fingerprints(seed: int) -> list[int]:
    """Generate random fingerprints, pairs around each threshold, a long chain and a dense cluster."""
    rng = random.Random(seed)
    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3000))]
    points += [
        flip_random_bits(rng, point, 1 + i % 8) for i, point in enumerate(points[:1600])
    ]
    for _ in range(300):
        points.append(flip_random_bits(rng, points[-1], 4))
    return points + [
        flip_random_bits(rng, points[9], rng.randrange(7), 20) for _ in range(1500)
    ]


def create_fingerprint_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return table(spark, list(enumerate(signed)), "doc_id long, fingerprint long")


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_tree_search_finds_all_pairs_within_distance(distance):
    points = np.unique(np.array(generate_edge_case_fingerprints(distance), np.uint64))
    slack = np.full(len(points), distance, np.int8)

    def find_close_pairs(left: np.ndarray, right: np.ndarray) -> set:
        left_idx, right_idx = np.nonzero(
            np.bitwise_count(left[:, None] ^ right) <= distance
        )
        return set(
            map(frozenset, zip(left[left_idx].tolist(), right[right_idx].tolist()))
        )

    visited_leaves = VantageTree(points, 8).reach(points, slack, distance)
    found_pairs = set().union(
        *(find_close_pairs(probes, leaf.points) for leaf, probes, _ in visited_leaves)
    )
    assert found_pairs == find_close_pairs(points, points)


def test_fraction_of_pairs_compared_decreases_with_tree_size():
    def compared_fraction(size: int) -> float:
        points = np.random.default_rng(0).integers(2**64, size=size, dtype=np.uint64)
        visited_leaves = VantageTree(points, 16).reach(
            points[:2000], np.full(2000, 4, np.int8), 4
        )
        return sum(
            len(probes) * len(leaf.points) for leaf, probes, _ in visited_leaves
        ) / (2000 * size)

    assert (
        compared_fraction(100_000) < 0.04
        and compared_fraction(100_000) < compared_fraction(5000) / 2
    )


@pytest.mark.parametrize(
    "distance, shard_size", [(0, 100), (3, 10**6), (4, 100), (6, 100)]
)
def test_clusters_match_brute_force(spark, distance, shard_size):
    fingerprints = generate_edge_case_fingerprints(distance)
    with session_settings(spark, LARGE_DATA_CONF):
        rows = collect_sorted_by_id(
            cluster_by_hamming_distance(
                create_fingerprint_df(spark, fingerprints), distance, shard_size
            )
        )
    assert [row.component_id for row in rows] == hamming_classes_of(
        fingerprints, distance
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_full_text_simhash(spark, width):
    generator = Prose(3)
    texts = [generator.text(size) for size in (1, 2, 3, 4, 5, 6, 300, 100_000)]
    texts += [
        texts[6].upper().replace(" ", "\t\r\n "),
        "a b " * 50,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, texts).withColumns(
        {"fingerprint": lit("x"), "slack": lit(1)}
    )
    rows = collect_sorted_by_id(with_fingerprints(docs, width))
    assert [row.fingerprint % 2**64 for row in rows] == [
        compute_simhash(text, width) for text in texts
    ]
    assert {row.slack for row in rows} == {1}


def test_tied_bit_vote_resolves_to_zero(spark):
    first, second, combined = collect_sorted_by_id(
        with_fingerprints(documents(spark, ["a", "b", "a b"]), 1)
    )
    assert first.fingerprint == spark.sql("SELECT xxhash64('a')").first()[0]
    assert combined.fingerprint == first.fingerprint & second.fingerprint


def test_clustering_handles_edge_cases_and_heavily_duplicated_text(spark):
    generator = Prose(5)
    duplicates = [(doc_id, "one text many times over") for doc_id in range(100, 150)]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicates,
        *((doc_id, generator.text(40)) for doc_id in range(90)),
    ]
    docs = table(spark, rows).withColumns({"salt": lit("x"), "component_id": lit(0)})
    actual = [
        (row.doc_id, row.component_id) for row in cluster_by_simhash(docs).collect()
    ]
    edge_cases = [
        (None, None),
        (None, -3),
        (-1, -3),
        (-2, -3),
        (-3, -3),
        (-4, -4),
        (-5, -5),
        (-7, -7),
    ]
    expected = [
        *edge_cases,
        *[(-6, -6)] * 3,
        *((n, 100) for n, _ in duplicates),
        *((n, n) for n in range(90)),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_min_id_per_cluster_and_preserves_columns(spark):
    generator = Prose(7)
    long_text = generator.text(5000)
    unique_rows = [(doc_id, generator.text(40)) for doc_id in range(10, 30)]
    repeated_row = (4, "the same row twice")
    same_id_row = (4, "another text under that id")
    retained = [
        *unique_rows,
        (1, f"{long_text} more"),
        repeated_row,
        same_id_row,
        (5, None),
        (None, "a row without an id"),
    ]
    dropped = [
        (2, long_text),
        (None, long_text),
        *[(3, long_text.upper())] * 15,
        repeated_row,
        (6, ""),
        (None, " "),
    ]
    docs = table(spark, retained + dropped).withColumns(
        {"goes": lit(True), "count": lit(7)}
    )
    with session_settings(spark, LARGE_DATA_CONF):
        result = drop_simhash_duplicates(docs)
        actual = sorted(map(tuple, result.collect()), key=repr)
    assert result.columns == docs.columns
    assert actual == sorted(((*row, True, 7) for row in retained), key=repr)
    assert drop_simhash_duplicates(docs.limit(0)).collect() == []


def test_empty_input_produces_no_clusters(spark):
    clusters = cluster_by_simhash(documents(spark, []))
    assert (clusters.columns, clusters.collect()) == (
        ["doc_id", "fingerprint", "component_id"],
        [],
    )


def test_sample_corpus_matches_brute_force(spark, samples):
    docs = (
        pq.read_table(samples / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = [compute_simhash(text, 4) for text in docs["text"]]
    cluster_ids = [
        docs["doc_id"][index] for index in hamming_classes_of(fingerprints, 4)
    ]
    expected = list(
        zip(
            docs["doc_id"],
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            cluster_ids,
        )
    )
    assert (
        collect_sorted_by_id(
            queries.fingerprint_classes(spark, str(samples / "sf0.01"))
        )
        == expected
    )
    assert len(set(cluster_ids)) < len(set(fingerprints)) < len(fingerprints)
