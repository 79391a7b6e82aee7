"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from fitsync.llm import jaccard
from fitsync.llm.components import find_connected_components
from fitsync.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from fitsync.llm.storage import stored
from tests.llm.brute_force import build_shingles, cluster_by_similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)
from tests.support import LARGE_DATA_CONF, session_settings


def generate_near_duplicates(generator: Prose) -> list[str]:
    """Generate star and chain clusters, prefixes and short texts, with many pairs near any threshold."""
    rng, texts = generator.dice, []
    for size in (12, 40, 150):
        base = generator.text(size)
        texts += [generator.edited(base, rng.randrange(1, 5)) for _ in range(50)]
        texts += [
            " ".join(base.split()[: size - num_dropped])
            for num_dropped in range(2, size, 1 + size // 12)
        ]
        for _ in range(25):
            texts.append(base := generator.edited(base, rng.randrange(1, 3)))
    texts += [" ".join(rng.choices("abcAB", k=rng.randrange(12))) for _ in range(150)]
    texts += [f"{generator.text(30)} a line that many share" for _ in range(30)]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 55)])
def test_clusters_match_brute_force(spark, words, percent):
    texts = generate_near_duplicates(Prose(percent))
    with session_settings(spark, LARGE_DATA_CONF if words == 3 else {}):
        clusters_df = cluster_near_duplicates(
            documents(spark, texts),
            SimilarityConfig(words, percent),
            bundle_bytes=9000,
            tile_rows=4,
        )
    actual = [
        (row.n_shingles, row.component_id) for row in collect_sorted_by_id(clusters_df)
    ]
    assert actual == cluster_by_similarity(texts, words, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(Prose())
    sets = [build_shingles(text, 3) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(3, 70), tile_rows=7
    )
    assert [row.set_id for row in collect_sorted_by_id(membership_df)] == set_ids
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(set_ids)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= 70 * len(sets[a] | sets[b])
    ]


def test_threshold_is_inclusive_and_edge_case_rows_are_clustered(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = list(enumerate(map(make_text, "aAbb", [12, 11, 11, 10]), 1))
    rows += [
        *EDGE_CASE_ROWS,
        (5, "A row\twithout an id"),
        (6, "ONE"),
        (7, "one one"),
        (8, None),
    ]
    actual = cluster_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 90)
    ).collect()
    assert len(actual) == len(rows)
    duplicate_to_component = {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert duplicate_to_component == {2: 1, None: 5, 6: -4}
    assert {row.doc_id for row in actual if not row.n_shingles} == {None, -1, -2, -3, 8}


def test_deduplicates_large_cluster_without_generating_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    base = Prose().words(200)
    texts = [
        " ".join([*base[: n % 200], f"own{n}", *base[n % 200 + 1 :]])
        for n in range(600)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (600, "alone"), (601, None)]
    docs_df = table(spark, rows).withColumns({"key": lit("k"), "size": lit("s")})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [(row.doc_id, row.key) for row in collect_sorted_by_id(deduplicated_df)] == [
        (0, "k"),
        (600, "k"),
        (601, "k"),
    ]
    assert sum(pair_counts) < 5 * len(texts)


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_merge_chains_within_and_across_tasks(
    spark, links_per_task
):
    nodes = Prose().dice.sample(range(1000), 120)
    edges_df = table(spark, list(zip(nodes, nodes[3:])), "node long, neighbour long")
    root_by_node = dict(
        find_connected_components(edges_df, stored, links_per_task).collect()
    )
    roots = [root_by_node[node] for node in nodes]
    assert roots == roots[:3] * 40 and len(set(roots)) == 3


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
