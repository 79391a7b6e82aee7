"""Tests for source mixing: per-source targets, full copies and Pareto sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from fitsync.llm.batches import row_key
from fitsync.llm.mixing import mix_sources, explode_copies
from fitsync.llm.queries import assign_round_robin_weights
from fitsync.llm.sampling import uniform
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted_by_id, table

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def corpus(spark, sizes_by_source: dict, num_partitions: int = 3):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        SOURCE_DOCUMENT_SCHEMA,
        num_partitions,
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, dict.fromkeys([None, "src10", "src2", "Z", "é", "", "😀", "￿"], [1, 1])
    )
    expected = {"": 5, "Z": 2, "src10": 1, "src2": 5, "é": 2, "￿": 1, "😀": 5, None: 2}
    assert dict(assign_round_robin_weights(docs).collect()) == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = corpus(
        spark, {"a": [10] * 10, "b": [10] * 25, "c": [10] * 40, None: [10] * 25}
    )
    weights = table(
        spark, [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0)], WEIGHT_SCHEMA
    )
    mixed_df = mix_sources(docs, weights)
    totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert {row[0]: row[1:] for row in totals} == {
        "a": (100, 200, 200),
        "b": (250, 500, 500),
        "c": (400, 400, 400),
        None: (250, 400, 400),
    }
    copy_counts = Counter(
        row.copy for row in explode_copies(mixed_df).filter("source IS NULL").collect()
    )
    assert copy_counts == {1: 25, 2: 15}


def test_skewed_document_sizes_meet_target_without_length_bias(spark):
    rng = random.Random(0)
    sizes = {"a": [int(rng.lognormvariate(4, 1.2)) for _ in range(1500)]}
    weights = table(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    mixed_rows = collect_sorted_by_id(
        mix_sources(corpus(spark, sizes), weights, budget=0.4)
    )
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        mixed_rows[0].target, rel=0.01
    )
    assert sum(row.copies for row in mixed_rows) == pytest.approx(600, rel=0.05)
    assert (
        collect_sorted_by_id(mix_sources(corpus(spark, sizes, 7), weights, budget=0.4))
        == mixed_rows
    )


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = corpus(spark, {"a": [5] * 4000})
    weights = table(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    priority = get(array(*map(lit, [1, 3, 0, None])), (col("doc_id") % 4).cast("int"))
    mixed_df = mix_sources(docs, weights, budget=0.2, priority=priority, seed=5)
    sampled_counts = Counter(
        row.doc_id % 4 for row in explode_copies(mixed_df).collect()
    )
    assert sampled_counts.total() == 800 and set(sampled_counts) == {0, 1}
    assert sampled_counts[0] == pytest.approx(200, abs=35)


def test_sampled_documents_match_reference_pareto_ranking(spark):
    docs = corpus(spark, {"a": [5] * 300})
    weights = table(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    mixed_df = mix_sources(
        docs, weights, budget=1.2, priority=1 + col("doc_id") % 5, seed=3
    )
    rows = collect_sorted_by_id(mixed_df.withColumn("draw", uniform(row_key(), lit(3))))

    def pareto_rank(row) -> float:
        inclusion_prob = 60 * (1 + row.doc_id % 5) / 900
        return row.draw / (1 - row.draw) / (inclusion_prob / (1 - inclusion_prob))

    assert [row.copies for row in sorted(rows, key=pareto_rank)] == [2] * 60 + [1] * 240


def test_duplicate_rows_do_not_exceed_sample_quota(spark):
    rows = [(1, "w " * 5, "a")] * 100 + [
        (doc_id, "w " * 50, "a") for doc_id in range(10)
    ]
    docs = table(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_rows = mix_sources(docs, assign_round_robin_weights(docs)).collect()
    row_counts = Counter((row.size, row.copies) for row in mixed_rows)
    assert row_counts == {(5, 1): 50, (5, 2): 50, (50, 1): 5, (50, 2): 5}


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, "", "silent"),
        (2, "a b", "unweighted"),
    ]
    docs = table(spark, rows, SOURCE_DOCUMENT_SCHEMA).withColumns(
        {"size": lit("x"), "stratum": lit("kept")}
    )
    weight_rows = [
        ("odd", 1.0),
        ("odd", 1.0),
        ("silent", 9.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    mixed_rows = mix_sources(
        docs, table(spark, weight_rows, WEIGHT_SCHEMA), budget=5
    ).collect()
    assert len(mixed_rows) == len(rows) and {row.stratum for row in mixed_rows} == {
        "kept"
    }
    allocations = {
        (row.source, row.source_size, row.target, row.copies) for row in mixed_rows
    }
    assert allocations == {
        ("odd", 25, 50, 2),
        ("silent", 0, 0, 0),
        ("unweighted", 2, 0, 0),
    }


def test_empty_input(spark):
    docs = corpus(spark, {})
    assert mix_sources(docs, assign_round_robin_weights(docs)).collect() == []
