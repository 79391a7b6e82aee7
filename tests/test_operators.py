"""Test the generic operators against brute-force results, with groups spanning partitions."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from fitsync.operators import joins
from fitsync.operators.asof import asof_join
from fitsync.operators.components import connected_components
from fitsync.operators.joins import flag_matches, lookup_join, semi_join
from fitsync.operators.ordered import OrderedGroups, top_n_per_key
from fitsync.operators.similar import find_pairs_within_one_edit
from tests.support import (
    LARGE_DATA_CONF,
    collect_sorted_column,
    get_executed_plan,
    session_settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def history():
    """Return skewed ``(key, time, id, value)`` rows.

    About half of the rows have key 0, and about half of those share the same time.
    """
    rng = random.Random(3)

    def draw_skewed_int(bound):
        return rng.choice([0, rng.randint(-bound, bound)])

    values = [None] * 12 + ["a", "b"]
    return [
        (draw_skewed_int(15), draw_skewed_int(9), id_, rng.choice(values))
        for id_ in range(900)
    ]


@pytest.fixture
def rows(spark, history):
    return spark.createDataFrame(history, "key long, time long, id long, value string")


def test_hot_key_is_split_into_balanced_slices(rows):
    sliced_df = OrderedGroups.of(rows, ["key"], ["time", "id"]).sliced
    sizes = collect_sorted_column(sliced_df.groupBy("_slice").count(), "count")
    assert len(sizes) == 8 and sizes[-1] < 900 / 5


def test_running_aggregates_and_row_numbers_continue_across_slices(rows, history):
    groups = OrderedGroups.of(rows, ["key"], ["time", "id"])
    running = groups.with_last_before(last=col("value")).with_count_before(
        count=col("value") == "a"
    )
    actual = running.rows.join(
        groups.numbered("position").select("id", "position"), "id"
    ).collect()

    expected = {}
    for _, group in itertools.groupby(sorted(history), key=lambda row: row[0]):
        last, count = None, 0
        for position, (_, _, id_, value) in enumerate(group, 1):
            expected[id_] = (last, count, position)
            last = value or last
            count = count + (value == "a")
    assert {
        row.id: (row["last"], row["count"], row.position) for row in actual
    } == expected


@pytest.mark.parametrize("bucket", [1, 7, 100, 10**6])
def test_asof_join_matches_only_strictly_earlier_rows(rows, history, bucket):
    values = {"earlier": col("value")}
    joined_df = asof_join(
        rows, rows, "key", "time", "id", values, rows_per_bucket=bucket
    )

    def get_previous_value(key, time):
        candidates = [
            row for row in history if row[0] == key and row[1] < time and row[3]
        ]
        return max(candidates)[3] if candidates else None

    expected = {id_: get_previous_value(key, time) for key, time, id_, _ in history}
    assert {row.id: row.earlier for row in joined_df.collect()} == expected


@pytest.mark.parametrize("time", ["id", "IF(id % 2 = 0, 7, id)"])
def test_asof_join_shuffles_once_and_splits_hot_key(spark, time):
    df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", f"{time} AS time", "id"
    )
    joined_df = asof_join(df, df, "key", "time", "id", {"earlier": col("id")}, 100)
    assert len(re.findall(r"\bExchange ", get_executed_plan(joined_df))) == 1
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("earlier"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 20_000 / 5


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_is_correct_above_and_below_window_limit_threshold(
    spark, rows, history, threshold
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = top_n_per_key(rows, ["key"], ["time", "id"], 3, "position").collect()
    groups = itertools.groupby(sorted(history), key=lambda row: row[0])
    expected = {
        row[2]: rank for _, group in groups for rank, row in zip((1, 2, 3), group)
    }
    assert {row.id: row.position for row in actual} == expected


def test_top_n_applies_small_limit_before_shuffle(rows):
    plan = get_executed_plan(
        top_n_per_key(rows, ["key"], ["time", "id"], 3, "position")
    )
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_lookup_join_on_aggregated_table_uses_skew_join(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = df.groupBy("key").agg(F.min("id").alias("least"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(df, lookup_df, ["key"]).agg(
            F.sum(col("id") - col("least"))
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_semi_join_and_flag_matches_keep_duplicates_and_never_match_null_keys(spark):
    left_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted_column(semi_join(left_df, right_df, ["key"]), "key") == [
        "a",
        "a",
    ]
    unmatched_df = flag_matches(left_df, right_df, ["key"], "found").filter("NOT found")
    assert collect_sorted_column(unmatched_df, "key") == [None, "b"]


def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch):
    left_df = spark.range(5000)
    right_df = spark.range(0, 5000, 50)
    for num_words, max_flagged in (joins.SIEVE_WORDS, 101), (8, 1200):
        monkeypatch.setattr(joins, "SIEVE_WORDS", num_words)
        flagged_df = joins.flag_possible_matches(
            left_df, right_df, ["id"], "likely"
        ).filter("likely")
        ids = set(collect_sorted_column(flagged_df, "id"))
        assert ids >= set(range(0, 5000, 50)) and len(ids) <= max_flagged


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = chain + star + ring + [(3000, 3000), (3001, None)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    components_df = roots_df.groupBy("root").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [range(201), range(1000, 1100), range(2000, 2003)]
    assert collect_sorted_column(components_df, "nodes") == [
        list(nodes) for nodes in expected
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return 1 + min(edit_distance(*pair) for pair in suffix_pairs)


def test_finds_each_pair_within_one_edit_exactly_once(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("ab岫", k=rng.randrange(5))) for _ in range(150)] + [
        "ab"
    ] * 30
    people = [
        (id_, rng.choice([1, 1, 2, None]), name)
        for id_, name in enumerate(names + [None])
    ]
    df = spark.createDataFrame(people, "id long, born int, name string")
    pairs_df = find_pairs_within_one_edit(df, ["born"], "name", "id", tile_size=4)

    non_null_people = [person for person in people if None not in person]
    expected = [
        (a[0], b[0], edits)
        for a, b in itertools.combinations(non_null_people, 2)
        if a[1] == b[1] and (edits := edit_distance(a[2], b[2])) <= 1
    ]
    assert (
        sorted(map(tuple, pairs_df.select("first.id", "second.id", "edits").collect()))
        == expected
    )
