"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from fitsync.operators.joins import lookup_join
from fitsync.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of every ``node`` that has a ``neighbour`` other than itself.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the member of its neighbourhood with the
    smallest hash. The graph shrinks by a constant factor per iteration regardless of its shape, so
    even long chains need only O(log n) iterations. Hash seeds are fixed per iteration, so retries
    are deterministic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    remaining_edges = _simplify_edges(symmetric_edges)
    parent_dfs = [_select_parents(remaining_edges, seed=0)]
    while not (
        remaining_edges := _contract_edges(remaining_edges, parent_dfs[-1])
    ).isEmpty():
        parent_dfs.append(_select_parents(remaining_edges, seed=len(parent_dfs)))

    roots_df = parent_dfs.pop().withColumnRenamed("parent", "root")
    for parents_df in reversed(parent_dfs):
        joined_df = lookup_join(
            parents_df, roots_df.withColumnRenamed("node", "parent"), ["parent"]
        )
        roots_df = joined_df.select("node", coalesce("root", "parent").alias("root"))
    return roots_df


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        # The first iteration ranks by raw id, which collapses a star centred on its smallest id.
        rank = xxhash64(name, lit(seed)) if seed else col(name)
        return struct(rank.alias("rank"), col(name).alias("id"))

    min_sort_key = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(min_sort_key["id"].alias("parent"))


def _contract_edges(edges: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Replace both endpoints with their parents by mapping one and reversing the edge, twice."""
    for _ in range(2):
        joined_df = lookup_join(edges, parents_df, ["node"], "inner")
        edges = joined_df.selectExpr("neighbour AS node", "parent AS neighbour")
    return _simplify_edges(edges)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != neighbour").distinct())
