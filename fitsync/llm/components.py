"""Connected components, solved within each partition before any distributed merge."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitsync.llm.storage import MaterializeFn
from fitsync.operators.components import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, materialize: MaterializeFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the ``root`` of its connected component.

    ``links`` must be a materialized (``node``, ``neighbour``) edge list without self-loops. Each
    task contracts its partition into star graphs, which are then merged by distributed contraction.
    That iterative step is skipped when there is only one partition.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            yield as_stars(pa.concat_batches(edge_batches))

    num_partitions = max(1, math.ceil(links.count() / edges_per_task))
    partitioned_edges = links.select("node", "neighbour").repartition(num_partitions)
    roots = materialize(
        partitioned_edges.mapInArrow(contract_partition, "node long, root long")
    )
    return (
        roots
        if num_partitions == 1
        else connected_components(roots.toDF("node", "neighbour"))
    )


def as_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Map each ``node`` in a two-column edge list to its component's smallest node, as ``root``."""
    endpoints = np.stack([column.to_numpy() for column in links.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[_find_min_roots(*node_indices.reshape(2, -1), len(nodes))]
    return pa.record_batch({"node": nodes, "root": roots})


def _find_min_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run union-find: attach each edge's larger root to the smaller and compress paths until stable."""
    parent = np.arange(num_nodes)
    while np.any(parent[src] != parent[dst]):
        edge_roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while np.any(parent != parent[parent]):
            parent = parent[parent]
    return parent
