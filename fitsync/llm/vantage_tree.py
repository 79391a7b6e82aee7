"""Vantage-point trees over 64-bit fingerprints, for exact searches by Hamming distance.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces"
(1993). A branch splits its points by their distance to a vantage point. By the triangle inequality,
a query that is ``gap`` away from that boundary is at least ``gap`` away from all points beyond it.

Unrelated fingerprints are all about 32 bits apart, so two thirds of them lie within four bits of
any boundary, and that bound alone prunes little. Here each branch computes distances on a subset of
bits that none of its ancestors use. The gaps along a path are therefore additive, and a query is
pruned once their sum exceeds the search distance. The number of leaves visited is polynomial in
the tree's depth rather than its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_SELECTION_SAMPLE_SIZE = 256


class Leaf(NamedTuple):
    number: int
    points: np.ndarray
    free_bits: np.uint64


class _Branch(NamedTuple):
    """``inner`` holds the points that differ from ``vantage`` in at most ``radius`` of ``bits``."""

    bits: np.uint64
    vantage: np.uint64
    radius: int
    inner: _Branch | Leaf
    outer: _Branch | Leaf


class VantageTree:
    """A vantage-point tree over distinct points that computes distances only on ``free_bits``.

    Enough bits are reserved for ``levels_below`` further levels, so that each leaf can be the root
    of another tree. Points that match on all free bits share a leaf, even beyond ``leaf_size``.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        free_bits: np.uint64 = ALL_BITS,
        levels_below: int = 0,
    ):
        self.leaves: list[Leaf] = []
        self._leaf_size = leaf_size
        self._levels_below = levels_below
        self._root = self._grown(np.sort(points), free_bits)

    def reach(
        self, queries: np.ndarray, slack: np.ndarray, max_distance: int
    ) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
        """Yield each leaf with the queries that may have a neighbour in it and their remaining slack.

        A query's slack is ``max_distance`` minus the gaps it has crossed, so it equals
        ``max_distance`` only in the query's own leaf. Queries must be among the indexed points.
        When a branch separates two points, only the inner one searches for the other, and every
        matching pair is still compared in some leaf.
        """
        stack = [(self._root, queries, slack)]
        while stack:
            node, queries, slack = stack.pop()
            if isinstance(node, Leaf):
                yield node, queries, slack
                continue
            margin = _distances(queries, node.vantage, node.bits) - node.radius
            inner_slack = slack - np.maximum(margin, 0)
            outer_slack = slack - np.maximum(1 - margin, 0)
            inner_slack[(slack == max_distance) & (margin > 0)] = -1
            for child, child_slack in (
                (node.inner, inner_slack),
                (node.outer, outer_slack),
            ):
                if len(active_idx := np.flatnonzero(child_slack >= 0)):
                    stack.append((child, queries[active_idx], child_slack[active_idx]))

    def _grown(self, points: np.ndarray, free_bits: np.uint64) -> _Branch | Leaf:
        varying_bits = np.bitwise_or.reduce(points ^ points[:1]) & free_bits
        if len(points) <= self._leaf_size or not varying_bits:
            self.leaves.append(Leaf(len(self.leaves), points, free_bits))
            return self.leaves[-1]
        levels = (
            math.ceil(math.log2(len(points) / self._leaf_size)) + self._levels_below
        )
        bits = _select_balanced_bits(points, varying_bits, levels)
        vantage = points[len(points) // 2]
        distances = _distances(points, vantage, bits)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.argmin(np.abs(2 * cumulative_counts - len(points))))
        subsets = points[distances <= radius], points[distances > radius]
        inner, outer = (self._grown(subset, free_bits & ~bits) for subset in subsets)
        return _Branch(bits, vantage, radius, inner, outer)


def _distances(points: np.ndarray, vantage: np.uint64, bits: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & bits).view(np.int8)


def _select_balanced_bits(
    points: np.ndarray, varying_bits: np.uint64, levels: int
) -> np.uint64:
    """Return a mask of the most evenly split bits, sized for one tree level.

    The number of bits is odd, so that the median falls between two distances.
    """
    masks = _BIT_MASKS[_BIT_MASKS & varying_bits > 0]
    sample = points[:: len(points) // _BIT_SELECTION_SAMPLE_SIZE + 1]
    imbalance = np.abs(
        2 * np.count_nonzero(sample[:, None] & masks, axis=0) - len(sample)
    )
    num_bits = max(len(masks) // levels - 1, 0) | 1
    return np.bitwise_or.reduce(masks[np.argsort(imbalance, kind="stable")[:num_bits]])
