"""Vantage-point trees over 64-bit fingerprints, based on Yianilos (SODA 1993).

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality, two points within
`max_distance` of each other differ by at most `max_distance` in their distance to the vantage point. A point can
therefore have a neighbour in the other subtree only if it lies within `max_distance` of the boundary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_CANDIDATES = 4
_QUERY_BATCH_SIZE = 4_096
EMPTY_POINTS = np.empty(0, np.uint64)


@dataclass(frozen=True)
class Split:
    """An internal node. Points within `radius` of `vantage` go inside, the rest outside. Leaves are integer ids."""

    vantage: np.uint64
    radius: int
    inside: "Split | int"
    outside: "Split | int"


@dataclass(frozen=True)
class VantageTree:
    """A tree that partitions the fingerprint space into leaves numbered from 0."""

    root: Split | int
    leaf_count: int

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> "VantageTree":
        """Build a tree with at most `leaf_size` distinct `points` per leaf, independent of input order."""
        leaf_ids = count()

        def build_node(subset: np.ndarray) -> Split | int:
            if len(subset) <= leaf_size:
                return next(leaf_ids)
            vantage, radius = _most_even_split(subset)
            is_inside = np.bitwise_count(subset ^ vantage) <= radius
            return Split(
                vantage,
                radius,
                build_node(subset[is_inside]),
                build_node(subset[~is_inside]),
            )

        root = build_node(np.unique(points))
        return cls(root, next(leaf_ids))

    def route(
        self, points: np.ndarray, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf id with its assigned points and the queries that may have a neighbour among them.

        A point just outside a boundary is also routed to the inside subtree as a query. The reverse is not needed,
        so every pair is compared in exactly one leaf.
        """
        stack = [(self.root, points, queries)]
        while stack:
            node, points, queries = stack.pop()
            if not isinstance(node, Split):
                yield node, points, queries
            elif len(points) or len(queries):
                point_dist = np.bitwise_count(points ^ node.vantage)
                query_dist = np.bitwise_count(queries ^ node.vantage)
                is_outside = point_dist > node.radius
                boundary_points = points[
                    is_outside & (point_dist <= node.radius + max_distance)
                ]
                inside_queries = np.concatenate(
                    [queries[query_dist <= node.radius + max_distance], boundary_points]
                )
                stack.append((node.inside, points[~is_outside], inside_queries))
                stack.append(
                    (
                        node.outside,
                        points[is_outside],
                        queries[query_dist > node.radius - max_distance],
                    )
                )

    def near_pairs(
        self, points: np.ndarray, query_batches: Iterable[np.ndarray], max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every point-point and query-point pair within `max_distance` once, in batches.

        `query_batches` is consumed lazily, so only one batch is held in memory at a time.
        """
        points_by_leaf = [EMPTY_POINTS] * self.leaf_count
        for leaf_id, leaf_points, boundary_points in self.route(
            points, EMPTY_POINTS, max_distance
        ):
            points_by_leaf[leaf_id] = leaf_points
            left, right = np.nonzero(
                np.triu(
                    np.bitwise_count(leaf_points[:, None] ^ leaf_points)
                    <= max_distance,
                    1,
                )
            )
            yield leaf_points[left], leaf_points[right]
            yield from _pairs_within_distance(
                boundary_points, leaf_points, max_distance
            )
        for batch in query_batches:
            for leaf_id, _, leaf_queries in self.route(
                EMPTY_POINTS, batch, max_distance
            ):
                yield from _pairs_within_distance(
                    leaf_queries, points_by_leaf[leaf_id], max_distance
                )


def _pairs_within_distance(
    queries: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_indices, point_indices = np.nonzero(
            np.bitwise_count(batch[:, None] ^ points) <= max_distance
        )
        if len(query_indices):
            yield batch[query_indices], points[point_indices]


def _most_even_split(points: np.ndarray) -> tuple[np.uint64, int]:
    splits = []
    for vantage in points[:: -(-len(points) // _CANDIDATES)]:
        inside_counts = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage)))[:-1]
        imbalance = np.abs(2 * inside_counts - len(points))
        splits.append((imbalance.min(), vantage, int(imbalance.argmin())))
    return min(splits)[1:]
