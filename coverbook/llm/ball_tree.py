"""Exact maximum inner product search within a shard, using branch and bound on a ball tree.

For a query q, a vector within distance r of a centre c scores at most q.c + r|q| (Ram and Gray,
"Maximum inner-product search using cone trees", KDD 2012). Queries are batched so that bounds and
scores are matrix products, but each has its own traversal order and pruning threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

# Relative margin added to the bounds, well above the floating-point error in computing them.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node: row indices, their bounding ball, and two children unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    def leaves(self) -> Iterator["Ball"]:
        """Yield the leaf nodes of this subtree."""
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()


def build_tree(
    points: np.ndarray, leaf_rows: int, row_indices: np.ndarray | None = None
) -> Ball:
    """Build a ball tree with at most ``leaf_rows`` points per leaf.

    Each node is split at the median along the axis between two distant points.
    """
    row_indices = np.arange(len(points)) if row_indices is None else row_indices
    node_points = points[row_indices].astype(float)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(row_indices) > leaf_rows:
        pivot = node_points[distances.argmax()]
        axis = node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()] - pivot
        splits = np.array_split(
            row_indices[np.argsort(node_points @ axis, kind="stable")], 2
        )
        children = tuple(build_tree(points, leaf_rows, split) for split in splits)
    return Ball(row_indices, centre, distances.max(), children)


def upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the inner product for each (query, ball) pair."""
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        radii + np.linalg.norm(centres, axis=1)
    )
    bounds = queries @ centres.T + np.outer(
        np.linalg.norm(queries, axis=1), padded_radii
    )
    return np.maximum(bounds, LOWEST_SCORE)


class ShardSearch:
    """Per-query top-``k`` search over a shard's integer ``vectors``, breaking ties by lowest id.

    ``thresholds`` holds each query's kth-best score so far; lower scores are pruned. After
    :meth:`run`, ``scores`` and ``ids`` have one row per query, and ``filled`` marks valid entries.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._vector_ids = vector_ids
        self._query_ids = query_ids
        self._points = vectors.astype(float)
        self._probes = queries.astype(float)
        max_norms = [
            np.linalg.norm(matrix, axis=1).max()
            for matrix in (self._points, self._probes)
        ]
        # Doubles represent integers exactly up to 2^53. Fall back to Python ints for larger scores.
        exact_dtype = float if max_norms[0] * max_norms[1] < 2**52 else object
        self._vectors = vectors.astype(exact_dtype)
        self._queries = queries.astype(exact_dtype)
        self.floors = thresholds.copy()
        self.scores = np.zeros((len(queries), k), np.int64)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.filled = np.zeros((len(queries), k), bool)
        self.products = 0

    def run(self, leaf_rows: int) -> "ShardSearch":
        """Build and search the tree; ``products`` counts the inner products computed."""
        self._descend(build_tree(self._points, leaf_rows), np.arange(len(self.floors)))
        return self

    def _descend(self, node: Ball, query_indices: np.ndarray) -> None:
        if not len(query_indices):
            return
        if not node.halves:
            self._scan(node.rows, query_indices)
            return
        centres = np.array([child.centre for child in node.halves])
        radii = np.array([child.radius for child in node.halves])
        bounds = upper_bounds(self._probes[query_indices], centres, radii)
        # Each query visits the child with the higher bound first, which may prune the other.
        left_first = bounds[:, 0] >= bounds[:, 1]
        for side, mask in ((0, left_first), (1, True), (0, ~left_first)):
            self._descend(
                node.halves[side],
                query_indices[mask & (bounds[:, side] >= self.floors[query_indices])],
            )

    def _scan(self, row_indices: np.ndarray, query_indices: np.ndarray) -> None:
        scores = self._queries[query_indices] @ self._vectors[row_indices].T
        scores = np.clip(scores, LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
        self.products += scores.size
        ids = np.broadcast_to(self._vector_ids[row_indices], scores.shape)
        hits = (scores >= self.floors[query_indices, None]) & (
            ids != self._query_ids[query_indices, None]
        )
        has_hits = hits.any(axis=1)
        query_indices = query_indices[has_hits]
        top_k_arrays = (self.ids, self.scores, self.filled)
        ids, scores, filled = (
            np.hstack([current[query_indices], new[has_hits]])
            for current, new in zip(top_k_arrays, (ids, scores, hits), strict=True)
        )
        top_k_indices = np.lexsort([ids, ~scores, ~filled])[:, : self.ids.shape[1]]
        for current, merged in zip(top_k_arrays, (ids, scores, filled), strict=True):
            current[query_indices] = np.take_along_axis(merged, top_k_indices, axis=1)
        queries_with_k_hits = query_indices[self.filled[query_indices, -1]]
        self.floors[queries_with_k_hits] = self.scores[queries_with_k_hits, -1]
