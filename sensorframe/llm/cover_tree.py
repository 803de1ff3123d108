"""Cover trees and dual-tree maximum inner product search (MIPS) between two blocks of vectors."""

from __future__ import annotations

import numpy as np

from sensorframe.llm.arrays import lengths_to_offsets, ranges
from sensorframe.llm.vectors import PAIR_BATCH_SIZE, top_k_indices

LEAF_SIZE = 256
# Factor by which the radius shrinks at each level. Distances concentrate in high dimensions, so the standard
# base of 2 would make every point a child of the root.
BASE = 1.1
# Upper bounds are relaxed by this fraction of the maximum possible score, so rounding errors never prune a tie.
ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree stored as parallel arrays, with the root at index 0.

    Each node has a ``pivot`` (one of its points) and a ``radius`` that covers all of its points. Its children have
    radii of at most ``radius / BASE`` and pivots farther apart than that. The first child inherits the parent's pivot.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self._order = np.arange(len(points))
        norms = np.linalg.norm(points, axis=1)
        distances = np.linalg.norm(points - points[0], axis=1)
        nodes = [(0, 0, len(points))]
        node_bounds = []
        child_ranges = []
        for pivot, start, end in nodes:
            members = self._order[start:end]
            first_child = len(nodes)
            radius = distances[members].max()
            node_bounds.append((radius, norms[members].max()))
            if len(members) > leaf_size and radius > 0:
                new_pivots, assignments, distances[members] = _select_pivots(
                    points[members], distances[members], radius / BASE
                )
                offsets = start + lengths_to_offsets(np.bincount(assignments))
                nodes += zip([pivot, *members[new_pivots]], offsets, offsets[1:])
                self._order[start:end] = members[np.argsort(assignments, kind="stable")]
            child_ranges.append((first_child, len(nodes)))
        self.pivot, self._start, self._end = np.array(nodes).T
        self.radius, self.max_norm = np.array(node_bounds).T
        self._first_child, self._child_end = np.array(child_ranges).T
        self.is_leaf, self.size = (
            self._first_child == self._child_end,
            self._end - self._start,
        )

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the row indices of all points under the given nodes."""
        return self._order[ranges(self._start[nodes], self._end[nodes])]

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the child indices of the given nodes."""
        return ranges(self._first_child[nodes], self._child_end[nodes])


def _select_pivots(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Cover the points within ``radius`` by farthest-first traversal; return new pivots, assignments and distances."""
    new_pivots = []
    assignments = np.zeros(len(points), np.int64)
    while distances[farthest := distances.argmax()] > radius:
        new_pivots.append(farthest)
        deltas = points - points[farthest]
        new_distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        assignments[new_distances < distances] = len(new_pivots)
        distances = np.minimum(distances, new_distances)
    return new_pivots, assignments, distances


class DualTreeSearch:
    """Branch-and-bound top-k search that traverses a query tree and a data tree together.

    A data node is pruned when the score upper bound derived from both covering radii is below the query node's lowest
    k-th best score. After construction, ``rows`` and ``scores`` hold each query's top k by descending score, with ties
    broken by lower row index and unfilled scores set to ``-inf``. ``excluded_rows`` is each query's row to skip, or -1.
    """

    def __init__(
        self,
        queries: np.ndarray,
        data: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
        leaf_size: int = LEAF_SIZE,
    ):
        self._queries = CoverTree(queries, leaf_size)
        self._data = CoverTree(data, leaf_size)
        self._own_rows, self._k = excluded_rows, k
        # Lower bound on each query's k-th best score.
        self._floors = np.full(len(queries), -np.inf, data.dtype)
        self.scores = np.full((len(queries), k), -np.inf, data.dtype)
        self.rows = np.full((len(queries), k), -1)
        self.n_scored = 0

        stack = [(0, np.array([0]))]
        while stack:
            query_node, frontier = stack.pop()
            query_rows = self._queries.members([query_node])
            frontier = self._descend(query_node, query_rows, frontier)
            if self._queries.is_leaf[query_node]:
                self._scan(query_node, query_rows, frontier)
            else:
                stack += [
                    (child, frontier) for child in self._queries.children([query_node])
                ]

    def _descend(
        self, query_node: int, query_rows: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray:
        """Prune and expand data nodes down to the query node's radius, or down to the leaves for a query leaf."""
        radius_threshold = (
            -1
            if self._queries.is_leaf[query_node]
            else self._queries.radius[query_node]
        )
        while True:
            frontier = self._prune(query_node, query_rows, frontier)
            if len(frontier) >= self._k:
                # Pivots are data points, so scoring the best ones gives lower bounds long before reaching a leaf.
                scores = self._score(
                    query_rows, self._data.pivot[frontier[: 2 * self._k]]
                )
                self._raise_floors(
                    query_rows, np.partition(scores, -self._k, axis=1)[:, -self._k]
                )
            expand_mask = ~self._data.is_leaf[frontier] & (
                self._data.radius[frontier] > radius_threshold
            )
            if not expand_mask.any():
                return frontier
            frontier = np.concatenate(
                [frontier[~expand_mask], self._data.children(frontier[expand_mask])]
            )

    def _scan(
        self, query_node: int, query_rows: np.ndarray, leaves: np.ndarray
    ) -> None:
        """Score the leaves best-first in growing batches, pruning the remaining leaves between batches."""
        batch_size = 4 * self._k
        while len(leaves := self._prune(query_node, query_rows, leaves)):
            n_leaves = 1 + np.searchsorted(
                np.cumsum(self._data.size[leaves]), batch_size
            )
            data_rows = np.sort(self._data.members(leaves[:n_leaves]))
            scores = self._score(query_rows, data_rows)
            batch_top_k = top_k_indices(scores, self._k)
            all_rows = np.hstack([self.rows[query_rows], data_rows[batch_top_k]])
            all_scores = np.hstack(
                [
                    self.scores[query_rows],
                    np.take_along_axis(scores, batch_top_k, axis=1),
                ]
            )
            merged_top_k = np.lexsort((all_rows, -all_scores), axis=1)[:, : self._k]
            self.rows[query_rows] = np.take_along_axis(all_rows, merged_top_k, axis=1)
            self.scores[query_rows] = np.take_along_axis(
                all_scores, merged_top_k, axis=1
            )
            self._raise_floors(query_rows, self.scores[query_rows, -1])
            leaves = leaves[n_leaves:]
            batch_size = min(4 * len(data_rows), PAIR_BATCH_SIZE // len(query_rows))

    def _prune(
        self, query_node: int, query_rows: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes that may contain a top-k result for the query node, by descending pivot score."""
        query_tree, data_tree = self._queries, self._data
        query_pivot = query_tree.points[query_tree.pivot[query_node]]
        pivot_scores = data_tree.points[data_tree.pivot[data_nodes]] @ query_pivot
        slack = (
            np.linalg.norm(query_pivot) * data_tree.radius[data_nodes]
            + query_tree.radius[query_node] * data_tree.max_norm[data_nodes]
        )
        norm_bounds = query_tree.max_norm[query_node] * data_tree.max_norm[data_nodes]
        is_candidate = (
            np.minimum(pivot_scores + slack, norm_bounds)
            + ROUNDING_TOLERANCE * norm_bounds
            >= self._floors[query_rows].min()
        )
        return data_nodes[is_candidate][np.argsort(-pivot_scores[is_candidate])]

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        scores = self._queries.points[query_rows] @ self._data.points[data_rows].T
        scores[self._own_rows[query_rows, None] == data_rows] = -np.inf
        self.n_scored += scores.size
        return scores

    def _raise_floors(self, query_rows: np.ndarray, scores: np.ndarray) -> None:
        self._floors[query_rows] = np.maximum(self._floors[query_rows], scores)
