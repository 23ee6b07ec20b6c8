"""Exact maximum inner product search over sparse integer vectors using a ball tree (Ram and Gray, 2012).

Every vector under a node lies within the node's radius of its centroid, so by the Cauchy-Schwarz inequality

    query . vector  <=  query . centroid + |query| * radius

In high dimensions this bound is loose, because most of the radius lies along axes where a sparse query is zero. Each
node therefore also stores per-axis radii, and the last term is capped at the query's inner product with them.

Centroids are rounded to integers before the radii are computed, and both the radius and the query norm are rounded
up. Bounds and scores are thus 64-bit integers, and rounding error can never prune a true result.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from tapehouse.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
)

LEAF_SIZE = 32

_CLOSED = -1
# Scores must stay below half of this value. Bounds that would overflow are clamped to it.
_UPPER_BOUND = 1 << 62


def _ceil_sqrt(value: int) -> int:
    return math.isqrt(value - 1) + 1 if value else 0


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout: each row's distinct dimension indices (``axes``) and their ``values``."""

    axes: RaggedArray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.axes)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.axes.offsets[row_indices]
        lengths = self.axes.offsets[row_indices + 1] - starts
        indices = concat_ranges(starts, lengths)
        return type(self)(
            RaggedArray(self.axes.values[indices], lengths_to_offsets(lengths)),
            self.values[indices],
        )

    def mean(self, n_axes: int) -> np.ndarray:
        """Return the mean of the rows as a dense vector, rounded down to integers."""
        return np.bincount(self.axes.values, self.values, n_axes).astype(
            np.int64
        ) // len(self)

    def peak(self, n_axes: int) -> np.ndarray:
        """Return the maximum value on each axis as a dense vector."""
        max_values = np.zeros(n_axes, np.int64)
        np.maximum.at(max_values, self.axes.values, self.values)
        return max_values

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the exact squared Euclidean distance from each row to a dense vector."""
        return (
            self.axes.total(self.values * (self.values - 2 * point[self.axes.values]))
            + point @ point
        )

    def lengths_rounded_up(self) -> np.ndarray:
        """Return the L2 norm of each row, rounded up. Uses Python integers so that the squares cannot overflow."""
        rows = RaggedArray(self.values.astype(object), self.axes.offsets)
        return np.array(
            [_ceil_sqrt(sum(rows[row] ** 2)) for row in range(len(rows))], np.int64
        )


@dataclass(frozen=True)
class TopK:
    """The running top-k positive scores for each query, with ties broken by ascending ID. Empty slots score 0."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, n_queries: int, k: int) -> Self:
        """Allocate ``k`` empty result slots per query."""
        return cls(*np.zeros((2, n_queries, k), np.int64))

    def would_enter(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each (score, ID) candidate outranks its query's current k-th result."""
        kth_score = self.scores[query_indices, -1]
        kth_id = self.ids[query_indices, -1]
        return (scores > kth_score) | (
            (scores == kth_score) & (scores > 0) & (ids < kth_id)
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of candidates per query into the results. ``query_indices`` must be distinct."""
        improves = self.would_enter(query_indices[:, None], scores, ids).any(axis=1)
        query_indices = query_indices[improves]
        scores, ids = np.hstack(
            [self.scores[query_indices], scores[improves]]
        ), np.hstack([self.ids[query_indices], ids[improves]])
        order = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(array, order, 1) for array in (scores, ids)
        )


def _split_node(
    vectors: SparseVectors, pivot_row: int, n_axes: int
) -> list[np.ndarray]:
    """Split the rows into two halves by relative distance to ``pivot_row`` and to the row farthest from it."""
    first_distances = vectors.squared_distances(
        vectors.take(np.array([pivot_row])).mean(n_axes)
    )
    second_distances = vectors.squared_distances(
        vectors.take(first_distances.argmax(keepdims=True)).mean(n_axes)
    )
    return np.array_split(
        np.argsort(first_distances - second_distances, stable=True), 2
    )


class BallTree:
    """A balanced ball tree over one or more vectors with non-negative values and squared norms below ``2**61``.

    Centroids and leaf entries are sorted by node and axis, so a query only reads the axes it contains.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        ids: np.ndarray,
        n_axes: int,
        leaf_size: int = LEAF_SIZE,
    ):
        self._n_axes = n_axes
        node_rows, radii, first_children, centroids, entries = (
            [np.argsort(ids, stable=True)],
            [],
            [],
            [],
            [],
        )
        for node, rows in enumerate(node_rows):
            node_vectors = vectors.take(rows)
            centroid = node_vectors.mean(n_axes)
            max_values = node_vectors.peak(n_axes)
            distances, axes = node_vectors.squared_distances(centroid), np.flatnonzero(
                max_values
            )
            radii.append(_ceil_sqrt(int(distances.max())))
            centroids.append(
                (
                    node * n_axes + axes,
                    centroid[axes],
                    max_values[axes] - centroid[axes],
                )
            )
            if len(rows) > leaf_size:
                first_children.append(len(node_rows))
                node_rows += [
                    rows[half]
                    for half in _split_node(node_vectors, distances.argmax(), n_axes)
                ]
            else:
                first_children.append(0)
                order = np.argsort(node_vectors.axes.values)
                keys = node * n_axes + node_vectors.axes.values[order].astype(np.int64)
                entries.append(
                    (keys, node_vectors.axes.rows()[order], node_vectors.values[order])
                )

        self._radii = np.array(radii)
        self._first_children = np.array(first_children)
        self._centroid_keys, self._centroid_values, self._axis_radii = map(
            np.concatenate, zip(*centroids)
        )
        self._entry_keys, self._entry_slots, self._entry_values = map(
            np.concatenate, zip(*entries)
        )
        self._least_ids = np.array([ids[rows].min() for rows in node_rows])
        self._leaf_ids = np.zeros((len(node_rows), leaf_size), np.int64)
        for leaf in np.flatnonzero(self._first_children == 0):
            self._leaf_ids[leaf, : len(node_rows[leaf])] = ids[node_rows[leaf]]

    def _keys(self, queries: SparseVectors, nodes: np.ndarray) -> np.ndarray:
        return nodes.repeat(queries.axes.lengths) * self._n_axes + queries.axes.values

    def _bounds(
        self, queries: SparseVectors, norms: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        keys = self._keys(queries, nodes)
        centroid_scores, axis_bounds = (
            queries.axes.total(
                queries.values * lookup_sorted(self._centroid_keys, values, keys, 0)
            )
            for values in (self._centroid_values, self._axis_radii)
        )
        ball_bounds = norms * np.minimum(
            self._radii[nodes], _UPPER_BOUND // norms.clip(min=1)
        )
        return centroid_scores + np.minimum(ball_bounds, axis_bounds)

    def _scores(self, queries: SparseVectors, leaves: np.ndarray) -> np.ndarray:
        keys = self._keys(queries, leaves)
        starts = np.searchsorted(self._entry_keys, keys)
        counts = np.searchsorted(self._entry_keys, keys, "right") - starts
        entry_indices = concat_ranges(starts, counts)
        leaf_size = self._leaf_ids.shape[1]
        scores = np.zeros(len(leaves) * leaf_size, np.int64)
        score_indices = (queries.axes.rows() * leaf_size).repeat(
            counts
        ) + self._entry_slots[entry_indices]
        np.add.at(
            scores,
            score_indices,
            queries.values.repeat(counts) * self._entry_values[entry_indices],
        )
        return scores.reshape(-1, leaf_size)

    def search(self, queries: SparseVectors, top_k: TopK) -> int:
        """Update ``top_k`` in place with this tree's vectors, and return the number of leaf evaluations.

        Runs a best-first search for all queries in lockstep. Each query expands the node with the highest upper
        bound, and stops once that bound cannot match its k-th best score.
        """
        norms = queries.lengths_rounded_up()
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self._radii)), _CLOSED)
        n_scored = 0
        frontier[:, 0] = self._bounds(queries, norms, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            frontier[active, nodes] = _CLOSED
            can_improve = top_k.would_enter(active, bounds, self._least_ids[nodes])
            is_leaf = self._first_children[nodes] == 0

            leaf_queries = active[can_improve & is_leaf]
            leaves = nodes[can_improve & is_leaf]
            top_k.offer(
                leaf_queries,
                self._scores(queries.take(leaf_queries), leaves),
                self._leaf_ids[leaves],
            )
            n_scored += len(leaves)

            child_queries = active[can_improve & ~is_leaf].repeat(2)
            children = (
                self._first_children[nodes[can_improve & ~is_leaf], None] + (0, 1)
            ).ravel()
            frontier[child_queries, children] = self._bounds(
                queries.take(child_queries), norms[child_queries], children
            )
            active = active[bounds >= top_k.scores[active, -1].clip(min=1)]
        return n_scored
