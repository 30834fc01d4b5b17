"""Cover trees over blocks of vectors, and dual-tree maximum inner product search between blocks.

The inner product bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from taskfolio.llm.batches import concat_ranges

BASE = 1.3
"""The factor by which covering radii shrink from one level to the next."""

LEAF_POINTS = 32
"""Nodes with at most this many points are split into one leaf per point."""

SCORE_BATCH_SIZE = 1 << 20
NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_TOLERANCE = 1e-6


class CoverTree:
    """A cover tree over integer vectors. Node 0 is the root, and siblings are stored contiguously.

    A node's first child has the same centre (nesting). Its children cover all its points within
    ``radius / BASE`` (covering), and their centres are further apart than that (separation).
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        all_indices = np.arange(len(vectors))
        nodes = [(0, all_indices, self._distances(self.points, self.norms, 0).max())]
        child_counts = []
        for centre, members, radius in nodes:
            children = list(self._children(centre, members, radius))
            child_counts.append(len(children))
            nodes.extend(children)
        centres, self.members, radii = zip(*nodes)
        self.centre = np.array(centres)
        self.radius = np.array(radii)
        self.child_count = np.array(child_counts)
        self.first_child = 1 + np.cumsum(child_counts) - self.child_count

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def _distances(
        self, points: np.ndarray, norms: np.ndarray, centre: int
    ) -> np.ndarray:
        squared_distances = (
            norms**2 + self.norms[centre] ** 2 - 2 * (points @ self.points[centre])
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def _children(
        self, centre: int, members: np.ndarray, radius: float
    ) -> Iterator[tuple[int, np.ndarray, float]]:
        if len(members) == 1:
            return
        if len(members) <= LEAF_POINTS or radius <= _TOLERANCE * self.norms[centre]:
            for point in [centre, *members[members != centre]]:
                yield point, np.array([point]), 0.0
            return
        points = self.points[members]
        norms = self.norms[members]
        centres = [centre]
        nearest_centre = np.full(len(members), centre)
        min_distances = self._distances(points, norms, centre)
        while min_distances.max() > radius / BASE:
            centres.append(members[min_distances.argmax()])
            distances = self._distances(points, norms, centres[-1])
            nearest_centre[distances < min_distances] = centres[-1]
            min_distances = np.minimum(min_distances, distances)
        for child in centres:
            is_covered = nearest_centre == child
            yield child, members[is_covered], min_distances[is_covered].max()


class DualTreeSearch:
    """Find the top ``k`` data points by inner product for each query point.

    ``scores`` and ``found`` have one row per query, sorted by descending score and padded with
    ``NO_SCORE`` scores. Ties go to the lower index. Query ``i`` never matches ``excluded[i]``.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, excluded: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._excluded = excluded
        self._exact_as_float = queries.norms.max() * data.norms.max() < 2**52
        self.scores = np.full((len(queries.points), k), NO_SCORE)
        self.found = np.full((len(queries.points), k), -1)
        self.pairs_scored = 0
        self._offer(queries.members[0], data.centre[:1])
        self._descend(0, np.array([0]))

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> None:
        """Search below ``data_nodes``, whose centres are already scored for this query node."""
        queries, data = self._queries, self._data
        query_indices = queries.members[query_node]
        min_radius = (
            queries.radius[query_node] / BASE
            if len(query_indices) > LEAF_POINTS
            else 0.0
        )
        while len(data_nodes := self._promising(query_node, data_nodes)):
            should_expand = data.radius[data_nodes] >= min_radius
            if not should_expand.any():
                for child in queries.children(np.array([query_node])):
                    self._descend(child, data_nodes)
                return
            children = data.children(data_nodes[should_expand])
            unscored_nodes = np.setdiff1d(
                children, data.first_child[data_nodes[should_expand]], True
            )
            self._offer(query_indices, data.centre[unscored_nodes])
            data_nodes = np.concatenate([data_nodes[~should_expand], children])

    def _promising(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Prune leaves and nodes whose upper bound is below the query node's lowest k-th score."""
        queries, data = self._queries, self._data
        data_nodes = data_nodes[data.child_count[data_nodes] > 0]
        query_centre = queries.centre[query_node]
        data_centres = data.centre[data_nodes]
        query_norm_bound = queries.norms[query_centre] + queries.radius[query_node]
        data_norm_bounds = data.norms[data_centres] + data.radius[data_nodes]
        margin = (
            query_norm_bound * data_norm_bounds * (1 + _TOLERANCE)
            - queries.norms[query_centre] * data.norms[data_centres]
        )
        upper_bounds = data.points[data_centres] @ queries.points[query_centre] + margin
        return data_nodes[
            upper_bounds >= self.scores[queries.members[query_node], -1].min()
        ]

    def _offer(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        """Score data points against the given queries and update each query's top-k results."""
        for batch in np.array_split(
            data_indices, -(-len(query_indices) * len(data_indices) // SCORE_BATCH_SIZE)
        ):
            batch_scores = self._inner_products(query_indices, batch)
            batch_scores[self._excluded[query_indices, None] == batch] = NO_SCORE
            scores = np.hstack([self.scores[query_indices], batch_scores])
            candidates = np.hstack(
                [self.found[query_indices], np.broadcast_to(batch, batch_scores.shape)]
            )
            rows, columns = np.nonzero(
                scores >= np.partition(scores, -self._k)[:, [-self._k]]
            )
            scores = scores[rows, columns]
            candidates = candidates[rows, columns]
            row_starts = np.searchsorted(rows, np.arange(len(query_indices)))
            top_indices = np.lexsort((candidates, ~scores, rows))[
                row_starts[:, None] + np.arange(self._k)
            ]
            self.scores[query_indices], self.found[query_indices] = (
                scores[top_indices],
                candidates[top_indices],
            )

    def _inner_products(
        self, query_indices: np.ndarray, data_indices: np.ndarray
    ) -> np.ndarray:
        self.pairs_scored += len(query_indices) * len(data_indices)
        if self._exact_as_float:
            return (
                self._queries.points[query_indices] @ self._data.points[data_indices].T
            ).astype(np.int64)
        return self._queries.vectors[query_indices] @ self._data.vectors[data_indices].T
