"""Spatial index used by the nearest neighbour search within each task.

The same k-d tree is used at two levels: to partition the feature space into the cells that Spark
shuffles by, and to split a single cell into leaves small enough for one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_ROWS = 384
# Point-to-box distances are computed in chunks of this many values to keep temporary arrays small.
_VALUES_PER_STEP = 100_000
# Tolerance for rounding error in squared distances, so that ties are never pruned.
_EPSILON = 1e-12


class KDTree:
    """A k-d tree (Bentley 1975) that stores a bounding box for each node."""

    def __init__(self, axis: list[int], cut: list[float], left: list[int], width: int):
        self.axis = np.array(axis)
        self.cut = np.array(cut)
        self.left = np.array(left)
        self.low = np.full((len(left), width), np.inf)
        self.high = np.full((len(left), width), -np.inf)

    @classmethod
    def grow(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple[KDTree, dict[int, np.ndarray]]:
        """Build a tree and return it with the point indices of each leaf.

        A leaf holds at most ``leaf_size`` points unless they are all duplicates. A right child is
        stored directly after its left sibling, and ``left`` is 0 for a leaf. Bounding boxes are
        initially empty.
        """
        axis, cut, left, leaves = [], [], [], {}
        pending = {0: np.arange(len(points))}
        num_nodes = 1
        while pending:
            node = len(left)
            indices = pending.pop(node)
            split = (
                _find_max_variance_split(points, indices)
                if len(indices) > leaf_size
                else None
            )
            axis.append(split[0] if split else 0)
            cut.append(split[1] if split else 0.0)
            left.append(num_nodes if split else 0)
            if split:
                is_left = points[indices, axis[node]] <= cut[node]
                pending[num_nodes], pending[num_nodes + 1] = (
                    indices[is_left],
                    indices[~is_left],
                )
                num_nodes += 2
            else:
                leaves[node] = indices
        return cls(axis, cut, left, points.shape[1]), leaves

    def close_boxes(self) -> None:
        """Compute the bounding boxes of internal nodes bottom-up from the leaves."""
        for node in np.flatnonzero(self.left)[::-1]:
            child = self.left[node]
            self.low[node] = np.minimum(self.low[child], self.low[child + 1])
            self.high[node] = np.maximum(self.high[child], self.high[child + 1])

    def open_boxes(self) -> None:
        """Set each node's box to the region defined by its ancestors' splits; needs no points."""
        self.low[0], self.high[0] = -np.inf, np.inf
        for node in np.flatnonzero(self.left):
            child, axis = self.left[node], self.axis[node]
            self.low[child : child + 2] = self.low[node]
            self.high[child : child + 2] = self.high[node]
            self.high[child, axis] = self.low[child + 1, axis] = self.cut[node]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point falls into."""
        nodes = np.zeros(len(points), np.int32)
        while len(active := np.flatnonzero(self.left[nodes])):
            node = nodes[active]
            nodes[active] = self.left[node] + (
                points[active, self.axis[node]] > self.cut[node]
            )
        return nodes

    def reach(
        self, points: np.ndarray, radius: np.ndarray, slack: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points within ``radius / (1 + slack)`` of its box.

        ``radius`` is re-read at every node, so the caller may shrink it during iteration. A leaf's
        box is contained in its ancestors' boxes, so internal nodes only serve for early pruning:
        the full distance to their box is computed only for points that lie outside it along the
        last split axis.
        """
        scale = (1 + _EPSILON) / (1 + slack)
        chunk_size = max(_VALUES_PER_STEP // points.shape[1], 1)

        def is_within_radius(node: int, rows: np.ndarray) -> np.ndarray:
            offsets = points.take(rows, axis=0)
            offsets -= offsets.clip(self.low[node], self.high[node])
            return np.sqrt(_squared_norms(offsets)) <= radius[rows] * scale

        stack = [(0, 0, np.arange(len(points)))] if len(points) else []
        while stack:
            node, axis, rows = stack.pop()
            coords = points[rows, axis]
            gaps = np.abs(
                coords - coords.clip(self.low[node, axis], self.high[node, axis])
            )
            mask = np.sqrt(np.square(gaps)) <= radius[rows] * scale
            to_check = np.flatnonzero(
                mask & (gaps > 0) if node and self.left[node] else mask
            )
            for start in range(0, len(to_check), chunk_size):
                chunk = to_check[start : start + chunk_size]
                mask[chunk] = is_within_radius(node, rows[chunk])
            rows = rows[mask]
            if len(rows) and self.left[node]:
                stack += [
                    (self.left[node] + side, self.axis[node], rows) for side in (1, 0)
                ]
            elif len(rows):
                yield int(node), rows


class NearestNeighbourSearch:
    """Finds the ``k`` nearest base rows for each query, breaking ties by lowest id.

    ``positions`` (indices into the base, padded with -1) and ``distances`` have one row per query,
    nearest first. Base rows beyond a query's ``radius``, or with the query's id, are excluded.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, radius: np.ndarray, k: int
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._k = k
        self.radius = radius.astype(float)
        self.positions = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.nan)

    def run(
        self, base: np.ndarray, base_ids: np.ndarray, slack: float
    ) -> NearestNeighbourSearch:
        """Search each query's own leaf first, then the other leaves within its radius.

        ``base`` must be sorted by id.
        """
        if not len(base) or not len(self._queries):
            return self
        tree, leaves = KDTree.grow(base, LEAF_ROWS)
        for leaf, indices in leaves.items():
            points = base[indices]
            tree.low[leaf], tree.high[leaf] = points.min(axis=0), points.max(axis=0)
            if (tree.low[leaf] == tree.high[leaf]).all():
                leaves[leaf] = indices[: self._k + 1]
        tree.close_boxes()

        leaf_ids = tree.locate(self._queries)
        by_leaf = np.argsort(leaf_ids, kind="stable")
        for rows in np.split(by_leaf, np.flatnonzero(np.diff(leaf_ids[by_leaf])) + 1):
            self._scan(rows, leaves[leaf_ids[rows[0]]], base, base_ids)
        for leaf, rows in tree.reach(self._queries, self.radius, slack):
            self._scan(rows[leaf_ids[rows] != leaf], leaves[leaf], base, base_ids)
        return self

    def _scan(
        self,
        query_rows: np.ndarray,
        base_rows: np.ndarray,
        base: np.ndarray,
        base_ids: np.ndarray,
    ) -> None:
        """Find a leaf's candidates by matrix multiplication, then compute their exact distances."""
        for start in range(0, len(query_rows), 4 * LEAF_ROWS):
            batch = query_rows[start : start + 4 * LEAF_ROWS]
            query_idx, base_idx = _candidates(
                self._queries[batch], base[base_rows], self.radius[batch], self._k + 1
            )
            query_idx = batch[query_idx]
            base_idx = base_rows[base_idx]
            not_self = self._query_ids[query_idx] != base_ids[base_idx]
            query_idx = query_idx[not_self]
            base_idx = base_idx[not_self]
            if len(query_idx):
                # Sum the dimensions sequentially so that a pair always gets the same distance.
                sq_dist = np.square(self._queries[query_idx] - base[base_idx]).cumsum(
                    axis=1
                )[:, -1]
                self._keep_best(query_idx, base_idx, np.sqrt(sq_dist))

    def _keep_best(
        self, query_idx: np.ndarray, base_idx: np.ndarray, distance: np.ndarray
    ) -> None:
        updated, candidate_counts = np.unique(query_idx, return_counts=True)
        query_idx = np.concatenate([updated.repeat(self._k), query_idx])
        base_idx = np.concatenate([self.positions[updated].ravel(), base_idx])
        distance = np.concatenate([self.distances[updated].ravel(), distance])
        group_sizes = candidate_counts + self._k
        starts = group_sizes.cumsum() - group_sizes
        top_k = np.lexsort((base_idx, distance, query_idx))[
            starts[:, None] + np.arange(self._k)
        ]
        self.positions[updated], self.distances[updated] = (
            base_idx[top_k],
            distance[top_k],
        )
        self.radius[updated] = np.fmin(self.radius[updated], distance[top_k[:, -1]])


def _candidates(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) indices that may be within the radius and the ``count`` nearest."""
    queries = queries - points[0]
    points = points - points[0]
    query_norms = _squared_norms(queries)
    point_norms = _squared_norms(points)
    margin = _EPSILON * (query_norms + point_norms.max())
    # Approximate squared distance, minus the query's squared norm.
    approx = queries @ (-2 * points.T)
    approx += point_norms
    limit = np.square(radius) - query_norms + margin
    pruned = approx > limit[:, None]
    if pruned.size - np.count_nonzero(pruned) > 2 * count * len(queries):
        limit = np.minimum(
            limit, np.partition(approx, count - 1, axis=1)[:, count - 1] + margin
        )
        pruned = approx > limit[:, None]
    return np.divmod(np.flatnonzero(~pruned), len(points))


def _find_max_variance_split(
    points: np.ndarray, indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the highest-variance axis and a split at its mean, or None if all points are equal."""
    for stride in (max(len(indices) // 256, 1), 1):
        sample = points[indices[::stride]]
        low, high = sample.min(axis=0), sample.max(axis=0)
        if (low < high).any():
            axis = int(np.argmax(np.where(low < high, sample.var(axis=0), -1)))
            mean = (sample[:, axis] / len(sample)).sum()
            return axis, float(
                np.clip(mean, low[axis], np.nextafter(high[axis], -np.inf))
            )
    return None


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
