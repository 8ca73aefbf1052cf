"""Exact maximum inner product search between two cover trees.

See Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014.
"""

from itertools import pairwise

import numpy as np

from shopdex.llm.text import lengths_to_bounds, concat_ranges

# Factor by which the covering radius shrinks from one level to the next.
_BASE = 2.0
# Fan-out limit. A node that reaches it splits at a coarser scale, as happens in high dimensions.
_MAX_CHILDREN = 16
# Approximate number of points scored before the pruning bounds are checked again.
_POINT_BATCH_SIZE = 1024
# Relative tolerance added to the bounds so that rounding never prunes a true result or a tie.
_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree over a non-empty point set, stored as arrays indexed by node; 0 is the root.

    A node's centre is one of its points and is also the centre of its first child (nesting). Child
    centres are chosen by farthest-first traversal, so every point is closer to one of them
    (covering) than any two of them are to each other (separation). ``order[low:high]`` holds the
    indices of a node's points.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.order = np.arange(len(points))
        points_f64 = points.astype(np.float64)
        nodes = [(0, 0, len(points))]
        radii = []
        child_counts = []
        for centre, low, high in nodes:
            members = self.order[low:high].copy()
            member_points = points_f64[members]
            distances = _distances(member_points, points_f64[centre])
            radii.append(distances.max())
            if len(members) <= leaf_size or not radii[-1]:
                child_counts.append(0)
                continue
            max_children = min(_MAX_CHILDREN, 2 * len(members) // leaf_size)
            selected, assignments = _select_centres(
                member_points, distances, radii[-1] / _BASE, max_children
            )
            self.order[low:high] = members[np.argsort(assignments, kind="stable")]
            child_spans = pairwise(low + lengths_to_bounds(np.bincount(assignments)))
            nodes += [
                (point, *span)
                for point, span in zip([centre, *members[selected]], child_spans)
            ]
            child_counts.append(1 + len(selected))

        centres, self.low, self.high = np.array(nodes).T
        self.centres = points_f64[centres]
        self.radii = np.array(radii)
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.child_counts = np.array(child_counts)
        self._first_children = 1 + lengths_to_bounds(child_counts)[:-1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[
            concat_ranges(self.low[nodes], self.high[nodes] - self.low[nodes])
        ]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _select_centres(
    points: np.ndarray, distances: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select additional centres farthest first, given the ``distances`` to an initial centre.

    Return their indices and each point's nearest-centre assignment (0 for the initial centre).
    """
    selected = []
    assignments = np.zeros(len(points), np.int64)
    while len(selected) + 1 < max_centres and distances.max() > radius:
        selected.append(int(distances.argmax()))
        new_distances = _distances(points, points[selected[-1]])
        assignments[new_distances < distances] = len(selected)
        distances = np.minimum(distances, new_distances)
    return selected, assignments


class DualTreeSearch:
    """Find each query's top ``k`` data points by inner product, breaking ties by lowest index.

    ``excluded`` gives one data point index to skip for each query, or -1. After construction,
    ``found`` holds the result indices, best first and padded with -1, ``scores`` holds their inner
    products, and ``scored_pairs`` counts the point-to-point inner products computed.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, excluded: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._own = excluded
        dtype = data.points.dtype
        self._nothing = -np.inf if dtype.kind == "f" else np.iinfo(dtype).min
        self.scores = np.full((len(excluded), k), self._nothing, dtype)
        self.found = np.full((len(excluded), k), -1)
        self.scored_pairs = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune a query node's candidate data nodes and return the next visits in stack order."""
        queries, data = self._queries, self._data
        query_ids = queries.order[queries.low[query_node] : queries.high[query_node]]
        threshold = self.scores[query_ids, -1].min()
        centre_scores, upper_bounds = self._bounds(query_node, nodes)
        keep_mask = upper_bounds >= threshold
        nodes = nodes[keep_mask][np.argsort(-centre_scores[keep_mask])]
        if not len(nodes):
            return []
        if threshold == self._nothing and len(nodes) > 1:
            # Nothing can be pruned yet, so visit the most promising node first to set a threshold.
            return [(query_node, nodes[1:]), (query_node, nodes[:1])]

        is_leaf = not queries.child_counts[query_node]
        split_mask = (data.child_counts[nodes] > 0) & (
            is_leaf | (data.radii[nodes] >= queries.radii[query_node])
        )
        if split_mask.any():
            return [
                (
                    query_node,
                    np.append(nodes[~split_mask], data.children(nodes[split_mask])),
                )
            ]
        if not is_leaf:
            return [
                (child, nodes) for child in queries.children(np.array([query_node]))
            ]

        node_count = 1 + np.cumsum(data.high[nodes] - data.low[nodes]).searchsorted(
            _POINT_BATCH_SIZE
        )
        self._score(query_ids, data.members(nodes[:node_count]))
        return [(query_node, nodes[node_count:])]

    def _bounds(
        self, query_node: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner products of the node centres and upper bounds for the nodes' points."""
        radius = self._queries.radii[query_node]
        norm = self._queries.norms[query_node]
        radii = self._data.radii[nodes]
        norms = self._data.norms[nodes]
        centre_scores = self._data.centres[nodes] @ self._queries.centres[query_node]
        margin = radius * norms + radii * norm + radius * radii
        return centre_scores, centre_scores + margin + _TOLERANCE * (norm + radius) * (
            norms + radii
        )

    def _score(self, query_ids: np.ndarray, candidates: np.ndarray) -> None:
        # A leaf of duplicate points can be arbitrarily large, so compute the scores in chunks.
        chunk_size = max(1, 256 * _POINT_BATCH_SIZE // len(candidates))
        points = self._data.points[candidates].T
        for start in range(0, len(query_ids), chunk_size):
            chunk_ids = query_ids[start : start + chunk_size]
            scores = self._queries.points[chunk_ids] @ points
            scores[self._own[chunk_ids, None] == candidates] = self._nothing
            self._keep_best(chunk_ids, candidates, scores)
            self.scored_pairs += scores.size

    def _keep_best(
        self, query_ids: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._k
        thresholds = self.scores[query_ids, -1]
        if thresholds.min() == self._nothing and len(candidates) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(
            (scores >= thresholds[:, None]) & (scores != self._nothing)
        )
        merged_rows = np.append(np.arange(len(query_ids)).repeat(k), row)
        merged_scores = np.append(self.scores[query_ids], scores[row, column])
        merged_ids = np.append(self.found[query_ids], candidates[column])
        sort_order = np.lexsort((-merged_ids, merged_scores, merged_rows))
        top_k = sort_order[
            np.bincount(merged_rows).cumsum()[:, None] - 1 - np.arange(k)
        ]
        self.scores[query_ids], self.found[query_ids] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
