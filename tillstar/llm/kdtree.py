"""A KD-tree for maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import numpy as np

# Lower than any score. Marks an empty result slot or a node that is not in the search frontier.
EMPTY_SENTINEL = np.iinfo(np.int64).min
# Number of queries per tree traversal, which bounds memory usage during a search.
QUERY_BATCH_SIZE = 4096


class KdTree:
    """A KD-tree with median splits on the widest axis and a minimal bounding box per node.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. Duplicate points are split like any
    others, so the tree is always balanced.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        node_rows = [np.arange(len(points))]
        self._first_leaf = (
            2 ** ((len(points) - 1) // max(leaf_size, 2)).bit_length() - 1
        )
        for node in range(self._first_leaf):
            rows, mid = node_rows[node], len(node_rows[node]) // 2
            axis = np.ptp(points[rows], axis=0).argmax()
            node_rows += np.split(rows[np.argpartition(points[rows, axis], mid)], [mid])
        self._lows = np.array([points[rows].min(axis=0) for rows in node_rows])
        self._highs = np.array([points[rows].max(axis=0) for rows in node_rows])
        self._leaves = [
            (ids[rows], points[rows]) for rows in node_rows[self._first_leaf :]
        ]
        self.points_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` points that meet its minimum score.

        Uses best-first branch and bound: each query visits the frontier node with the highest upper
        bound, raises its threshold to its kth best score, and stops when no node can reach it.
        Queries advance in lockstep, so those at the same node share one matrix multiplication.
        Ties go to the smaller id, and a query never matches its own id.
        """
        split_indices = range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE)
        batches = zip(
            *(
                np.split(values, split_indices)
                for values in (query_ids, queries, min_scores)
            )
        )
        ids, scores = zip(*(self._walk(*batch, k) for batch in batches))
        return np.vstack(ids), np.vstack(scores)

    def _walk(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), EMPTY_SENTINEL)
        min_scores = min_scores.copy()
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self._lows)), EMPTY_SENTINEL)
        frontier[:, :1] = self._ceilings(queries, slice(0, 1))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            should_visit = frontier[active, nodes] >= np.maximum(
                min_scores[active], EMPTY_SENTINEL + 1
            )
            active = active[should_visit]
            nodes = nodes[should_visit]
            frontier[active, nodes] = EMPTY_SENTINEL
            for node in np.unique(nodes):
                rows = active[nodes == node]
                if node < self._first_leaf:
                    children = slice(2 * node + 1, 2 * node + 3)
                    frontier[rows, children] = self._ceilings(queries[rows], children)
                    continue
                leaf_ids, points = self._leaves[node - self._first_leaf]
                leaf_scores = queries[rows] @ points.T
                self.points_scored += leaf_scores.size
                leaf_scores[
                    (leaf_scores < min_scores[rows, None])
                    | (leaf_ids == query_ids[rows, None])
                ] = EMPTY_SENTINEL
                has_candidates = (leaf_scores > EMPTY_SENTINEL).any(axis=1)
                rows = rows[has_candidates]
                leaf_scores = leaf_scores[has_candidates]
                ids[rows], scores[rows] = _merge_top_k(
                    ids[rows], scores[rows], leaf_ids, leaf_scores
                )
                min_scores[rows] = np.maximum(min_scores[rows], scores[rows, -1])
        return ids, scores

    def _ceilings(self, queries: np.ndarray, nodes: slice) -> np.ndarray:
        """Return an upper bound on each query's score within each node's bounding box."""
        box_max = self._highs[nodes].T
        box_min = self._lows[nodes].T
        return np.maximum(queries, 0) @ box_max + np.minimum(queries, 0) @ box_min


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    all_scores = np.hstack([scores, new_scores])
    top_indices = np.lexsort((all_ids, ~all_scores))[:, : ids.shape[1]]
    return np.take_along_axis(all_ids, top_indices, 1), np.take_along_axis(
        all_scores, top_indices, 1
    )
