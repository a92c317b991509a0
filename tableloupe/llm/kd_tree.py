"""KD-tree for maximum inner product search over one shard of integer-valued vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A KD-tree node with a tight bounding box. Internal nodes have two children; leaves store the points."""

    low: np.ndarray
    high: np.ndarray
    children: tuple["KdTree", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = 128
    ) -> "KdTree":
        """Build a tree by median splits on the widest dimension. Splitting by rank keeps it balanced despite ties."""
        low, high = points.min(0), points.max(0)
        if len(ids) <= leaf_rows:
            return cls(low, high, ids=ids, points=points)
        order = np.argpartition(points[:, np.argmax(high - low)], len(ids) // 2)
        halves = np.split(order, [len(ids) // 2])
        return cls(
            low,
            high,
            tuple(cls.build(ids[half], points[half], leaf_rows) for half in halves),
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the bounding box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` points per query as arrays of query ids, point ids and scores.

        Self-matches (same id) and scores below the query's ``min_scores`` entry are excluded. All queries share one
        best-first traversal. A branch is pruned for a query once its upper bound falls below the current k-th best
        score. Branches with an equal bound are still visited because ties are broken by the smaller id.
        """
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        ids = np.zeros((len(queries), k), np.int64)
        min_scores = min_scores.copy()
        tiebreaker = count()
        frontier = [
            (0, next(tiebreaker), self, np.arange(len(queries)), self.bounds(queries))
        ]
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = child.bounds(queries[active])
                heapq.heappush(
                    frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                leaf_scores = queries[active] @ node.points.T
                leaf_scores[query_ids[active, None] == node.ids] = -np.inf
                can_improve = leaf_scores.max(1) >= min_scores[active]
                active = active[can_improve]
                leaf_scores = leaf_scores[can_improve]
                scores[active], ids[active] = _merge_top_k(
                    scores[active], ids[active], leaf_scores, node.ids
                )
                min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        rows, ranks = np.nonzero((scores >= min_scores[:, None]) & (scores > -np.inf))
        return query_ids[rows], ids[rows, ranks], scores[rows, ranks]


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, leaf_scores: np.ndarray, leaf_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a leaf's scores into each query's top-k results."""
    k = scores.shape[1]
    scores = np.hstack([scores, leaf_scores])
    ids = np.hstack([ids, np.broadcast_to(leaf_ids, leaf_scores.shape)])
    by_id = np.argsort(ids, 1, kind="stable")
    by_score = np.argsort(-np.take_along_axis(scores, by_id, 1), 1, kind="stable")[
        :, :k
    ]
    order = np.take_along_axis(by_id, by_score, 1)
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
