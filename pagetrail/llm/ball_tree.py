"""Ball tree for batched maximum inner product search over one shard of integer vectors."""

import heapq
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Bounds are computed in floating point. Radii are padded well beyond the rounding error to keep the bounds valid.
_BOUND_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """A balanced binary tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Each node covers a ``span`` of rows, all of which lie within the node's radius of its centre.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: list[tuple[int, int]]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "BallTree":
        """Split at the median along the axis between two distant pivots until leaves are under ``2 * leaf_size``."""
        num_internal_nodes = 2 ** (max(len(ids) // leaf_size, 1).bit_length() - 1) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_internal_nodes + 1):
            start, stop = spans[node]
            points = vectors[order[start:stop]].astype(np.float64)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[-1], axis=1)
            radii.append(
                distances.max()
                + _BOUND_TOLERANCE * (distances.max() + np.linalg.norm(centres[-1]))
            )
            if node < num_internal_nodes:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                order[start:stop] = order[start:stop][
                    np.argsort(points @ (right_pivot - left_pivot))
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(
            ids[order], vectors[order], spans, np.array(centres), np.array(radii)
        )

    def search(self, queries: np.ndarray, top_k: "BestRows") -> int:
        """Update ``top_k`` using best-first search and return the number of inner products computed.

        A node's scores are bounded above by ``query . centre + |query| * radius``. A branch is pruned for a query
        as soon as that bound falls below the query's current kth score.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        max_product = norms.max() * np.linalg.norm(self.vectors, axis=1).max()
        if max_product >= 2.0**63 * (1 - _BOUND_TOLERANCE):
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        # Doubles multiply much faster and represent integers exactly up to 2^53.
        query_matrix = float_queries if max_product < 2.0**52 else queries
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        num_products = 0
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.kth_scores[active]]
            if len(active) and 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + norms[active] * self.radii[child]
                    )
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            elif len(active):
                rows = slice(*self.spans[node])
                scores = (
                    query_matrix[active]
                    @ self.vectors[rows].astype(query_matrix.dtype).T
                ).astype(np.int64)
                top_k.offer(active, self.ids[rows], scores)
                num_products += scores.size
        return num_products


class BestRows:
    """Tracks the top ``k`` rows per query, ignoring rows that rank below the supplied kth score and id."""

    def __init__(
        self, query_ids: np.ndarray, k: int, kth_scores: np.ndarray, kth_ids: np.ndarray
    ):
        self.query_ids = query_ids
        self.kth_scores = kth_scores.copy()
        self._kth_ids = kth_ids.copy()
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.full((len(query_ids), k), NO_ID)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top k of the given queries, excluding self-matches by id."""
        kth_scores = self.kth_scores[query_idx, None]
        kth_ids = self._kth_ids[query_idx, None]
        qualifies = (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))
        qualifies &= ids != self.query_ids[query_idx, None]
        improved = qualifies.any(axis=1)
        query_idx = query_idx[improved]
        qualifies = qualifies[improved]
        scores = np.hstack(
            [self.scores[query_idx], np.where(qualifies, scores[improved], NO_SCORE)]
        )
        ids = np.hstack([self.ids[query_idx], np.where(qualifies, ids, NO_ID)])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = (
            np.take_along_axis(array, order, 1) for array in (scores, ids)
        )
        full_idx = query_idx[self.scores[query_idx, -1] > NO_SCORE]
        self.kth_scores[full_idx], self._kth_ids[full_idx] = (
            self.scores[full_idx, -1],
            self.ids[full_idx, -1],
        )
