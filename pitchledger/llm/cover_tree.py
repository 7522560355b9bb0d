"""Cover trees and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006, and Curtin and Ram,
"Dual-tree Fast Exact Max-kernel Search", 2014.
"""

import numpy as np

from pitchledger.llm.ragged import concat_ranges, iter_batch_slices

# Distances concentrate in high dimensions, so the radius has to shrink slowly between levels.
BASE = 1.2
LEAF_POINTS = 64
POINTS_PER_SCAN = 1_024
ROUNDING_TOLERANCE = 1e-6
FLOAT_EXACT_LIMIT = 2.0**52
NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Node ``n`` covers ``points[starts[n] : starts[n] + sizes[n]]`` within ``radii[n]``. The first of
    these points is the centre of both the node and its first child. Child radii are at most the
    parent's radius divided by ``BASE``, and sibling centres are further apart than that.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        float_points = points.astype(np.float64)
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        self.children = []
        for start, size in spans:
            members = order[start : start + size]
            centred = float_points[members] - float_points[members[0]]
            sq_norms = np.einsum("ij,ij->i", centred, centred)
            radii.append(np.sqrt(sq_norms.max()))
            first_child = len(spans)
            if size > leaf_points and radii[-1] > 0:
                groups = self._cover(centred, sq_norms, radii[-1] / BASE)
                members[:] = members[np.concatenate(groups)]
                ends = start + np.cumsum([len(group) for group in groups])
                spans += [
                    (end - len(group), len(group)) for end, group in zip(ends, groups)
                ]
            self.children.append(np.arange(first_child, len(spans)))
        self.ids = ids[order]
        self.points = points[order]
        self.real = float_points[order]
        self.starts, self.sizes = np.array(spans).T
        self.radii, self.centres = np.array(radii), self.real[self.starts]
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.leaves = np.array([len(children) == 0 for children in self.children])

    @staticmethod
    def _cover(
        points: np.ndarray, sq_norms: np.ndarray, radius: float
    ) -> list[np.ndarray]:
        groups, remaining = [], np.arange(len(points))
        while len(remaining):
            sq_dists = (
                sq_norms[remaining]
                + sq_norms[remaining[0]]
                - 2 * (points[remaining] @ points[remaining[0]])
            )
            groups.append(remaining[sq_dists <= radius**2])
            remaining = remaining[sq_dists > radius**2]
        return groups


class DualTreeSearch:
    """Find each query's top-k ``scores`` and ``ids``, by descending score and then ascending id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products = 0
        max_product = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        )
        use_float = max_product < FLOAT_EXACT_LIMIT
        self._left, self._right = (
            tree.real if use_float else tree.points for tree in (queries, data)
        )
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._descend(*stack.pop())

    def _rows(self, query: int) -> slice:
        start = self._queries.starts[query]
        return slice(start, start + self._queries.sizes[query])

    def _bounds(self, query: int, nodes: np.ndarray) -> np.ndarray:
        """Return upper bounds on the inner products between the query node and each data node."""
        queries, data = self._queries, self._data
        max_product = (queries.norms[query] + queries.radii[query]) * (
            data.norms + data.radii
        )[nodes]
        slack = (
            max_product * (1 + ROUNDING_TOLERANCE)
            - queries.norms[query] * data.norms[nodes]
        )
        return data.centres[nodes] @ queries.centres[query] + slack

    def _promising(self, query: int, nodes: np.ndarray) -> np.ndarray:
        """Return nodes whose bound reaches the query node's lowest k-th score, highest first."""
        bounds = self._bounds(query, nodes)
        order = np.argsort(-bounds)
        return nodes[order[bounds[order] >= self.scores[self._rows(query), -1].min()]]

    def _descend(self, query: int, nodes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Prune, then expand the side with the larger radius. Scan leaf pairs by brute force."""
        queries, data, nodes = self._queries, self._data, self._promising(query, nodes)
        to_expand = ~data.leaves[nodes]
        if queries.leaves[query]:
            leaves = nodes[~to_expand]
            for chunk in iter_batch_slices(data.sizes[leaves], POINTS_PER_SCAN):
                self._scan(query, self._promising(query, leaves[chunk]))
            deferred = nodes[:0]
        else:
            to_expand &= data.radii[nodes] >= queries.radii[query]
            deferred = nodes[~to_expand]
        if to_expand.any():
            return [
                (
                    query,
                    np.concatenate(
                        [deferred, *(data.children[n] for n in nodes[to_expand])]
                    ),
                )
            ]
        return [(child, deferred) for child in queries.children[query]]

    def _scan(self, query: int, leaves: np.ndarray) -> None:
        rows, k = self._rows(query), self._k
        point_indices = concat_ranges(
            self._data.starts[leaves], self._data.sizes[leaves]
        )
        new_scores = (self._left[rows] @ self._right[point_indices].T).astype(np.int64)
        new_ids = np.broadcast_to(self._data.ids[point_indices], new_scores.shape)
        new_scores[new_ids == self._queries.ids[rows, None]] = NO_SCORE
        self.products += new_scores.size

        scores = np.hstack([self.scores[rows], new_scores])
        ids = np.hstack([self.ids[rows], new_ids])
        is_candidate = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        query_indices = np.nonzero(is_candidate)[0]
        scores = scores[is_candidate]
        ids = ids[is_candidate]
        query_starts = np.searchsorted(query_indices, np.arange(len(new_scores)))
        top_k = np.lexsort((ids, ~scores, query_indices))[
            query_starts[:, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_k], ids[top_k]
