"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.ragged import run_offsets

LEAF_SIZE = 32
# Relative tolerance on bounds, so rounding error never prunes a vector that exact arithmetic would keep.
_ROUNDING_TOLERANCE = 1e-9


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


@dataclass(frozen=True)
class VantagePointTree:
    """An implicit tree that stores vectors and their ids in preorder, without pointers.

    A node is a range of rows. Its first row is the vantage point, whose radius is stored in ``radii``. The first half
    of the remaining rows lie within that radius, and the second half on or outside it. Small ranges are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantagePointTree:
        """Build a balanced tree. Nodes are split by rank, so duplicate vectors do not increase its depth."""
        order = np.arange(len(ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start > LEAF_SIZE:
                # The row farthest from the parent's vantage point is near the boundary, where distances vary most.
                vantage = order[stop - 1]
                remaining = order[start : stop - 1]
                distances = _distances(vectors[remaining], vectors[vantage])
                distance_order = np.argsort(distances, kind="stable")
                middle = _split_index(start, stop)
                order[start + 1 : stop], order[start] = (
                    remaining[distance_order],
                    vantage,
                )
                radii[start] = distances[distance_order[middle - start - 1]]
                stack += [(start + 1, middle), (middle, stop)]
        return cls(ids[order], vectors[order], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> NearestNeighbourSearch:
        """Find each query's ``k`` nearest neighbours, excluding vectors with the query's own id."""
        search = NearestNeighbourSearch(self, query_ids, queries, k, relaxation)
        search.run()
        return search


class NearestNeighbourSearch:
    """Search state: each query's current nearest neighbours and the total number of vectors ``compared``.

    By the triangle inequality, all vectors outside a node's radius are at least ``radius - d`` from a query at ``d``
    from the vantage point, and all inside it at least ``d - radius``. A subtree is pruned if that lower bound, times
    ``relaxation``, exceeds the distance to the query's k-th neighbour. With a relaxation of 1, the search is exact.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._query_norms = np.square(queries).sum(axis=1)
        self._norms = np.square(tree.vectors).sum(axis=1)
        # NaN marks an empty slot: it sorts last, and no bound compares greater than it.
        self._best = np.full((len(queries), k), np.nan)
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self._home_leaves = np.zeros(len(queries), np.int64)
        self.compared = 0

    def run(self) -> None:
        """Scan each query's own leaf for initial candidates, then visit every subtree that cannot be pruned."""
        query_rows = np.arange(len(self._queries))
        self._descend_home(0, len(self._tree.ids), query_rows)
        self._visit(0, len(self._tree.ids), query_rows)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and distance of every neighbour."""
        filled = ~np.isnan(self._best)
        return (
            self._query_ids.repeat(filled.sum(axis=1)),
            self._best_ids[filled],
            self._best[filled],
        )

    def _descend_home(self, start: int, stop: int, active: np.ndarray) -> None:
        if stop - start <= LEAF_SIZE:
            self._home_leaves[active] = start
            self._scan(start, stop, active)
        elif len(active):
            in_radius = (
                _distances(self._queries[active], self._tree.vectors[start])
                < self._tree.radii[start]
            )
            self._descend_home(start + 1, _split_index(start, stop), active[in_radius])
            self._descend_home(_split_index(start, stop), stop, active[~in_radius])

    def _visit(self, start: int, stop: int, active: np.ndarray) -> None:
        if stop - start <= LEAF_SIZE:
            self._scan(start, stop, active[self._home_leaves[active] != start])
        elif len(active):
            distances = _distances(self._queries[active], self._tree.vectors[start])
            radius = self._tree.radii[start]
            self.compared += len(active)
            self._offer(active, np.full(len(active), self._tree.ids[start]), distances)
            middle = _split_index(start, stop)
            tolerance = _ROUNDING_TOLERANCE * (distances + radius)
            for subtree, bounds in (
                ((start + 1, middle), distances - radius),
                ((middle, stop), radius - distances),
            ):
                is_pruned = (bounds - tolerance) * self._relaxation > self._best[
                    active, -1
                ]
                self._visit(*subtree, active[~is_pruned])

    def _scan(self, start: int, stop: int, active: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute candidate distances directly for better precision."""
        self.compared += len(active) * (stop - start)
        norms = self._query_norms[active, None] + self._norms[start:stop]
        sq_distances = (1 - _ROUNDING_TOLERANCE) * norms - 2 * self._queries[
            active
        ] @ self._tree.vectors[start:stop].T
        query_rows, rows = np.nonzero(
            ~(sq_distances > np.square(self._best[active, -1:]))
        )
        query_rows = active[query_rows]
        rows = start + rows
        self._offer(
            query_rows,
            self._tree.ids[rows],
            _distances(self._queries[query_rows], self._tree.vectors[rows]),
        )

    def _offer(
        self, query_rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        is_candidate = (ids != self._query_ids[query_rows]) & ~(
            distances > self._best[query_rows, -1]
        )
        updated_rows = np.unique(query_rows[is_candidate])
        k = self._best.shape[1]
        query_rows = np.concatenate([query_rows[is_candidate], updated_rows.repeat(k)])
        ids = np.concatenate([ids[is_candidate], self._best_ids[updated_rows].ravel()])
        distances = np.concatenate(
            [distances[is_candidate], self._best[updated_rows].ravel()]
        )
        order = np.lexsort((ids, distances, query_rows))
        top_k = order[run_offsets(query_rows[order])[:-1, None] + np.arange(k)]
        self._best[updated_rows], self._best_ids[updated_rows] = (
            distances[top_k],
            ids[top_k],
        )
