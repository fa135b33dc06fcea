"""A K2-treap: a compressed quadtree over a grid of weighted points, where each cell stores its max-weight point.

Based on Brisaboa, de Bernardo, Konow and Navarro, "K2-Treaps: Range Top-k Queries in Compact Space", 2014.
Each cell's max-weight point is removed from the grid and the rest are partitioned into its four quadrants.
There is therefore one node per point, and its weight is an upper bound for its whole subtree.

Here a query is a set of weighted rows, and returns the columns with the largest weighted sums. Its rows are
traversed together in a best-first search over successively narrower column ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard

from lakeward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

_POPCOUNT = np.array([mask.bit_count() for mask in range(16)], np.int64)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move the bits of 31-bit integers to the even bit positions, for Morton (Z-order) encoding."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread = (spread | spread << shift) & (2**64 - 1) // (2**shift + 1)
    return spread


def _positions_within_runs(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    offsets = run_offsets(groups)
    return np.arange(len(groups)) - np.repeat(offsets[:-1], np.diff(offsets))


@dataclass(frozen=True)
class K2Treap:
    """A pointerless K2-treap. Nodes are numbered in level order, and children are located by popcount.

    ``quadrants`` holds each node's child bitmask. ``rows`` and ``columns`` are the coordinates of its point
    relative to its cell. ``drops`` is the parent's index in the ascending ``weights`` minus the node's own.
    """

    height: int
    weights: np.ndarray
    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> K2Treap:
        """Build a treap from one or more points, which must have distinct coordinates."""
        height = int(max(rows.max(), columns.max())).bit_length()
        unique_weights = np.unique(weights)
        codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        points = np.argsort(codes)
        codes = codes[points]
        ranks = np.searchsorted(unique_weights, weights[points])
        quadrants = []
        levels = []
        cells = np.zeros(1, np.int64)
        parent_ranks = np.array([len(unique_weights) - 1])
        for shift in range(height, -1, -1):
            if not len(points):
                break
            offsets = run_offsets(codes >> 2 * shift)
            max_idx = (
                np.maximum.reduceat(ranks << 32 | np.arange(len(points)), offsets[:-1])
                & 0xFFFFFFFF
            )
            parent_cells = cells
            cells = codes[max_idx] >> 2 * shift
            parent = np.searchsorted(parent_cells, cells >> 2)
            quadrants.append(np.bincount(parent, 1 << (cells & 3), len(parent_cells)))
            selected = points[max_idx]
            cell_mask = (1 << shift) - 1
            levels.append(
                [
                    rows[selected] & cell_mask,
                    columns[selected] & cell_mask,
                    parent_ranks[parent] - ranks[max_idx],
                ]
            )
            parent_ranks = ranks[max_idx]
            remaining = np.ones(len(points), bool)
            remaining[max_idx] = False
            points = points[remaining]
            codes = codes[remaining]
            ranks = ranks[remaining]
        masks = np.concatenate([*quadrants[1:], np.zeros(len(cells))]).astype(np.uint8)
        return K2Treap(
            height,
            unique_weights,
            masks,
            *(np.concatenate(part).astype(np.int32) for part in zip(*levels)),
        )

    def to_bytes(self) -> bytes:
        """Serialize as byte planes. Values shrink with the cell size, so the high-order planes compress very well."""
        header = np.array([self.height, len(self.weights), *self.weights], "<i8")
        values = np.stack([self.rows, self.columns, self.drops], axis=1).astype("<i4")
        return zstandard.compress(
            header.tobytes()
            + self.quadrants.tobytes()
            + values.view(np.uint8).T.tobytes(),
            1,
        )

    @staticmethod
    def from_bytes(serialized: bytes) -> K2Treap:
        data = zstandard.decompress(serialized)
        height, n_weights = np.frombuffer(data, "<i8", 2).tolist()
        planes = np.frombuffer(data, np.uint8, offset=8 * (2 + n_weights)).reshape(
            13, -1
        )
        return K2Treap(
            height,
            np.frombuffer(data, "<i8", n_weights, 16),
            planes[0],
            *planes[1:].T.copy().view("<i4").T,
        )


@dataclass(frozen=True)
class QueryBatch:
    """Query ``owner[i]`` weights row ``rows[i]`` by ``factors[i]``. ``owner`` is ascending and factors are positive."""

    owner: np.ndarray
    rows: np.ndarray
    factors: np.ndarray


# Path fields. A query row's path is either at a node, or has found a point in its row and only tracks that column.
_TERM, _NODE, _STEP, _COLUMN = range(4)
_FOLLOWING = -1
# Range fields. A range spans 2 ** _SHIFT columns starting at _FIRST, and has _COUNT paths starting at offset _PATHS.
_QUERY, _BOUND, _FIRST, _SHIFT, _PATHS, _COUNT = range(6)


class _TopKTraversal:
    """Top-k search state. Paths and ranges are columns of integer arrays, so each step is vectorized over queries."""

    def __init__(self, treap: K2Treap, queries: QueryBatch):
        self.treap, self.queries = treap, queries
        self.first_child = lengths_to_offsets(_POPCOUNT[treap.quadrants]) + 1
        self.paths = np.empty((4, 0), np.int32)
        self.used = 0

    def _new_ranges(
        self,
        paths: np.ndarray,
        range_idx: np.ndarray,
        first_column: np.ndarray,
        shift: np.ndarray,
    ) -> np.ndarray:
        """Store paths sorted by range and return their ranges, each upper-bounded by the sum over its paths."""
        if self.used + paths.shape[1] > self.paths.shape[1]:
            self.paths = np.hstack(
                [
                    self.paths[:, : self.used],
                    np.empty((4, self.used + paths.shape[1]), np.int32),
                ]
            )
        self.paths[:, self.used : self.used + paths.shape[1]] = paths
        offsets = run_offsets(range_idx)
        starts = offsets[:-1]
        range_ids = range_idx[offsets[:-1]]
        prefix_sums = lengths_to_offsets(
            self.queries.factors[paths[_TERM]] * self.treap.weights[paths[_STEP]]
        )
        query = self.queries.owner[paths[_TERM, starts]]
        path_starts = self.used + starts
        self.used += paths.shape[1]
        return np.stack(
            [
                query,
                np.diff(prefix_sums[offsets]),
                first_column[range_ids],
                shift[range_ids],
                path_starts,
                np.diff(offsets),
            ]
        )

    def roots(self) -> np.ndarray:
        query_ids = self.queries.owner
        paths = np.zeros((4, len(self.queries.owner)), np.int32)
        paths[_TERM], paths[_STEP] = (
            np.arange(len(query_ids)),
            len(self.treap.weights) - 1,
        )
        zeros = np.zeros(query_ids[-1] + 1, np.int64)
        return self._new_ranges(paths, query_ids, zeros, zeros + self.treap.height)

    def halves(self, ranges: np.ndarray) -> list[np.ndarray]:
        """Split the ranges into left and right halves, omitting halves that no path reaches."""
        treap = self.treap
        range_idx = offsets_to_row_indices(lengths_to_offsets(ranges[_COUNT]))
        term, node, rank, column = self.paths[
            :, concat_ranges(ranges[_PATHS], ranges[_COUNT])
        ]
        row = self.queries.rows[term]
        shift = ranges[_SHIFT][range_idx] - 1
        at_node = node != _FOLLOWING
        on_row = at_node & (treap.rows[node] == row & ((2 << shift) - 1))
        column = np.where(
            on_row, ranges[_FIRST][range_idx] + treap.columns[node], column
        )
        masks = treap.quadrants[node] * at_node
        row_bit = (row >> shift & 1) << 1
        has_point = on_row | ~at_node
        point_side = column >> shift & 1

        def build_half(side: int) -> np.ndarray:
            branch_mask = np.stack(
                [has_point & (point_side == side), masks >> (row_bit | side) & 1 == 1],
                axis=1,
            )
            branches = np.flatnonzero(branch_mask)
            path_idx = branches >> 1
            descend_idx = np.flatnonzero(branches & 1)
            paths = np.stack(
                [
                    term[path_idx],
                    np.full(len(path_idx), _FOLLOWING),
                    rank[path_idx],
                    column[path_idx],
                ],
                dtype=np.int32,
            )
            parent_idx = path_idx[descend_idx]
            child = (
                self.first_child[node[parent_idx]]
                + _POPCOUNT[
                    masks[parent_idx] & ((1 << (row_bit[parent_idx] | side)) - 1)
                ]
            )
            paths[_NODE, descend_idx] = child
            paths[_STEP, descend_idx] -= treap.drops[child]
            child_shift = ranges[_SHIFT] - 1
            return self._new_ranges(
                paths,
                range_idx[path_idx],
                ranges[_FIRST] + (side << child_shift),
                child_shift,
            )

        return [build_half(0), build_half(1)]


def top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` ``(query, score, id)`` columns by descending score; the smaller id wins ties."""
    ordered = candidates[:, np.lexsort((candidates[2], -candidates[1], candidates[0]))]
    return ordered[:, _positions_within_runs(ordered[0]) < k]


def update_score_thresholds(thresholds: np.ndarray, top_k: np.ndarray, k: int) -> None:
    """Raise the threshold of each query that has ``k`` results to its k-th score, in place."""
    kth_results = top_k[:, _positions_within_runs(top_k[0]) == k - 1]
    thresholds[kth_results[0]] = np.maximum(thresholds[kth_results[0]], kth_results[1])


def top_k_columns(
    treap: K2Treap, queries: QueryBatch, k: int, thresholds: np.ndarray
) -> np.ndarray:
    """Return each query's top ``k`` grid columns scoring at least its threshold, as in :func:`top_k_per_query`.

    In each iteration, every query expands the ``k`` ranges with the highest upper bounds. A single column's
    bound is its exact score, and ranges whose bound is below the current k-th score are pruned.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = thresholds.copy()
    if not len(queries.owner):
        return top_k
    traversal = _TopKTraversal(treap, queries)
    frontier = traversal.roots()
    while frontier.shape[1]:
        is_column = frontier[_SHIFT] == 0
        if (
            is_result := is_column & (frontier[_BOUND] >= thresholds[frontier[_QUERY]])
        ).any():
            top_k = top_k_per_query(np.hstack([top_k, frontier[:_SHIFT, is_result]]), k)
            update_score_thresholds(thresholds, top_k, k)
        active = np.flatnonzero(
            ~is_column & (frontier[_BOUND] >= thresholds[frontier[_QUERY]])
        )
        active = active[
            np.lexsort((-frontier[_BOUND, active], frontier[_QUERY, active]))
        ]
        should_expand = _positions_within_runs(frontier[_QUERY, active]) < k
        frontier = np.hstack(
            [
                frontier[:, active[~should_expand]],
                *traversal.halves(frontier[:, active[should_expand]]),
            ]
        )
    return top_k
