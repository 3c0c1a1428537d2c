"""A k-d tree over count vectors with vectorized construction and batch queries.

Coordinates are unary-encoded, with one bit per plane `count >= level` near the data range. A bounding box is stored
as two bitmasks: the thresholds met by the entire box and those met by any part of it. The L1 distance from a point
to a box is then a popcount. Omitting distant planes can only underestimate distances, so no neighbours are missed.
"""

from collections.abc import Iterator

import numpy as np

from leadloom.llm.arrays import expand_ranges, sizes_to_offsets, slice_by_budget

QUERIES_PER_BATCH = 1024
PAIRS_PER_BATCH = 1 << 16


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into a column of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.ascontiguousarray(np.packbits(padded, axis=1).view(np.uint64).T)


class KdTree:
    """A k-d tree that splits each node on the plane dividing its points most evenly. Requires at least one point.

    A leaf holds up to `leaf_size` points, or any number of duplicates. If `tight` is true, nodes use minimum bounding
    boxes. Otherwise each box spans the region between its split planes, so every vector falls in exactly one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: float = 1, tight: bool = True):
        min_levels = np.maximum(points.min(axis=0), 1)
        self._axes, self._levels = expand_ranges(
            min_levels, points.max(axis=0) + 2 - min_levels
        )
        self._order = np.arange(len(points))
        point_bits = self._passes(points)
        layers = []
        num_nodes = 1
        starts = np.array([0])
        sizes = np.array([len(points)])
        low = np.zeros((1, len(self._axes)), bool)
        high = np.ones((1, len(self._axes)), bool)
        while len(starts):
            node_idx, positions = expand_ranges(starts, sizes)
            point_idx = self._order[positions]
            bit_counts = np.add.reduceat(
                point_bits[point_idx], sizes_to_offsets(sizes)[:-1], dtype=np.int32
            )
            split_planes = np.abs(
                2 * bit_counts - sizes[:, None].astype(np.int32)
            ).argmin(axis=1)
            right_sizes = bit_counts[np.arange(len(sizes)), split_planes]
            split_nodes = np.flatnonzero(
                (sizes > leaf_size) & (right_sizes > 0) & (right_sizes < sizes)
            )
            children = np.zeros(len(sizes), np.int64)
            children[split_nodes], num_nodes = num_nodes + 2 * np.arange(
                len(split_nodes)
            ), num_nodes + 2 * len(split_nodes)
            bounds = (
                (bit_counts == sizes[:, None], bit_counts > 0) if tight else (low, high)
            )
            layers.append((starts, sizes, children, *map(_pack_bits, bounds)))
            self._order[positions] = point_idx[
                np.argsort(
                    2 * node_idx + point_bits[point_idx, split_planes[node_idx]],
                    kind="stable",
                )
            ]
            starts = np.column_stack([starts, starts + sizes - right_sizes])[
                split_nodes
            ].ravel()
            sizes = np.column_stack([sizes - right_sizes, right_sizes])[
                split_nodes
            ].ravel()
            low = low[split_nodes].repeat(2, axis=0)
            high = high[split_nodes].repeat(2, axis=0)
            high[::2][np.arange(len(split_nodes)), split_planes[split_nodes]] = False
            low[1::2][np.arange(len(split_nodes)), split_planes[split_nodes]] = True
        self._starts, self._sizes, self._children, self._low, self._high = map(
            np.hstack, zip(*layers)
        )

    def _passes(self, points: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(points[:, self._axes] >= self._levels)

    def leaves_near(
        self, queries: np.ndarray, moves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs for leaf boxes within `moves` decrements and `moves` increments of a query.

        For vectors with equal sums, this is equivalent to an L1 distance of at most `2 * moves`.
        """
        packed_queries = _pack_bits(self._passes(queries))
        matches = [np.empty((2, 0), np.int64)]
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        while len(query_idx):
            surplus, deficit = np.zeros((2, len(query_idx)), np.uint32)
            for query_words, low, high in zip(packed_queries, self._low, self._high):
                query_bits = query_words.take(query_idx)
                surplus += np.bitwise_count(query_bits & ~high.take(node_idx))
                deficit += np.bitwise_count(low.take(node_idx) & ~query_bits)
            in_range = np.flatnonzero(np.maximum(surplus, deficit) <= moves)
            query_idx = query_idx.take(in_range)
            node_idx = node_idx.take(in_range)
            children = self._children.take(node_idx)
            leaf_positions = np.flatnonzero(children == 0)
            internal_positions = np.flatnonzero(children > 0)
            matches.append(
                [query_idx.take(leaf_positions), node_idx.take(leaf_positions)]
            )
            query_idx = np.tile(query_idx.take(internal_positions), 2)
            node_idx = np.add.outer([0, 1], children.take(internal_positions)).ravel()
        return tuple(np.hstack(matches))

    def points_near(
        self, queries: np.ndarray, moves: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield size-bounded batches of (query, point) index pairs for all points in leaves found by `leaves_near`."""
        for offset in range(0, len(queries), QUERIES_PER_BATCH):
            query_idx, leaf_idx = self.leaves_near(
                queries[offset : offset + QUERIES_PER_BATCH], moves
            )
            for batch in slice_by_budget(self._sizes[leaf_idx], PAIRS_PER_BATCH):
                pair_idx, positions = expand_ranges(
                    self._starts[leaf_idx[batch]], self._sizes[leaf_idx[batch]]
                )
                yield offset + query_idx[batch][pair_idx], self._order[positions]
