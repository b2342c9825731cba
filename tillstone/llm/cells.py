"""Locality-sensitive hashing (LSH) of vectors into cells, so similar ones nearly always share one.

A cell is a hash bucket defined by a few random hyperplanes. One hyperplane separates two vectors
with probability angle / pi (Charikar, 2002), so several independent hash tables are used.
"""

from math import acos, ceil, log, log2, pi

import numpy as np

from tillstone.llm.cosine_tiles import rescale

_ROWS_PER_CELL = 512


class CellPartitioner:
    """Random-hyperplane hash tables sized for ``count`` vectors.

    A pair with similarity ``cosine`` shares no cell with probability at most ``miss_rate``.
    With a miss rate of 0 there is a single cell, which holds every vector.
    """

    def __init__(
        self, length: int, count: int, cosine: float, miss_rate: float
    ) -> None:
        n_planes = ceil(log2(max(1, count / _ROWS_PER_CELL))) if miss_rate else 0
        table_miss_rate = 1 - (1 - acos(cosine) / pi) ** n_planes
        n_tables = ceil(log(miss_rate) / log(table_miss_rate)) if table_miss_rate else 1
        self._normals = np.random.default_rng(0).normal(
            size=(n_tables, length, n_planes)
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table. Later tables have larger cell ids."""
        n_tables, _, n_planes = self._normals.shape
        hashes = [
            (vectors @ normals > 0) @ (1 << np.arange(n_planes))
            for normals in self._normals
        ]
        return (np.arange(n_tables) << n_planes) + np.column_stack(hashes)

    def meet_first_in(
        self,
        cell: int,
        vectors: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that share no earlier cell, so each is counted only once."""
        is_first = np.ones(len(left_rows), bool)
        table_index = cell >> self._normals.shape[2]
        if table_index and len(left_rows):
            rows, inverse = np.unique(
                np.append(left_rows, right_rows), return_inverse=True
            )
            for earlier_cells in self.of(rescale(vectors[rows])).T[:table_index]:
                is_first &= np.not_equal(*earlier_cells[inverse].reshape(2, -1))
        return is_first
