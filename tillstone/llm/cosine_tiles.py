"""Tiled cosine similarity search between two sets of vectors, with early pruning.

In a PCA basis, the leading dimensions account for most of a dot product. By Cauchy-Schwarz, the
remaining dimensions add at most the product of the two suffix norms. A tile's dot products are
therefore accumulated a few dimensions at a time, and rows and columns are pruned once none of their
pairs can reach the threshold. The remaining candidates are verified in double precision on the
unrotated vectors.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_TILE_ROWS = 512
_LEADING_DIMENSIONS = 16


class Vectors:
    """Finite, non-zero vectors, prepared for comparison in the orthonormal ``basis``.

    Each matrix in ``steps`` holds a slice of the dimensions, then the suffix norms from the end and
    from the start of that slice.
    """

    def __init__(self, values: np.ndarray, basis: np.ndarray) -> None:
        self.exact = rescale(values)
        self.norms = np.linalg.norm(self.exact, axis=1)
        rotated = (self.exact / self.norms[:, None] @ basis).astype(np.float32)
        boundaries = [0, min(_LEADING_DIMENSIONS, len(basis))]
        while boundaries[-1] < len(basis):
            boundaries.append(min(2 * boundaries[-1], len(basis)))
        suffix_norms = {
            stop: np.linalg.norm(rotated[:, stop:], axis=1) for stop in boundaries
        }
        self.steps = [
            np.column_stack(
                [rotated[:, start:stop], suffix_norms[stop], suffix_norms[start]]
            )
            for start, stop in pairwise(boundaries)
        ]

    def tiles(self) -> list[np.ndarray]:
        return np.split(
            np.arange(len(self.exact)), range(_TILE_ROWS, len(self.exact), _TILE_ROWS)
        )


def rescale(values: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that its squares cannot overflow."""
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values.astype(np.float64), -exponents)


def find_similar_pairs(
    left: Vectors, right: Vectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row indices of pairs with cosine similarity of at least ``threshold``.

    When a set is compared with itself, each pair of distinct rows is yielded once.
    """
    right_tiles = right.tiles()
    for tile_index, left_tile in enumerate(left.tiles()):
        for right_tile in right_tiles[tile_index if left is right else 0 :]:
            rows, columns = prune_candidates(
                left, left_tile, right, right_tile, threshold
            )
            if not len(rows):
                continue
            dot_products = left.exact[rows] @ right.exact[columns].T
            is_similar = (
                dot_products / np.outer(left.norms[rows], right.norms[columns])
                >= threshold
            )
            if left is right:
                is_similar &= rows[:, None] < columns
            row_indices, column_indices = np.nonzero(is_similar)
            yield rows[row_indices], columns[column_indices]


def prune_candidates(
    left: Vectors,
    rows: np.ndarray,
    right: Vectors,
    columns: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` and ``columns`` of a tile that the cosine upper bound cannot rule out.

    Each pair's bound starts at 1. In a single matrix product, each step adds the partial dot
    product of its dimensions and replaces the previous product of suffix norms with the new one.
    """
    # The bound is computed in single precision, so allow for the worst-case rounding error.
    tolerance = (
        4 * (left.exact.shape[1] + 4 * len(left.steps)) * np.finfo(np.float32).eps
    )
    min_delta = np.float32(threshold - 1 - tolerance)
    previous_delta = None
    for left_step, right_step in zip(left.steps, right.steps):
        factors = right_step.take(columns, axis=0)
        factors[:, -1] *= -1
        delta = left_step.take(rows, axis=0) @ factors.T
        if previous_delta is not None:
            delta += previous_delta
        row_mask = delta.max(axis=1) >= min_delta
        rows, delta = rows[row_mask], delta[row_mask]
        column_mask = (delta >= min_delta).any(axis=0)
        columns = columns[column_mask]
        previous_delta = delta[:, column_mask]
        if not len(rows):
            break
    return rows, columns
