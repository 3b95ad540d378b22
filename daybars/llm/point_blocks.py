"""Nearest-centroid search over blocks of neighbouring integer points, with bounding-box pruning."""

from typing import NamedTuple, Self

import numpy as np


class Block(NamedTuple):
    """A group of points with their bounding box and componentwise sums."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray) -> Self:
        points_int64 = points.astype(np.int64)
        return cls(
            points,
            points_int64.min(axis=0),
            points_int64.max(axis=0),
            points_int64.sum(axis=0),
        )

    def shortlist(self, codebook: np.ndarray) -> np.ndarray:
        """Return the ascending indices of all centroids that could be nearest to a point in the bounding box.

        The pivot is the centroid with the smallest maximum distance to the box. Another centroid is pruned
        if its minimum distance exceeds that bound, or if the pivot is closer even at the corner most
        favourable to that centroid (Kanungo et al., 2002). Ties go to the lower index.
        """
        below = self.low - codebook
        above = codebook - self.high
        min_distances = _squared_lengths(np.maximum(np.maximum(below, above), 0))
        max_distances = _squared_lengths(np.minimum(below, above))
        pivot = max_distances.argmin()
        candidates = np.flatnonzero(min_distances <= max_distances[pivot])
        corners = np.where(codebook[candidates] > codebook[pivot], self.high, self.low)
        margin = _squared_lengths(corners - codebook[pivot]) - _squared_lengths(
            corners - codebook[candidates]
        )
        return candidates[(margin > 0) | ((margin == 0) & (candidates <= pivot))]

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        assignments = self._choose(codebook, self.shortlist(codebook))
        return assignments, _squared_lengths(self.points - codebook[assignments])

    def add_to(self, totals: np.ndarray, codebook: np.ndarray) -> None:
        """Accumulate each point into its nearest centroid's row of ``totals`` (component sums, then the count).

        If there is only one candidate centroid, use the precomputed sums instead of scanning the points.
        """
        candidates = self.shortlist(codebook)
        if len(candidates) == 1:
            totals[candidates[0]] += [*self.sums, len(self.points)]
        else:
            points_with_count = np.column_stack(
                [self.points, np.ones(len(self.points), np.int64)]
            )
            np.add.at(totals, self._choose(codebook, candidates), points_with_count)

    def _choose(self, codebook: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        centroids = codebook[candidates]
        # Omit the point's squared norm, which is the same for every centroid.
        return candidates[
            (
                _squared_lengths(centroids)
                - self.points.astype(np.int64) @ (2 * centroids).T
            ).argmin(axis=1)
        ]


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row as big-endian bytes. Coordinates must be below ``2 ** bits``.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.uint32, order="C")
    levels = range(bits - 1, -1, -1)
    for level in levels:
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            invert_mask = low_mask * (axis >> level & 1)
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [np.uint32((1 << level) - 1) * (axes[-1] >> level & 1) for level in levels]
    )
    interleaved_bits = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in levels]
    )
    return np.packbits(np.ascontiguousarray(interleaved_bits.T), axis=1)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
