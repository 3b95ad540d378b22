"""Final levels of the metric-space similarity join, for regions small enough to fit in one task."""

from fractions import Fraction

import numpy as np

from daybars.llm.words import lengths_to_offsets, sum_segments

NUM_PIVOTS = 8
# Split a region only if its cells need at most this fraction of its pairwise comparisons.
MAX_SPLIT_COST_RATIO = 0.6
# Widens distance bounds to cover floating-point error. Matches are verified in exact integer arithmetic.
EPSILON = 1e-9
# Bitmap bits per shingle by which two matching sets of average size may differ.
BITS_PER_DIFFERENCE = 6


class Region:
    """Jaccard self-join that merges ``labels`` in place into connected components. All sets must be non-empty."""

    def __init__(
        self, sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
    ) -> None:
        self.labels = labels
        self.threshold = threshold
        self.radius = 1 - float(threshold) + EPSILON
        self.sizes = np.array([*map(len, sets)])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Shingles that occur in only one set cannot contribute to an intersection.
        is_shared = doc_freqs[shingle_ids] > 1
        self.shared_sizes = sum_segments(is_shared, lengths_to_offsets(self.sizes))
        self.shared = np.split(
            shingle_ids[is_shared], np.cumsum(self.shared_sizes)[:-1]
        )
        self.in_pivot = np.zeros(len(doc_freqs), bool)

    def connect(self) -> np.ndarray:
        """Run the join and return the component labels. Sets with too few shared shingles to match are skipped."""
        self._join(np.flatnonzero(self._reaches(self.shared_sizes, self.sizes)))
        return self.labels

    def _join(self, members: np.ndarray) -> None:
        pivot_distances = []
        for i, pivot in enumerate(members[:NUM_PIVOTS], 1):
            if (self.labels[members[i:]] == self.labels[pivot]).all():
                return
            pivot_distances.append(self._measure(pivot, members[i:])[NUM_PIVOTS - i :])
        # The pivots have been compared with every member, so exclude them from further comparisons.
        if len(remaining := members[NUM_PIVOTS:]) < 2:
            return
        distances = np.column_stack(pivot_distances)
        cells = assign_voronoi_cells(distances, self.radius)
        if (
            np.square(cells.sum(axis=0)).sum()
            <= MAX_SPLIT_COST_RATIO * len(remaining) ** 2
        ):
            for cell in cells.T:
                self._join(remaining[cell])
        else:
            self._scan(remaining, distances)

    def _scan(self, members: np.ndarray, pivot_distances: np.ndarray) -> None:
        """Compare pairs that are not yet connected and that pass the bitmap, size and pivot filters."""
        bitmaps = self._parities(members)
        sizes = self.sizes[members]
        shared_sizes = self.shared_sizes[members]
        for i, member in enumerate(members[:-1]):
            tail = slice(i + 1, None)
            hamming = np.bitwise_count(bitmaps[:, tail] ^ bitmaps[:, i, None]).sum(
                axis=0, dtype=np.int64
            )
            min_difference = np.maximum(
                hamming, np.abs(shared_sizes[tail] - shared_sizes[i])
            )
            max_overlap = (shared_sizes[tail] + shared_sizes[i] - min_difference) // 2
            candidates = tail.start + np.flatnonzero(
                self._reaches(max_overlap, sizes[tail] + sizes[i] - max_overlap)
            )
            candidates = candidates[
                self.labels[members[candidates]] != self.labels[member]
            ]
            candidates = candidates[
                (
                    np.abs(pivot_distances[candidates] - pivot_distances[i])
                    <= self.radius
                ).all(axis=1)
            ]
            if len(candidates):
                self._measure(member, members[candidates])

    def _parities(self, members: np.ndarray) -> np.ndarray:
        """Build an XOR bitmap per member: a column of 64-bit words in which each shared shingle flips one bit.

        Common shingles cancel out, so Hamming distance is a lower bound on the size of the symmetric difference
        (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). Shared boilerplate therefore does not weaken the filter.
        """
        max_difference = (
            2 * self.radius / (2 - self.radius) * self.sizes[members].mean()
        )
        n_bits = 64 * (int(max_difference * BITS_PER_DIFFERENCE) // 64 + 1)
        parities = (
            np.bincount(self.shared[member] % n_bits, minlength=n_bits) % 2
            for member in members.tolist()
        )
        return np.column_stack(
            [np.packbits(parity).view(np.uint64) for parity in parities]
        )

    def _measure(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return Jaccard distances from ``member`` to ``candidates``, merging the components of any matches."""
        self.in_pivot[self.shared[member]] = True
        is_common = self.in_pivot[
            np.concatenate(
                [self.shared[candidate] for candidate in candidates.tolist()]
            )
        ]
        self.in_pivot[self.shared[member]] = False
        overlap = sum_segments(
            is_common, lengths_to_offsets(self.shared_sizes[candidates])
        )
        union = self.sizes[member] + self.sizes[candidates] - overlap
        if len(
            matched_labels := self.labels[candidates[self._reaches(overlap, union)]]
        ):
            labels_to_merge = np.append(matched_labels, self.labels[member])
            self.labels[np.isin(self.labels, labels_to_merge)] = labels_to_merge.min()
        return 1 - overlap / union

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a boolean (member, pivot) mask of Voronoi cell assignments.

    Each member is assigned to its nearest pivot. If it is within ``radius`` of a member of another cell, the
    triangle inequality puts it at most ``2 * radius`` farther from that cell's pivot than from its own.
    Members within that margin are replicated, always from the lower-indexed cell to the higher-indexed one.
    """
    within_margin = distances <= distances.min(axis=1, keepdims=True) + 2 * radius
    return within_margin & (
        np.arange(distances.shape[1]) >= distances.argmin(axis=1, keepdims=True)
    )
