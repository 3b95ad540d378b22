"""Word shingling and signature generation for set similarity joins with no false negatives."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybars.llm.words import (
    hash_ngrams,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words becomes a single shingle. A text with no words has no shingles.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            yield sorted_distinct(shingles[start : end - width + 1])
        else:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))


def compute_bin_signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return signatures such that two distinct sets with Jaccard similarity >= ``threshold`` share at least one.

    Such sets differ in at most d shingles, where d depends on the smaller set's size. If the hash range
    is partitioned into more than d bins, at most d bins differ, so the sets share one of their d + 1
    largest bins. A signature is a hash of one such bin. It combines several shingles from unrelated
    positions, so texts that only share a passage rarely collide.

    The bin count depends on the smaller set's size rounded up to a power of two, so a set just above
    a power of two also gets signatures for the size class below.
    """
    size = len(shingles)
    overlap_weight = threshold.numerator
    diff_weight = threshold.denominator - threshold.numerator
    min_match_size = -(-size * overlap_weight // threshold.denominator)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    signatures = [shingles[:0]]
    for exponent in range(
        (min_match_size - 1).bit_length(), (size - 1).bit_length() + 1
    ):
        if max_differences := min(size, 2**exponent) * diff_weight // overlap_weight:
            n_bins = (2**exponent * diff_weight // overlap_weight) * 5 // 4 + 1
            bin_starts = np.arange(n_bins, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_bins
            )
            offsets = np.append(np.searchsorted(shingles, bin_starts), size)
            top_bins = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
                : max_differences + 1
            ]
            signatures.append(
                prefix_sums[offsets[top_bins + 1]]
                - prefix_sums[offsets[top_bins]]
                + bin_starts[top_bins]
            )
    return np.concatenate(signatures)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert NumPy hash arrays to an Arrow list array for an ``array<long>`` column."""
    offsets = lengths_to_offsets([*map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    )
