"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of k edits is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece unchanged. Pieces are looked up by hash at every position of every text,
and the candidate spans around the hits are verified with the bit-parallel edit distance of Myers (1999).
Any k + 1 non-overlapping pieces work, so they are chosen to avoid n-grams shared by many items.

Edit distance is measured in terms, ignoring case, punctuation and spacing; see ``words.split_terms``.
The benchmark is broadcast in blocks of bounded size. Only matches are persisted between blocks.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from daybars.llm.tasks import map_text, sanitize_text
from daybars.llm.words import Words, hash_ngrams, split_terms
from daybars.operators.skew import broadcast_if_small
from daybars.sources.scratch import materialize, temporary_tables

ERROR_RATE = 0.2
BLOCK_BYTES = 8 * 2**20
# Maximum terms in a lookup key. Longer pieces are looked up by prefix, which cannot miss a match.
KEY_TERMS = 5
PREFILTER_BITS = 22
# An n-gram that occurs more often than this in a block would produce too many candidates to verify.
COMMON_USES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and its ``matches`` in ``benchmark`` (``item_id``, ``text``) for each row of ``docs``.

    An item of n terms matches if some span of the text is within ``floor(error_rate * n)`` edits of
    it. Each match holds the minimum ``distance``, the ``item_id``, and ``end_term``, the exclusive end
    offset in terms of the first span at that distance. Matches are sorted by ascending distance.

    Texts are never truncated. Null or empty texts and items without terms match nothing. Duplicate rows
    and null ids are preserved. Duplicate items are reported once, and a null ``item_id`` is reported as null.
    Empty ``docs`` yields no rows, and an empty benchmark yields no matches. Other columns are not read.
    """
    earlier_matches, matches = _search_benchmark_blocks(
        docs, benchmark, error_rate, block_bytes
    )
    results = docs.select(
        "doc_id", _digest("text").alias("digest"), matches.alias("matches")
    )
    if earlier_matches is not None:
        all_matches = flatten(array_compact(array("matches", "earlier")))
        results = results.join(earlier_matches, "digest", "left").withColumn(
            "matches", all_matches
        )
    return results.select("doc_id", sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark match, keeping all columns. Matching uses only the text."""
    earlier_matches, matches = _search_benchmark_blocks(
        docs, benchmark, error_rate, block_bytes
    )
    if earlier_matches is not None:
        matched_digests = broadcast_if_small(
            earlier_matches.select("digest"), earlier_matches
        ).alias("found")
        docs = docs.alias("doc").join(
            matched_digests, _digest("doc.text") == col("found.digest"), "left_anti"
        )
    return docs.filter(size(matches) == 0)


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, block_bytes: int
) -> tuple[DataFrame | None, Column]:
    """Return the ``earlier`` blocks' matches by text ``digest`` and a column expression for the last block's.

    The DataFrame is None if there is only one block. Each earlier block is searched and its broadcast
    destroyed before the next is built, so only one is held at a time.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // block_bytes + 1
    return_type = (
        f"array<struct<distance: int, item_id: {items.dtypes[0][1]}, end_term: long>>"
    )
    match_dfs = []
    with temporary_tables(docs.sparkSession, "block-matches") as store:
        for block in reversed(range(num_blocks)):
            table = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
            ).toArrow()
            index = PieceIndex(
                table["item_id"].to_pylist(), table["text"].combine_chunks(), error_rate
            )
            index_bc = docs.sparkSession.sparkContext.broadcast(index)
            matches = map_text(
                "text",
                lambda texts, index_bc=index_bc: index_bc.value.search(texts),
                return_type,
            )
            if block:
                match_dfs.append(
                    store(
                        docs.select(_digest("text"), explode(matches))
                        .toDF("digest", "match")
                        .distinct()
                    )
                )
                index_bc.destroy()
        if not match_dfs:
            return None, matches
        by_digest = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(collect_list("match").alias("earlier"))
        )
        return materialize(by_digest, "matches"), matches


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


class PieceIndex:
    """Index of the pieces in one block of benchmark items, keyed by length and hash."""

    def __init__(self, item_ids: list, texts: pa.Array, error_rate: float) -> None:
        terms = split_terms(texts)
        self.item_ids = item_ids
        self.terms = terms.hashes()
        self.offsets = terms.offsets
        self.budgets = (terms.counts * error_rate + 1e-9).astype(np.int64)
        is_common = {
            width: _flag_common_ngrams(hash_ngrams(self.terms, width))
            for width in range(1, KEY_TERMS + 1)
        }
        pieces = defaultdict(list)
        for item in np.flatnonzero(terms.counts).tolist():
            item_start, item_end = self.offsets[item : item + 2].tolist()
            for start, width in _choose_pieces(
                item_start, item_end, int(self.budgets[item]) + 1, is_common
            ):
                pieces[width].append((item, start - item_start))

        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.sieve = np.zeros(2**PREFILTER_BITS, bool)
        for width, entries in pieces.items():
            postings = np.array(entries)
            keys = hash_ngrams(self.terms, width)[
                self.offsets[postings[:, 0]] + postings[:, 1]
            ]
            self.tables[width] = np.sort(keys), postings[np.argsort(keys)]
            self.sieve[_prefilter_slots(keys)] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return a list per text with one ``(distance, item_id, end_term)`` for each matching item."""
        terms = split_terms(texts)
        hashes = terms.hashes()
        matches = [[] for _ in range(len(texts))]
        for (doc, item), starts in self._hits(terms, hashes).items():
            pattern = self.terms[self.offsets[item] : self.offsets[item + 1]].tolist()
            doc_terms = hashes[terms.offsets[doc] : terms.offsets[doc + 1]]
            max_edits = int(self.budgets[item])
            verified = []
            for span_start, span_end in _merge_candidate_spans(
                starts, len(pattern), max_edits
            ):
                span = doc_terms[span_start:span_end].tolist()
                # Lower bound: each pattern term missing from the span costs at least one edit.
                if len(set(pattern).difference(span)) <= max_edits:
                    distance, end = find_best_match(pattern, span)
                    verified.append((distance, span_start + end))
            distance, end = min(verified, default=(max_edits + 1, 0))
            if distance <= max_edits:
                matches[doc].append((distance, self.item_ids[item], end))
        return matches

    def _hits(
        self, terms: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per (text, item), assuming no edits before the matched piece."""
        hits = defaultdict(set)
        for width, (keys, postings) in self.tables.items():
            ngrams = hash_ngrams(hashes, width)
            positions = np.flatnonzero(self.sieve[_prefilter_slots(ngrams)])
            lows, highs = (
                np.searchsorted(keys, ngrams[positions], side)
                for side in ("left", "right")
            )
            docs = np.searchsorted(terms.offsets, positions, "right") - 1
            key_matches = np.column_stack(
                [docs, positions - terms.offsets[docs], lows, highs]
            )[highs > lows]
            for doc, position, low, high in key_matches.tolist():
                for item, start in postings[low:high].tolist():
                    hits[doc, item].add(position - start)
        return hits


def find_best_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from a non-empty pattern to any text span, and its earliest end offset.

    One column of the distance matrix is stored as two bit vectors marking the positive and negative
    vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best


def _choose_pieces(
    first: int, end: int, count: int, is_common: dict[int, bytes]
) -> list[tuple[int, int]]:
    """Return the start and width of ``count`` non-overlapping pieces in ``[first, end)``.

    Use an even split unless it yields a common n-gram. In that case, use the largest width with enough
    uncommon n-grams, falling back to the even split if there is no such width.
    """
    boundaries = [first + (end - first) * i // count for i in range(count + 1)]
    even_pieces = [
        (start, min(next_start - start, KEY_TERMS))
        for start, next_start in pairwise(boundaries)
    ]
    if not any(is_common[width][start] for start, width in even_pieces):
        return even_pieces
    for width in range(KEY_TERMS, 0, -1):
        starts = []
        for start in range(first, end - width + 1):
            if not is_common[width][start] and (
                not starts or start >= starts[-1] + width
            ):
                starts.append(start)
        if len(starts) >= count:
            return [(start, width) for start in starts[-count:]]
    return even_pieces


def _flag_common_ngrams(ngrams: np.ndarray) -> bytes:
    _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    return (counts > COMMON_USES)[inverse].tobytes()


def _merge_candidate_spans(
    starts: Iterable[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans an item could cover from these starts, merging overlaps to avoid rescanning text."""
    sorted_starts = sorted(starts)
    span_start = sorted_starts[0]
    for start, next_start in zip(
        sorted_starts, [*sorted_starts[1:], None], strict=True
    ):
        if next_start is None or next_start - max_edits > start + length + max_edits:
            yield max(span_start - max_edits, 0), start + length + max_edits
            span_start = next_start


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)
