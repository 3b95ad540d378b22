"""Exact deduplication with a Bloom prefilter, using only DataFrame functions.

Every text is read and hashed once. The first pass over the hashes builds a Bloom filter of candidate
duplicates. The second pass shuffles only the rows that match the filter and groups them by their
full SHA-256; all other rows are known to be unique and skip the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    xxhash64,
)

from daybars.llm.groups import with_group_aggregates
from daybars.llm.repeat_filter import MAX_FILTER_WORDS, DuplicateFilter
from daybars.sources.scratch import materialize

# Any run of ASCII whitespace other than a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def mark_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are compared in full after collapsing each run of ASCII whitespace to one space, with null
    treated as empty. The smallest ``doc_id`` in each group is kept. Duplicate rows all count towards
    ``group_size`` and share the same ``kept`` flag. A null id is kept only if its group has no non-null id.
    Empty input yields no rows, and columns other than ``doc_id`` and ``text`` are not read.

    At most ``max_filter_words`` filter words are broadcast. A filter that is too small for the number of
    duplicate texts increases the shuffle size but does not affect the result.
    """
    normalised = regexp_replace(
        coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    digest = sha2(normalised, 256).alias("text_sha256")
    row_no = monotonically_increasing_id().alias("row_no")
    digests = materialize(docs.select("doc_id", digest, row_no), "text-digests")
    flagged = flag_duplicate_candidates(digests, max_filter_words)

    unique = flagged.filter("not maybe_repeated").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    grouped = with_group_aggregates(
        flagged.filter("maybe_repeated"),
        "text_sha256",
        "row_no",
        keep_id=(F.min, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return grouped.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def flag_duplicate_candidates(
    digests: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Add ``maybe_repeated``, which is true for every duplicate ``text_sha256`` and a few false positives."""
    fingerprint = xxhash64("text_sha256")
    return DuplicateFilter.of(digests, fingerprint, max_filter_words).probe(
        digests, fingerprint
    )
