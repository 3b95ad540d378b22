"""Corpus vocabulary for modelling dictionary attacks, stored as a table and queried with joins."""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    left,
    length,
    log2,
    map_from_entries,
    struct,
    substring,
    xxhash64,
)

from daybars.llm.repeat_filter import DuplicateFilter
from daybars.llm.tasks import Batches, map_batches, iter_text_chunks
from daybars.llm.words import split_terms
from daybars.operators.skew import salted_join
from daybars.sources.scratch import Store

# A word is a sequence of 2 to MAX_WORD_LENGTH letters.
MAX_WORD_LENGTH = 48
# Words are indexed by a prefix of this length to narrow down the candidate word lengths.
PREFIX_LENGTH = 4
LOOKUPS_PER_TASK = 200_000


def count_words(
    texts: DataFrame, preprocess: Callable[[pa.Array], pa.Array], store: Store
) -> DataFrame:
    """Return each ``word`` found in multiple distinct texts after ``preprocess``, with its document frequency (``texts``).

    Duplicate texts count once. Only potential duplicates are shuffled for deduplication.
    """

    def count_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            terms = split_terms(preprocess(chunk["text"])).distinct()
            words = terms.vocabulary.cast(pa.string())
            doc_counts = np.bincount(terms.codes, minlength=len(words))
            yield pa.record_batch({"word": words, "texts": doc_counts}).filter(
                pc.utf8_is_alpha(words)
            )

    duplicate_filter = DuplicateFilter.of(
        store(texts.select(xxhash64("text").alias("hash"))), col("hash")
    )
    flagged = duplicate_filter.probe(texts.select("text"), xxhash64("text"))
    deduplicated = flagged.filter("not maybe_repeated").union(
        flagged.filter("maybe_repeated").distinct()
    )
    partial_counts = map_batches(
        deduplicated.select("text"), count_partition, "word string, texts long"
    )
    totals = (
        partial_counts.filter(length("word").between(2, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
    )
    return store(totals.filter("texts > 1"))


def extract_candidate_substrings(strings: Iterable[str]) -> list[str]:
    """Return the distinct letter sequences at every possible word start, truncated to ``MAX_WORD_LENGTH``."""
    letter_runs = (
        run for string in strings for run in re.findall(r"[^\W\d_]{2,}", string)
    )
    return [
        *{
            run[start : start + MAX_WORD_LENGTH]
            for run in letter_runs
            for start in range(len(run) - 1)
        }
    ]


def match_prefix_words(
    substrings: DataFrame, vocabulary: DataFrame, store: Store
) -> DataFrame:
    """Return a ``words`` map per ``row_no``, from each word that prefixes any of its ``letters`` to its cost in bits.

    The cost is -log2 of the word's relative frequency, an upper bound on log2 of its frequency rank.
    """
    prefix_index = vocabulary.groupBy(substring("word", 1, PREFIX_LENGTH).alias("head"))
    prefix_index = prefix_index.agg(collect_set(length("word")).alias("lengths"))
    prefixes = array_distinct(
        array(*(substring("letters", 1, size) for size in range(2, PREFIX_LENGTH + 1)))
    )
    prefix_matches = salted_join(
        substrings.withColumn("head", explode(prefixes)),
        prefix_index,
        ["head"],
        "row_no",
        LOOKUPS_PER_TASK,
    )
    candidates = prefix_matches.withColumn("length", explode("lengths")).filter(
        col("length") <= length("letters")
    )
    candidates = store(
        candidates.select("row_no", left("letters", "length").alias("word")).distinct()
    )
    bits = log2(vocabulary.agg(F.sum("texts")).scalar() / col("texts"))
    word_matches = salted_join(
        candidates, vocabulary, ["word"], "row_no", LOOKUPS_PER_TASK
    ).withColumn("bits", bits)
    return word_matches.groupBy("row_no").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words")
    )
