"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size always contributes one copy of each document. For the
remaining 0.4, its documents are ranked by random odds divided by their inclusion odds, and selected in
that order until the sample reaches its fixed size. Sample sizes and targets are both measured in words,
so a source misses its target by at most half a document, counting tied rows as one document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybars.llm.words import WORD_PATTERN
from daybars.operators.ordering import with_row_number
from daybars.operators.skew import skew_aware_lookup_join
from daybars.sources.scratch import materialize

RANDOM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a table of ``source`` and ``weight``, where unlisted sources have zero weight,
    or a sequence cycled over the sources in code-point order, nulls last. The total target is ``volume``
    times the corpus size. Each source is capped at ``max_copies`` times its own size, and any excess is
    redistributed by weight.

    Inclusion odds are inversely proportional to document size to the power ``length_tilt``, which spreads
    a partial pass over more documents. At 0, all documents in a source are equally likely to be sampled.
    """

    weights: DataFrame | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    length_tilt: float = 0.25
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row of ``docs``.

    Sizes are word counts of the untruncated text. A null or empty text has size 0 and is sampled like a
    one-word text. Null is treated as a regular source. Random draws depend only on the seed, the id
    (which may be null) and the text, so reruns are deterministic. Duplicate rows tie and are included or
    excluded together, so many duplicates can push a source over its target. Empty input returns no
    rows, and only ``doc_id``, ``text`` and ``source`` are read.
    """
    doc_stats = _measure(docs, config)
    with_quotas = _with_quota(doc_stats, _compute_quotas(doc_stats, config))
    copies = _copy_count(col("doc.size"), col("doc.draw"), config).alias("copies")
    return with_quotas.select(
        "doc.doc_id",
        "doc.source",
        "doc.size",
        "quota.source_size",
        "quota.target",
        copies,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``plan_mix`` copy count, preserving all columns.

    The copy count depends only on the row and its source's quota, so texts are shuffled only if there
    are too many sources to broadcast. Even then, texts from large sources are not shuffled.
    """
    with_quotas = _with_quota(docs, _compute_quotas(_measure(docs, config), config))
    copies = _copy_count(
        _word_count(col("doc.text")),
        _uniform_draw(col("doc.doc_id"), col("doc.text"), config),
        config,
    )
    return with_quotas.select("doc.*", explode(array_repeat(lit(0), copies))).select(
        "doc.*"
    )


def with_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``."""
    sources = materialize(_with_weights(source_sizes, config.weights), "source-weights")
    cap = col("source_size") * float(config.max_copies)
    weight = col("weight")
    # Water-filling: the level (words per unit of weight) only rises, and each rise caps at least one more source.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _with_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weight_lookup = weights.groupBy(col("source").alias("listed")).agg(
            F.max("weight").alias("weight")
        )
        joined = source_sizes.join(
            weight_lookup, col("source").eqNullSafe(col("listed")), "left"
        ).drop("listed")
        return joined.withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    weight_index = (col("row_no") % len(weights)).cast("int")
    numbered = with_row_number(source_sizes.orderBy(asc_nulls_last("source")))
    return numbered.withColumn(
        "weight", get(lit([*map(float, weights)]), weight_index)
    ).drop("row_no")


def _measure(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = _word_count(col("text"))
    draw = _uniform_draw(col("doc_id"), col("text"), config)
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), draw.alias("draw")),
        "document-sizes",
    )


def _compute_quotas(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full copy count (``whole``) and extra-copy rank cutoff (``last_rank``)."""
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = with_source_targets(source_sizes, config).withColumns(
        {
            "whole": full_copies,
            "sample_size": col("target") - full_copies * col("source_size"),
        }
    )
    rank = _sampling_rank(col("doc.size"), col("doc.draw"), config).alias("rank")
    ranked = _with_quota(doc_stats, quotas.filter("sample_size > 0"))
    cutoffs = _find_rank_cutoffs(
        ranked.select(
            "doc.source", "size", "documents", "source_size", "sample_size", rank
        )
    )
    cutoffs = cutoffs.withColumnRenamed("source", "cut_source")
    return materialize(
        quotas.join(cutoffs, col("source").eqNullSafe(col("cut_source")), "left"),
        "source-quotas",
    )


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to ``sample_size``.

    To avoid sorting an entire source, its n ranks are grouped into a histogram of about sqrt(n) buckets.
    Only the documents in the bucket that contains the cutoff are sorted.
    """
    normalized_odds = col("rank") * try_divide(
        "sample_size", col("source_size") - col("sample_size")
    )
    bucket = floor((1 - 1 / (1 + normalized_odds)) * sqrt("documents"))
    bucketed = ranked.withColumn("cell", struct("source", bucket.alias("number")))
    histogram = bucketed.groupBy("cell", "sample_size").agg(
        F.sum("size").alias("words"), F.max("rank").alias("top")
    )
    preceding = (
        Window.partitionBy("cell.source")
        .orderBy("cell.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = col("sample_size") - coalesce(
        F.sum("words").over(preceding), lit(0)
    )
    cutoff_buckets = histogram.select(
        "cell",
        "words",
        remaining_words.alias("missing"),
        F.max("top").over(preceding).alias("rank_before"),
    ).filter("missing > 0 and missing <= words")

    rank_groups = bucketed.join(cutoff_buckets, "cell").groupBy(
        "source", "missing", "rank_before", "rank"
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        - col("words") / 2
    )
    flagged = rank_groups.agg(F.sum("size").alias("words")).withColumn(
        "taken", midpoint <= col("missing")
    )
    last_rank = F.max(when(col("taken"), col("rank")).otherwise(col("rank_before")))
    return flagged.groupBy("source").agg(last_rank.alias("last_rank"))


def _with_quota(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    join_condition = col("doc.source").eqNullSafe(col("quota.source"))
    return skew_aware_lookup_join(
        docs.alias("doc"), quotas.alias("quota"), join_condition, "documents"
    )


def _copy_count(size: Column, draw: Column, config: MixConfig) -> Column:
    is_sampled = _sampling_rank(size, draw, config) <= col("quota.last_rank")
    return (col("quota.whole") + when(is_sampled, 1).otherwise(0)).cast("int")


def _sampling_rank(size: Column, draw: Column, config: MixConfig) -> Column:
    sample_size = col("quota.sample_size")
    source_size = col("quota.source_size")
    inverse_size_ratio = source_size / col("quota.documents") / greatest(size, lit(1))
    inclusion_odds = try_divide(sample_size, source_size - sample_size) * F.pow(
        inverse_size_ratio, lit(config.length_tilt)
    )
    return try_divide(draw / (1 - draw), inclusion_odds)


def _word_count(text: Column) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def _uniform_draw(doc_id: Column, text: Column, config: MixConfig) -> Column:
    bits = shiftrightunsigned(
        xxhash64(lit(config.seed), doc_id, text), 64 - RANDOM_BITS
    )
    return (bits + 0.5) / 2.0**RANDOM_BITS
