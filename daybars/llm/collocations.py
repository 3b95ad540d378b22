"""Collocation mining: find phrases in each language whose words rarely occur apart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from daybars.llm.phrase_counts import frequent_phrases
from daybars.operators.ordering import with_row_number
from daybars.operators.skew import skew_aware_lookup_join
from daybars.sources.scratch import materialize

# Scores are Dice coefficients in millionths.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    per_language: int = 2_000,
) -> DataFrame:
    """Return the top phrases per ``lang`` with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    Each split of a ``phrase`` is scored with the Dice coefficient, ``2 * uses / (left_uses + right_uses)``,
    rounded down to millionths. The lowest-scoring split (``cut``) determines the phrase's ``score``,
    with ties going to the leftmost split. A phrase is dropped if a single longer phrase accounts for
    at least ``subsumption_percent`` of its occurrences. ``rank`` starts at 1 and orders by descending
    ``score`` and ``uses``, then by the phrase's bytes. ``words`` is the language's total word count.

    Texts are never truncated. See ``frequent_phrases`` for tokenization and the handling of nulls,
    duplicate rows, empty tables and extra columns.
    """
    frequent = frequent_phrases(docs, min_count, max_words)
    candidates = frequent.filter(col("phrase").contains(" "))
    scored = _with_weakest_split(
        _drop_subsumed_phrases(candidates, subsumption_percent), frequent
    )
    ranked = _rank_phrases(
        scored,
        frequent.filter(col("phrase") == "").select("lang", col("uses").alias("words")),
    )
    return ranked.filter(col("rank") <= per_language).select(
        "lang",
        "rank",
        "phrase",
        "uses",
        "cut",
        "left_uses",
        "right_uses",
        "words",
        "score",
    )


def _rank_phrases(scored: DataFrame, language_totals: DataFrame) -> DataFrame:
    """Add a per-language ``rank`` and the language totals. Uses a distributed sort to avoid a single-task bottleneck."""
    numbered = with_row_number(
        scored.orderBy("lang", desc("score"), desc("uses"), "phrase")
    )
    row_ranges = numbered.groupBy("lang").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("phrases")
    )
    joined = skew_aware_lookup_join(
        numbered,
        materialize(row_ranges.join(language_totals, "lang"), "languages"),
        "lang",
        "phrases",
    )
    return joined.withColumn("rank", col("row_no") - col("first_row") + 1)


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions suffices, as longer ones are no more frequent."""
    subphrases = array(
        _first_words(_phrase_length() - 1), _last_words(_phrase_length() - 1)
    )
    extensions = candidates.select("lang", explode(subphrases).alias("phrase"), "uses")
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("uses").alias("longer_uses")
    )
    is_subsumed = (
        _to_decimal("longer_uses") * 100 >= _to_decimal("uses") * subsumption_percent
    )
    return (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("longer_uses")
    )


def _with_weakest_split(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split. Join keys are hashed so frequent parts of any length can be broadcast."""

    def build_join_key(phrase_col: str) -> Column:
        return unhex(sha2(concat_ws("\n", phrase_col, "lang"), 256)).alias("key")

    split_index = col("cut")
    group_cols = ("lang", "phrase", "uses")
    splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), _phrase_length() - 1))
    )
    both_parts = array(
        _first_words(split_index), _last_words(_phrase_length() - split_index)
    )
    parts = splits.select("*", posexplode(both_parts).alias("side", "part"))
    # A more frequent part can appear in more candidates, so its count is a proxy for join skew.
    count_lookup = materialize(
        frequent.select(build_join_key("phrase"), col("uses").alias("part_uses")),
        "phrase-uses",
    )
    part_counts = skew_aware_lookup_join(
        parts.select(*group_cols, "cut", "side", build_join_key("part")),
        count_lookup,
        "key",
        "part_uses",
    )

    side_counts = (
        F.max(when(col("side") == side, col("part_uses"))) for side in (0, 1)
    )
    split_counts = (
        part_counts.groupBy(*group_cols, "cut")
        .agg(*side_counts)
        .toDF(*group_cols, "cut", "left_uses", "right_uses")
    )
    score = call_function(
        "div",
        _to_decimal("uses") * 2 * SCORE_SCALE,
        _to_decimal("left_uses") + _to_decimal("right_uses"),
    )
    weakest_split = F.min(
        struct(score.alias("score"), "cut", "left_uses", "right_uses")
    )
    return (
        split_counts.groupBy(*group_cols)
        .agg(weakest_split.alias("weakest"))
        .select(*group_cols, "weakest.*")
    )


def _phrase_length() -> Column:
    return size(split("phrase", " "))


def _first_words(count: Column) -> Column:
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _last_words(count: Column) -> Column:
    return _first_words(-count)


def _to_decimal(count: str) -> Column:
    return col(count).cast("decimal(19, 0)")
