"""Detect speculative themes: stocks in the same industry that repeatedly close limit-up on the same days.

This is an exact set-similarity join. With few days and many symbols, a self-join on the day would
be quadratic. Instead, two sets are compared only if they share a signature: a combination of days
chosen so that linked sets are guaranteed to have one in common.

* Prefix filtering: days are sorted by ascending frequency. If two sets share at least ``n`` days,
  their first ``g`` shared days lie within the first ``size - n + g`` days of each.
* Pigeonhole principle: days are hashed into ``c`` classes. Among ``g = c * (k - 1) + 1`` shared
  days, at least ``k`` fall in the same class.

It is therefore enough to generate combinations of ``k`` prefix days from the same class. ``c``
doubles as the smaller set doubles in size, which keeps the signature count linear in that size.
Candidate pairs are then verified against their full sets. Based on Wang et al., "Local Similarity
Search for Unstructured Text", 2016.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    unix_date,
    xxhash64,
)

from daybars.functions.bars import is_limit_up
from daybars.operators.components import connected_components
from daybars.operators.skew import salted_join, ensure_min_partitions
from daybars.operators.twins import Profiles, add_column_suffix
from daybars.operators.working_set import has_ordinary_name
from daybars.sources.scratch import materialize

MAX_SIGNATURE_DAYS = 5

# Signatures shared by more sets than this are salted across multiple tasks.
SETS_PER_TASK = 1_000

# Themes with more profiles than this are salted across multiple tasks.
PROFILES_PER_TASK = 100_000


@dataclass(frozen=True)
class LinkRule:
    """Minimum shared limit-up days and Jaccard similarity required to link two symbols."""

    min_shared: int = 5
    min_overlap: Fraction = Fraction(7, 10)

    @property
    def signature_days(self) -> int:
        return min(self.min_shared, MAX_SIGNATURE_DAYS)

    @property
    def shared_by_smaller(self) -> Fraction:
        """Minimum fraction of the smaller set's days that a linked pair must share."""
        return 2 * self.min_overlap / (1 + self.min_overlap)


DEFAULT_LINK_RULE = LinkRule()


def co_limit_up_pairs(
    bars: DataFrame, industry: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Return one row per pair of linked symbols that share an industry."""
    profiles = _build_limit_up_profiles(bars, industry, rule)
    return profiles.symbol_pairs(
        _find_linked_pairs(profiles, rule), "shared_days", "overlap"
    )


def limit_up_theme_groups(
    bars: DataFrame, industry: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Return each linked symbol's theme (connected component), theme size and link count.

    The graph has one node per profile, so links between symbols with identical profiles are counted
    without being enumerated.
    """
    profiles = _build_limit_up_profiles(bars, industry, rule)
    links = materialize(_find_linked_pairs(profiles, rule), "links")
    components = connected_components(links.select("profile_a", "profile_b")).toDF(
        "profile", "component"
    )

    is_self_loop = col("profile_a") == col("profile_b")
    forward = links.select(
        "profile_a", "twins_a", col("twins_b") - is_self_loop.cast("int")
    )
    backward = links.filter(~is_self_loop).select("profile_b", "twins_b", "twins_a")
    endpoints = forward.union(backward).toDF("profile", "twins", "links")
    degrees = endpoints.groupBy("profile", "twins").agg(F.sum("links").alias("links"))
    nodes = materialize(degrees.join(components, "profile"), "theme-nodes")

    themes = nodes.groupBy("component").agg(
        F.min("profile").alias("theme"), F.sum("twins").alias("theme_size")
    )
    labelled_nodes = salted_join(
        nodes, themes, ["component"], "profile", PROFILES_PER_TASK
    )
    return profiles.for_each_symbol(labelled_nodes).select(
        "symbol", "theme", "theme_size", "links"
    )


def _build_limit_up_profiles(
    bars: DataFrame, industry: DataFrame, rule: LinkRule
) -> Profiles:
    """Group symbols by ``sectors`` and limit-up ``days``, encoding days as integers that sort rarest first."""
    limit_ups = bars.filter(is_limit_up())
    # One row per day, so small enough to broadcast.
    day_sort_keys = limit_ups.groupBy("trade_date").agg(
        (shiftleft(F.count("*"), 24) + unix_date("trade_date")).alias("day")
    )
    days_by_symbol = (
        limit_ups.join(broadcast(day_sort_keys), "trade_date")
        .groupBy("symbol")
        .agg(sort_array(collect_list("day")).alias("days"))
        .filter(F.size("days") >= rule.min_shared)
    )
    filtered_industry = industry.filter(has_ordinary_name())
    sectors = filtered_industry.groupBy("symbol").agg(
        sort_array(collect_set("sector")).alias("sectors")
    )
    return Profiles.of(days_by_symbol.join(sectors, "symbol"), ["sectors", "days"])


def _find_linked_pairs(profiles: Profiles, rule: LinkRule) -> DataFrame:
    """Return the profile pairs that satisfy ``rule``, with ``shared_days`` and ``overlap``."""
    sets = ensure_min_partitions(profiles.distinct)
    smaller = add_column_suffix(
        _generate_signatures(sets, rule, is_smaller=True), "a", but="signature"
    )
    larger = add_column_suffix(
        _generate_signatures(sets, rule, is_smaller=False), "b", but="signature"
    )

    # The Hamming distance between fingerprints is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = bit_count(col("fingerprint_a").bitwiseXOR(col("fingerprint_b")))
    max_distance = _ceil_product(
        col("size_a") + col("size_b"), 1 - rule.shared_by_smaller
    )
    is_ordered = (col("size_a") < col("size_b")) | (
        (col("size_a") == col("size_b")) & (col("profile_a") < col("profile_b"))
    )
    matches = salted_join(smaller, larger, ["signature"], "profile_a", SETS_PER_TASK)
    candidates = profiles.side_by_side(
        matches.filter((hamming_distance <= max_distance) & is_ordered)
    )

    shared = col("shared_days")
    union_size = F.size("days_a") + F.size("days_b") - shared
    return (
        candidates.withColumn(
            "shared_days", F.size(array_intersect("days_a", "days_b"))
        )
        .filter(
            (shared >= rule.min_shared)
            & (shared >= _ceil_product(union_size, rule.min_overlap))
        )
        .select(
            "profile_a",
            "profile_b",
            "twins_a",
            "twins_b",
            shared,
            (shared / union_size).alias("overlap"),
        )
    )


def _generate_signatures(
    sets: DataFrame, rule: LinkRule, is_smaller: bool
) -> DataFrame:
    """Return one row per set and signature, treating each set as the smaller or larger side of a pair."""
    size = F.size("days")
    signature_days = rule.signature_days
    min_shared_fraction = rule.shared_by_smaller if is_smaller else rule.min_overlap
    min_shared = greatest(
        lit(rule.min_shared), _ceil_product(size, min_shared_fraction)
    )

    # The smaller set determines the number of classes, so the larger must cover every possible smaller size.
    def get_level(smaller_size: Column) -> Column:
        days_per_class = ceil(signature_days / rule.shared_by_smaller)
        return length(F.bin(floor(smaller_size / days_per_class))) - 1

    levels = sequence(get_level(size if is_smaller else min_shared), get_level(size))
    num_classes = F.pow(2, col("level")).cast("int")
    prefix = F.slice(
        "days", 1, size - min_shared + num_classes * (signature_days - 1) + 1
    )
    signatures = (
        sets.withColumns({"size": size, "fingerprint": _fingerprint("days")})
        .withColumn("sector", explode("sectors"))
        .withColumn("level", explode(levels))
        .withColumn("class", explode(sequence(lit(0), num_classes - 1)))
        .withColumn(
            "unused",
            F.filter(
                prefix, lambda day: pmod(xxhash64(day), num_classes) == col("class")
            ),
        )
        .select(
            "profile",
            "size",
            "fingerprint",
            "unused",
            xxhash64("sector", "level").alias("signature"),
        )
    )
    for _ in range(signature_days):
        signatures = signatures.select(
            "*", posexplode("unused").alias("index", "day")
        ).select(
            "profile",
            "size",
            "fingerprint",
            F.slice("unused", col("index") + 2, col("size")).alias("unused"),
            xxhash64("signature", "day").alias("signature"),
        )
    return signatures.drop("unused")


def _fingerprint(days: str) -> Column:
    """Compute a 64-bit XOR fingerprint in which each day flips one bit."""

    def flip_bit(acc: Column, day: Column) -> Column:
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(day, lit(64)).cast("int")
        )
        return acc.bitwiseXOR(mask)

    return aggregate(days, lit(0).cast("bigint"), flip_bit)


def _ceil_product(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``. Multiplying before dividing keeps integer results exact."""
    return F.ceil(count * fraction.numerator / fraction.denominator).cast("int")
