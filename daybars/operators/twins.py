"""Shared helpers for the similarity searches, which compare deduplicated profiles rather than symbols.

Symbols with identical data share one profile. Each profile is indexed and compared once,
regardless of how many symbols share it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from daybars.operators.skew import repartition_by_keys
from daybars.sources.scratch import materialize

# Approximate number of symbols per salted join key when expanding a profile back to its symbols.
TWINS_PER_BLOCK = 500


@dataclass(frozen=True)
class Profiles:
    """Deduplicated symbol data: ``members`` maps symbols to profiles, and ``distinct`` holds each profile's data.

    The ``profile`` ID is the smallest member symbol. In both DataFrames, ``twins`` is the profile's symbol count.
    """

    members: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, symbols: DataFrame, data_cols: Sequence[str]) -> Self:
        """Build profiles by grouping on ``data_cols``. Expects one row per symbol."""
        symbols = materialize(symbols, "symbol-data")
        groups = symbols.groupBy(*data_cols).agg(
            F.min("symbol").alias("profile"), count("*").alias("twins")
        )
        # AQE can split a skewed key in a join between two tables, but not in a join with an aggregate.
        distinct_profiles = materialize(groups, "profiles")
        return cls(
            symbols.join(distinct_profiles, [*data_cols]).drop(*data_cols),
            distinct_profiles,
        )

    def side_by_side(self, candidates: DataFrame) -> DataFrame:
        """Join distinct candidate pairs to both profiles' data, as ``<column>_a`` and ``<column>_b``.

        Adds a self-pair for each profile with more than one symbol.
        """
        self_pairs = self.distinct.filter(col("twins") > 1).select("profile", "profile")
        pairs = candidates.select("profile_a", "profile_b").union(self_pairs).distinct()
        return (
            repartition_by_keys(pairs, "profile_a", "profile_b")
            .join(add_column_suffix(self.distinct, "a"), "profile_a")
            .join(add_column_suffix(self.distinct, "b"), "profile_b")
        )

    def for_each_symbol(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Expand rows with ``profile`` and ``twins`` columns to one row per ``symbol`` in that profile.

        ``suffix`` is appended to all three column names.
        """
        profile, size, symbol, salt = (
            f"{name}{suffix}" for name in ("profile", "twins", "symbol", "block")
        )
        members = self.members.select(
            "profile", "symbol", pmod(xxhash64("symbol"), _block_count("twins"))
        )
        replicated = df.withColumn(
            salt, explode(sequence(lit(0), _block_count(size) - 1))
        )
        return replicated.join(
            members.toDF(profile, symbol, salt), [profile, salt]
        ).drop(salt)

    def symbol_pairs(self, profile_pairs: DataFrame, *value_cols: str) -> DataFrame:
        """Expand verified profile pairs to symbol pairs with ``symbol_a < symbol_b``, keeping ``value_cols``."""
        left, right = col("symbol_a"), col("symbol_b")
        expanded = self.for_each_symbol(self.for_each_symbol(profile_pairs, "_a"), "_b")
        return expanded.filter(
            (col("profile_a") != col("profile_b")) | (left < right)
        ).select(
            least(left, right).alias("symbol_a"),
            greatest(left, right).alias("symbol_b"),
            *value_cols,
        )


def add_column_suffix(df: DataFrame, side: str, but: str | None = None) -> DataFrame:
    """Append ``_<side>`` to every column name except ``but``."""
    return df.toDF(*(name if name == but else f"{name}_{side}" for name in df.columns))


def _block_count(size_col: str) -> Column:
    return ceil(col(size_col) / TWINS_PER_BLOCK)
