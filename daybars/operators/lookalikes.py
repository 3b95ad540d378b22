"""Find pairs of stocks with highly similar daily returns, regardless of industry.

Candidates come from random-hyperplane LSH (Charikar, 2002): the smaller the angle between two return
vectors, the more likely they lie on the same side of a random hyperplane. Vectors that match on a
whole band are paired by a self-join, and each candidate is verified by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, log2, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    exists,
    explode,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    transform,
    try_divide,
)

from daybars.functions.series import collect_time_series
from daybars.functions.values import optimizer_barrier
from daybars.operators.returns import MIN_OBSERVATIONS, daily_returns
from daybars.operators.skew import salted_join, ensure_min_partitions
from daybars.operators.twins import Profiles, add_column_suffix
from daybars.sources.scratch import materialize

# Bands are sampled from this many hyperplanes. The first few also form a sketch, packed into 64-bit words.
NUM_HYPERPLANES = 2048
SKETCH_WORDS = 4

# Buckets with more vectors than this are salted across multiple tasks.
VECTORS_PER_TASK = 1_000


@dataclass(frozen=True)
class LshParams:
    """LSH banding parameters and the maximum Hamming distance between a candidate pair's sketches."""

    bands: int
    planes_per_band: int
    max_differing_bits: int

    @classmethod
    def choose(cls, num_vectors: int, min_cosine: float, miss_rate: float) -> Self:
        """Choose bands with a false-negative rate of about ``miss_rate`` at ``min_cosine``, lower for closer pairs.

        Band width grows with the number of vectors to keep buckets small.
        """
        flip_prob = acos(min_cosine) / pi
        planes = min(max(ceil(log2(max(num_vectors, 1))) + 4, 10), 32)
        bands = (
            ceil(log(miss_rate) / log(1 - (1 - flip_prob) ** planes))
            if flip_prob
            else 1
        )
        bits = 64 * SKETCH_WORDS
        return cls(
            bands,
            planes,
            ceil(bits * flip_prob + 3.5 * sqrt(bits * flip_prob * (1 - flip_prob))),
        )


def find_similar_symbols(
    bars: DataFrame, min_cosine: float = 0.9, miss_rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return symbol pairs whose return vectors have a cosine similarity of at least ``min_cosine``.

    A few pairs may be missed, but there are no false positives. Missing returns are treated as 0.
    """
    profiles = Profiles.of(_build_unit_vectors(bars), ["days", "weights"])
    params = LshParams.choose(profiles.distinct.count(), min_cosine, miss_rate)
    hashed = materialize(
        _hash_vectors(ensure_min_partitions(profiles.distinct), params, seed),
        "hashed-vectors",
    )

    words = [
        col("sketch")[index].alias(f"word{index}") for index in range(SKETCH_WORDS)
    ]
    buckets = ensure_min_partitions(hashed).select(
        "profile", *words, explode("buckets").alias("bucket")
    )
    left, right = (add_column_suffix(buckets, side, but="bucket") for side in "ab")
    hamming_distance = sum(
        bit_count(col(f"word{index}_a").bitwiseXOR(col(f"word{index}_b")))
        for index in range(SKETCH_WORDS)
    )
    candidates = salted_join(
        left, right, ["bucket"], "profile_a", VECTORS_PER_TASK
    ).filter(
        (hamming_distance <= params.max_differing_bits)
        & (col("profile_a") < col("profile_b"))
    )

    weights_by_day = (
        map_from_arrays(f"days_{side}", f"weights_{side}") for side in "ab"
    )
    products = map_values(
        map_zip_with(*weights_by_day, lambda _, a, b: coalesce(a * b, lit(0.0)))
    )
    cosine = least(aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(1.0))
    pairs = profiles.side_by_side(candidates).select(
        "*", optimizer_barrier(similarity=cosine)
    )
    return profiles.symbol_pairs(
        pairs.filter(col("similarity") >= min_cosine), "similarity"
    )


def _build_unit_vectors(bars: DataFrame) -> DataFrame:
    """Return each symbol's L2-normalized returns as parallel arrays ``days`` and ``weights``."""
    series = (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(collect_time_series("daily_return").alias("series"))
    )
    returns = col("series.daily_return")
    weights = aggregate(
        returns,
        lit(0.0),
        lambda sum_squares, x: sum_squares + x * x,
        lambda sum_squares: transform(
            returns, lambda x: try_divide(x, F.sqrt(sum_squares))
        ),
    )
    is_valid = (size("series") >= MIN_OBSERVATIONS) & exists(returns, lambda x: x != 0)
    return series.filter(is_valid).select(
        "symbol", optimizer_barrier(days=col("series.trade_date"), weights=weights)
    )


def _hash_vectors(vectors: DataFrame, params: LshParams, seed: int) -> DataFrame:
    """Compute each profile's ``sketch`` and its ``buckets``, one per band.

    Each day's hyperplane coordinates are derived from the date and the seed, so tasks need no shared state.
    """
    bands = params.bands
    planes_per_band = params.planes_per_band

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        band_planes = [
            rng.choice(NUM_HYPERPLANES, planes_per_band, replace=False)
            for _ in range(bands)
        ]
        bit_weights = 1 << np.arange(planes_per_band, dtype=np.int64)
        for batch in batches:
            day_numbers = (
                batch["days"].flatten().cast(pa.int32()).to_numpy().astype(np.uint32)
            )
            days, col_indices = np.unique(day_numbers, return_inverse=True)
            dense = np.zeros((batch.num_rows, len(days)), dtype=np.float32)
            dense[batch["days"].value_parent_indices(), col_indices] = batch[
                "weights"
            ].flatten()
            planes = [
                np.random.default_rng([seed, day]).standard_normal(
                    NUM_HYPERPLANES, np.float32
                )
                for day in days
            ]
            sign_bits = dense @ np.array(planes) > 0

            sketches = np.packbits(sign_bits[:, : 64 * SKETCH_WORDS], axis=1).view(
                np.int64
            )
            buckets = np.column_stack(
                [sign_bits[:, indices] @ bit_weights for indices in band_planes]
            )
            buckets += np.arange(bands) << planes_per_band
            yield pa.record_batch(
                {
                    "profile": batch["profile"],
                    "sketch": [*sketches],
                    "buckets": [*buckets],
                }
            )

    schema = "profile string, sketch array<bigint>, buckets array<bigint>"
    return vectors.select("profile", "days", "weights").mapInArrow(hash_batches, schema)
