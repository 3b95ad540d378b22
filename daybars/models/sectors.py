"""Infer a stock's industry from its returns with a nearest-centroid classifier.

Returns in excess of the market are strongly correlated within an industry. A labelled symbol is
excluded from its own industry's centroid (leave-one-out), so its label never leaks into its
prediction, and agreement with the labels measures held-out accuracy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    rint,
    sort_array,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
)

from daybars.operators.returns import MIN_OBSERVATIONS, daily_returns
from daybars.operators.skew import broadcast_if_small
from daybars.schemas import BAR_KEY
from daybars.sources.scratch import materialize

# Returns are soft-clipped at about this scale so that limit moves and bad prices do not dominate.
TYPICAL_RETURN = 0.02

# Returns are quantized to integer steps so that subtracting one from a centroid is exact.
STEPS = 1000


def infer_sectors(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return ``listed_sector`` (if unique) and ``predicted_sector`` for each symbol with enough returns.

    The prediction is null only if none of these symbols is labelled. If exactly one is, all get its label.
    """
    labels = industry.groupBy("symbol").agg(
        when(F.min("sector") == F.max("sector"), F.min("sector")).alias("listed_sector")
    )
    # Materialize with each symbol's rows co-located so that scoring can pre-aggregate before the shuffle.
    observation_count = count("*").over(Window.partitionBy("symbol"))
    with_counts = _compute_excess_returns(bars).withColumn(
        "observations", observation_count
    )
    eligible = with_counts.filter(col("observations") >= MIN_OBSERVATIONS).drop(
        "observations"
    )
    excess_returns = materialize(
        eligible.join(labels, "symbol", "left"), "sector-moves"
    )

    # A symbol with no overlap with any centroid falls back to the first label used by another symbol.
    symbols = excess_returns.select("symbol", "listed_sector").distinct()
    own_label = col("listed_sector")
    label_counts = (
        symbols.filter(own_label.isNotNull()).groupBy(own_label.alias("sector")).count()
    )
    candidate_labels = label_counts.agg(
        sort_array(collect_list(struct("sector", "count")))
    ).scalar()
    fallbacks = F.filter(
        "choices",
        lambda label: (label["count"] > 1) | ~own_label.eqNullSafe(label["sector"]),
    )
    predicted = coalesce("nearest", get(fallbacks, 0)["sector"], own_label)
    return (
        symbols.join(_find_nearest_centroids(excess_returns), "symbol", "left")
        .withColumn("choices", candidate_labels)
        .select("symbol", own_label, predicted.alias("predicted_sector"))
    )


def _find_nearest_centroids(excess_returns: DataFrame) -> DataFrame:
    """Return each symbol's ``nearest`` industry by similarity to the leave-one-out centroids."""
    own_label = col("listed_sector")
    grouped = excess_returns.filter(own_label.isNotNull()).groupBy(
        own_label.alias("sector"), "trade_date"
    )
    centroids = materialize(
        grouped.agg(F.sum("move").alias("centroid")), "sector-centroids"
    )

    peer_centroid = col("centroid") - when(
        col("sector") == own_label, col("move")
    ).otherwise(0.0)
    similarity = try_divide(
        F.sum(col("move") * peer_centroid), sqrt(F.sum(peer_centroid * peer_centroid))
    )
    return (
        excess_returns.join(broadcast_if_small(centroids, centroids), "trade_date")
        .groupBy("symbol", "sector")
        .agg(similarity.alias("likeness"))
        .filter(col("likeness").isNotNull())
        .groupBy("symbol")
        .agg(F.max(struct("likeness", "sector"))["sector"].alias("nearest"))
    )


def _compute_excess_returns(bars: DataFrame) -> DataFrame:
    quantized = rint(tanh(col("daily_return") / TYPICAL_RETURN) * STEPS)
    returns = daily_returns(bars).select(*BAR_KEY, quantized.alias("move"))
    # One row per day, so this is safe to broadcast.
    market_returns = returns.groupBy("trade_date").agg(
        rint(avg("move")).alias("market")
    )
    excess_return = (col("move") - col("market")).alias("move")
    return returns.join(broadcast(market_returns), "trade_date").select(
        *BAR_KEY, excess_return
    )
