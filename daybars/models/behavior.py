"""Cluster stocks with k-means on limit-up rate, up-day rate and turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from daybars.functions.bars import has_turnover, is_limit_up
from daybars.models.linear import feature_vector
from daybars.operators.returns import MIN_OBSERVATIONS
from daybars.sources.scratch import materialize

FIELDS = ("amt", "chg", "trade_status", "limit_flag")
FEATURES = ("limit_rate", "up_rate", "log_amt")

# Round to this many decimals so that floating-point summation error cannot separate identical symbols.
DECIMALS = 9

# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.03


def cluster_by_behavior(
    bars: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each symbol's ``FEATURES`` and 0-based ``cluster_no``.

    Features are standardised for clustering so that they carry equal weight.
    """
    features_df = materialize(build_behavior_features(bars), "behavior")
    feature_stats = features_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        F.round((col(name) - mean) / stddev, DECIMALS)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if round(stddev or 0, DECIMALS)
    ]
    if not scaled_features:
        return features_df.withColumn("cluster_no", lit(0))
    training_df = features_df.select("*", feature_vector(scaled_features))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="cluster_no",
    ).fit(training_df)
    return model.transform(training_df).drop("features")


def build_behavior_features(bars: DataFrame) -> DataFrame:
    """Compute limit-up rate, up-day rate and mean log turnover for each symbol with enough traded bars."""
    bar_count = count("*")
    features_df = (
        bars.filter(has_turnover())
        .groupBy("symbol")
        .agg(
            bar_count.alias("bars"),
            (count_if(is_limit_up()) / bar_count).alias("limit_rate"),
            (count_if(col("chg") > 0) / bar_count).alias("up_rate"),
            avg(log("amt")).alias("log_amt"),
        )
    )
    return features_df.filter(col("bars") >= MIN_OBSERVATIONS).drop("bars")
