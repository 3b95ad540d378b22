"""Predict the probability that a stock closes limit-up on its next bar, using logistic regression."""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lag, lead, rint, row_number

from daybars.functions.bars import (
    is_broken_limit_up,
    is_limit_up,
    is_trading,
    symbol_history_window,
)
from daybars.models.linear import LinearFormula, feature_vector
from daybars.schemas import BAR_KEY
from daybars.sources.scratch import materialize

FIELDS = ("high_price", "close_price", "trade_status", "limit_price", "limit_flag")
FEATURES = (
    "sealed",
    "sealed_twice",
    "broken",
    "suspended",
    "recent_limit_ups",
    "usual_log_odds",
)
RECENT_BARS = 10

# Each stock's limit-up rate is smoothed with a prior of one limit-up in this many bars.
PRIOR_BARS = 25


def predict_next_limit_up(bars: DataFrame, train_until: date) -> DataFrame:
    """Train on the labels known as of ``train_until`` and score every later bar.

    ``next_limit_up`` is the actual outcome, or null for a symbol's last bar.
    """
    features_df = materialize(build_limit_up_features(bars), "limit-up-features")
    formula = fit(features_df.filter(col("next_date") <= train_until))
    probability = 1 / (1 + exp(-formula.score()))
    holdout_df = features_df.filter(col("trade_date") > train_until)
    return holdout_df.select(
        *BAR_KEY, "next_limit_up", probability.alias("probability")
    )


def build_limit_up_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``FEATURES`` without look-ahead, and add its label and label date."""
    history_window = symbol_history_window()
    limit_up_flag = col("sealed")
    flags_df = bars.select(
        *BAR_KEY,
        is_limit_up().cast("int").alias("sealed"),
        is_broken_limit_up().cast("int").alias("broken"),
        (~is_trading()).cast("int").alias("suspended"),
    )
    running_counts = flags_df.withColumns(
        {
            "hits": F.sum(limit_up_flag).over(history_window),
            "seen": row_number().over(history_window),
        }
    )
    limit_up_count = col("hits")
    bar_count = col("seen")
    log_odds = F.log(
        (limit_up_count + 1) / (bar_count - limit_up_count + PRIOR_BARS - 1)
    )
    return running_counts.withColumns(
        {
            "sealed_twice": limit_up_flag
            * lag(limit_up_flag, 1, 0).over(history_window),
            "recent_limit_ups": limit_up_count
            - lag(limit_up_count, RECENT_BARS, 0).over(history_window),
            "usual_log_odds": rint(log_odds * 10) / 10,
            "next_limit_up": lead(limit_up_flag).over(history_window) == 1,
            "next_date": lead("trade_date").over(history_window),
        }
    ).drop("hits", "seen")


def fit(training_df: DataFrame) -> LinearFormula:
    """Fit the log-odds of ``next_limit_up``, falling back to a smoothed base rate if either class is missing.

    All features have low cardinality, so identical examples are aggregated into weighted rows first. The
    solver then iterates over a few thousand rows regardless of the number of bars.
    """
    weighted_examples = materialize(
        training_df.groupBy(*FEATURES, "next_limit_up").count(), "limit-up-patterns"
    )
    class_counts = dict(
        weighted_examples.groupBy("next_limit_up").sum("count").collect()
    )
    if len(class_counts) < 2:
        return LinearFormula(
            log(
                (class_counts.get(True, 0) + 1)
                / (class_counts.get(False, 0) + PRIOR_BARS - 1)
            )
        )
    label = col("next_limit_up").cast("double").alias("label")
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    model = estimator.fit(
        weighted_examples.select(feature_vector(FEATURES), label, "count")
    )
    return LinearFormula(
        model.intercept,
        dict(zip(FEATURES, map(float, model.coefficients), strict=True)),
    )
