"""Forecast a stock's turnover on its next trading bar.

Log turnover reverts to the stock's recent mean. A regression pooled across all symbols estimates
the reversion rate from the gaps between the last value and its moving averages over several spans.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
)

from daybars.functions.bars import has_turnover, is_limit_up, symbol_history_window
from daybars.models.linear import LinearFormula
from daybars.schemas import BAR_KEY
from daybars.sources.scratch import materialize

FIELDS = ("amt", "trade_status", "limit_flag")
SPANS = (2, 5, 20)
FEATURES = (*(f"gap_to_mean_{span}" for span in SPANS), "after_limit_up")

# Shrinks all coefficients towards 0, i.e. a naive last-value forecast. More training data weakens the effect.
RIDGE_PENALTY = 5.0

# Log forecasts are clamped to plus or minus this value so that exp() yields a finite, positive double.
MAX_LOG_AMOUNT = 709.0


def forecast_turnover(bars: DataFrame, train_until: date) -> DataFrame:
    """Train on bars through ``train_until`` and return a one-step-ahead forecast for each later bar."""
    features = materialize(build_turnover_features(bars), "turnover-features")
    model = fit(features.filter(col("trade_date") <= train_until))
    log_forecast = log("previous_amt") + model.score()
    forecast = exp(
        least(greatest(log_forecast, lit(-MAX_LOG_AMOUNT)), lit(MAX_LOG_AMOUNT))
    )
    holdout = features.filter(col("trade_date") > train_until)
    return holdout.select(
        *BAR_KEY, "amt", "previous_amt", forecast.alias("forecast_amt")
    )


def build_turnover_features(bars: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each traded bar after a symbol's first, using only earlier bars."""
    window = symbol_history_window()
    lagged = bars.filter(has_turnover()).select(
        *BAR_KEY,
        "amt",
        lag("amt").over(window).alias("previous_amt"),
        lag(is_limit_up().cast("int")).over(window).alias("after_limit_up"),
    )
    log_previous_amt = log("previous_amt")
    running_totals = lagged.filter(col("previous_amt").isNotNull()).withColumns(
        {
            "total": F.sum(log_previous_amt).over(window),
            "seen": row_number().over(window),
        }
    )

    def rolling_mean(span: int) -> Column:
        return (col("total") - lag("total", span, 0.0).over(window)) / least(
            "seen", lit(span)
        )

    gaps = {
        f"gap_to_mean_{span}": rolling_mean(span) - log_previous_amt for span in SPANS
    }
    return running_totals.withColumns(gaps).drop("total", "seen")


def fit(train_df: DataFrame) -> LinearFormula:
    """Fit a ridge regression for the change in log turnover, aggregating the normal equations in one pass."""
    regressors = [lit(1.0), *map(col, FEATURES)]
    target = log("amt") - log("previous_amt")
    sums = train_df.agg(
        *(array(*(F.sum(x * y) for y in (*regressors, target))) for x in regressors)
    ).first()
    equations = np.nan_to_num(np.array(sums, float))
    regularized_gram = equations[:, :-1] + RIDGE_PENALTY * np.eye(len(regressors))
    intercept, *weights = np.linalg.solve(regularized_gram, equations[:, -1]).tolist()
    return LinearFormula(intercept, dict(zip(FEATURES, weights, strict=True)))
