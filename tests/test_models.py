"""Tests that the models are accurate on held-out data and free of look-ahead bias."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from daybars import Market
from daybars.models import anomalies, behavior, next_limit_up, sectors, turnover
from daybars.plans import learning, learning_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import SUSPENDED, TRADING, make_df, member, october, make_quote

TRAIN_UNTIL = october(19)

# (query, prediction column, condition every prediction must satisfy, reference SQL for the other columns)
MODELS = [
    (
        learning.next_limit_up_model,
        "probability",
        "BETWEEN 0 AND 1",
        learning_sql.NEXT_OUTCOMES,
    ),
    (
        learning.turnover_forecast,
        "forecast_amt",
        "BETWEEN 1 AND 1e15",
        learning_sql.TURNOVER_STEPS,
    ),
    (
        learning.symbol_behavior_clusters,
        "cluster_no",
        "BETWEEN 0 AND 4",
        learning_sql.BEHAVIOR,
    ),
    (
        learning.infer_missing_sector,
        "predicted_sector",
        "<> ''",
        learning_sql.LISTED_SECTORS,
    ),
]


@pytest.fixture(scope="module")
def market(spark, sample_dir):
    return Market(spark, sample_dir)


@pytest.mark.parametrize(
    ("query", "learnt", "check", "sql"), MODELS, ids=[row[0].__name__ for row in MODELS]
)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_row_has_valid_prediction(
    spark, request, tables, query, learnt, check, sql
):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result.drop(learnt), data_dir, sql)
    assert result.where(f"({learnt} {check}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_bar_has_valid_anomaly_score(spark, request, tables):
    market = Market(spark, request.getfixturevalue(tables))
    scored = learning.unusual_bar_scores(spark, market.data_dir, min_score=0)
    assert_matches_sql(
        scored.select("symbol", "trade_date"), market.data_dir, learning_sql.ALL_BARS
    )
    assert scored.where("(score BETWEEN 0 AND 100) IS NOT TRUE").isEmpty()


def test_limit_up_probabilities_beat_base_rate(spark, market):
    scored = learning.next_limit_up_model(spark, market.data_dir).dropna().toPandas()
    labels = scored.next_limit_up.to_numpy(bool)
    probability = scored.probability
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    roc_auc = (probability.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert roc_auc >= 0.65

    def log_loss(prediction):
        return -np.log(np.where(labels, prediction, 1 - prediction)).mean()

    assert log_loss(probability) < log_loss(labels.mean())


def test_turnover_forecast_beats_naive_baseline(spark, market):
    scored = learning.turnover_forecast(spark, market.data_dir).toPandas()

    def log_rmse(prediction):
        return np.sqrt((np.log(prediction / scored.amt) ** 2).mean())

    assert log_rmse(scored.forecast_amt) <= 0.95 * log_rmse(scored.previous_amt)


def test_limit_up_probability_ignores_future_bars(market):
    bars = market.working_set()
    trade_date = col("trade_date")
    perturbed = bars.withColumn(
        "limit_flag", when(trade_date > october(20), 1).otherwise(col("limit_flag"))
    )
    before, after = (
        next_limit_up.predict_next_limit_up(df, TRAIN_UNTIL).where(
            trade_date == october(20)
        )
        for df in (bars, perturbed)
    )
    assert_rows_equal(after.drop("next_limit_up"), before.drop("next_limit_up"))


def test_training_excludes_labels_after_cutoff(spark):
    bars = make_df(
        spark,
        "quotes",
        [make_quote("A", day, limit_flag=int(day == 20)) for day in range(10, 21)],
    )
    [scored] = next_limit_up.predict_next_limit_up(bars, TRAIN_UNTIL).collect()
    assert scored.probability == pytest.approx(1 / (9 + next_limit_up.PRIOR_BARS))


def test_turnover_forecast_ignores_current_and_future_bars(market):
    bars = market.working_set()
    trade_date = col("trade_date")
    is_test = (trade_date > TRAIN_UNTIL).cast("int")
    perturbed = bars.withColumns(
        {
            "amt": col("amt") * (1 + 9 * is_test),
            "limit_flag": col("limit_flag") + is_test,
        }
    )
    before, after = (
        turnover.forecast_turnover(df, TRAIN_UNTIL).where(trade_date == october(20))
        for df in (bars, perturbed)
    )
    assert_rows_equal(after.drop("amt"), before.drop("amt"))


def test_constant_turnover_is_forecast_unchanged(spark):
    bars = make_df(spark, "quotes", [make_quote("A", day) for day in range(-40, 22)])
    assert_rows_equal(
        turnover.forecast_turnover(bars, TRAIN_UNTIL).select("forecast_amt"),
        [(1e8,), (1e8,)],
    )


def test_ridge_shrinkage_decreases_with_sample_size(spark):
    bars = make_df(
        spark,
        "quotes",
        [make_quote(str(i), day, amt=2.0**day) for i in range(31) for day in (18, 19)],
    )
    examples = turnover.build_turnover_features(bars)
    intercepts = [
        turnover.fit(examples.where(col("symbol") < n)).intercept
        for n in (0, 1, 29, 30)
    ]
    assert intercepts == pytest.approx(
        [np.log(2) * n / (n + turnover.RIDGE_PENALTY) for n in (0, 1, 29, 30)]
    )


def test_clusters_are_compact_and_converged(spark, market):
    clustered = learning.symbol_behavior_clusters(spark, market.data_dir).toPandas()
    features = clustered[[*behavior.FEATURES]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(clustered.cluster_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered)), clustered.cluster_no
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("turnovers", [(1e8, 1e8), (1e8, 1e8, 5e8)])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, turnovers):
    rows = [
        make_quote(str(i), day, amt=amt)
        for i, amt in enumerate(turnovers)
        for day in range(20)
    ]
    clustered = behavior.cluster_by_behavior(make_df(spark, "quotes", rows)).collect()
    assert len({row.cluster_no for row in clustered}) == len(set(turnovers))


def test_sector_inference_is_accurate_without_label_leakage(market):
    bars = market.bars()
    predictions = {
        row.symbol: row
        for row in sectors.infer_sectors(bars, market.industry).collect()
    }
    labelled = [row for row in predictions.values() if row.listed_sector]
    assert (
        np.mean([row.predicted_sector == row.listed_sector for row in labelled]) >= 0.8
    )

    symbol = min(labelled).symbol
    relabelled = when(col("symbol") == symbol, "all its own").otherwise(col("sector"))
    rerun = sectors.infer_sectors(
        bars, market.industry.withColumn("sector", relabelled)
    )
    assert (
        rerun.where(col("symbol") == symbol).first().predicted_sector
        == predictions[symbol].predicted_sector
    )


def test_sector_falls_back_to_another_symbols_label_without_shared_dates(spark):
    rows = [
        make_quote(symbol, start + day)
        for symbol, start in (("A", 0), ("B", 30), ("C", 60))
        for day in range(20)
    ]
    industry = make_df(
        spark, "industry_members", [member("A", "fuels"), member("B", "metals")]
    )
    expected = [
        ("A", "fuels", "metals"),
        ("B", "metals", "fuels"),
        ("C", None, "fuels"),
    ]
    assert_rows_equal(
        sectors.infer_sectors(make_df(spark, "quotes", rows), industry), expected
    )


def test_single_known_label_is_predicted_for_all_symbols(spark):
    bars = make_df(
        spark,
        "quotes",
        [make_quote(symbol, day) for symbol in "AB" for day in range(20)],
    )
    predictions = sectors.infer_sectors(
        bars, make_df(spark, "industry_members", [member("A", "fuels")])
    )
    assert_rows_equal(predictions, [("A", "fuels", "fuels"), ("B", None, "fuels")])


def test_spurious_limit_flag_on_suspended_bar_ranks_first(spark):
    rows = [
        make_quote("A", day, trade_status=SUSPENDED, amt=0.0, limit_flag=int(day == 7))
        for day in range(50)
    ]
    bars = make_df(
        spark, "quotes", rows + [make_quote("A", day) for day in range(50, 99)]
    )
    scored = anomalies.score_bar_anomalies(
        bars, make_df(spark, "industry_members", []), min_score=1
    )
    assert_rows_equal(
        scored.select("trade_date", "main_signal", "review_rank"),
        [(october(7), "flag_against_close", 1)],
    )


def test_injected_anomalies_that_pass_validation_rank_near_top(spark, market):
    rows = sorted(
        market.bars().toArrow().to_pylist(),
        key=lambda row: (row["symbol"], row["trade_date"]),
    )
    numeric_columns = (
        "amt",
        "chg",
        "high_price",
        "low_price",
        "close_price",
        "limit_price",
    )
    normal_rows = [
        row for row in rows if row["trade_status"] == TRADING and row["limit_flag"] == 0
    ]
    injected = Random(0).sample(
        [row for row in normal_rows if all(row[name] for name in numeric_columns)], 30
    )
    # Inject synthetic anomalies: wrong units for prices and turnover, and a high just below the limit price.
    for row in injected[:10]:
        row.update(
            {
                name: row[name] * 10
                for name in row
                if name.endswith("price") or name == "chg"
            }
        )
    for row in injected[10:20]:
        row["amt"] /= 10_000
    for row in injected[20:]:
        row["high_price"] = row["limit_price"] - 1e-6

    scored = anomalies.score_bar_anomalies(
        make_df(spark, "quotes", rows), market.industry, min_score=0
    ).collect()
    ranks = {(row.symbol, row.trade_date): row.review_rank for row in scored}
    assert sorted(ranks.values()) == list(range(1, len(scored) + 1))
    assert (
        np.mean(
            [
                ranks[row["symbol"], row["trade_date"]] <= 0.02 * len(scored)
                for row in injected
            ]
        )
        >= 0.9
    )
