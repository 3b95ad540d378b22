"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, date_add, lit

from daybars.operators import limit_history, trends
from daybars.plans import history, history_sql, limit_history_sql
from daybars.plans.limit_history import approx_distinct_limit_up_symbols
from tests.compare import to_sorted_rows, run_sql
from tests.tables import TRADING, october

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = to_sorted_rows(history.approx_turnover_quantiles(spark, data_dir))
    groups = to_sorted_rows(run_sql(data_dir, history_sql.SORTED_MONTHLY_TURNOVER))
    for (*key, count, p50, p90, p99), (*expected_key, values) in zip(
        actual, groups, strict=True
    ):
        assert (key, count) == (expected_key, len(values))
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_symbol_counts_are_within_tolerance_and_limit_up_counts_are_exact(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = to_sorted_rows(approx_distinct_limit_up_symbols(spark, data_dir))
    exact = to_sorted_rows(
        run_sql(data_dir, limit_history_sql.EXACT_DISTINCT_LIMIT_UP_SYMBOLS)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_error_bounds_hold_for_groups_much_larger_than_sketch_size(spark):
    bars = spark.range(400_000).select(
        (col("id") % 300_000).cast("string").alias("symbol"),
        date_add(lit(october(1)), (col("id") / 200_000).cast("int")).alias(
            "trade_date"
        ),
        col("id").cast("double").alias("amt"),
        lit(TRADING).alias("trade_status"),
        lit(1).alias("limit_flag"),
    )
    quantiles = trends.approx_turnover_quantiles(
        bars.withColumn("sector", lit("metals"))
    ).first()
    assert quantiles[-3:] == pytest.approx((200_000, 360_000, 396_000), abs=400)

    industry = bars.select(
        "symbol", lit("metals").alias("sector"), lit("Plain").alias("sec_name")
    )
    summaries = limit_history.daily_limit_up_summaries(bars, industry)
    assert all(len(row.sketch) < 17_000 for row in summaries.collect())
    windows = to_sorted_rows(limit_history.trailing_limit_up_symbols(summaries, bars))
    assert [row[3] for row in windows] == pytest.approx([200_000, 300_000], rel=0.05)
