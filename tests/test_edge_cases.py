"""Tests for edge cases that random data rarely covers: constant series, zero totals, exact ties and open-ended periods."""

from daybars.operators import (
    breadth,
    charts,
    indicators,
    quality,
    returns,
    runs,
    shards,
    trends,
)
from daybars.operators.working_set import join_sectors
from tests.compare import assert_rows_equal
from tests.tables import make_df, member, october, make_quote, shard


def sector_bars(spark, quotes):
    """Return bars with each symbol assigned to its own sector."""
    industry = [member(row["symbol"], row["symbol"]) for row in quotes]
    return join_sectors(
        make_df(spark, "quotes", quotes), make_df(spark, "industry_members", industry)
    )


def test_streak_reaching_last_bar_is_open(spark):
    bars = make_df(
        spark,
        "quotes",
        [make_quote("A", day, limit_flag=1, amt=None) for day in (1, 9)],
    )
    assert_rows_equal(
        runs.limit_up_streaks(bars), [("A", october(1), october(9), 2, 0.0, "open")]
    )


def test_reconciliation_is_limited_to_feed_date_range(spark):
    stored = [
        make_quote("A", 1),
        make_quote("A", 2, chg=None, trade_status=""),
        make_quote("A", 3),
        make_quote("A", 5),
    ]
    feed = [make_quote("A", 2, chg=float("nan"), trade_status=None), make_quote("A", 4)]
    actual = quality.reconcile_with_feed(
        make_df(spark, "quotes", stored), make_df(spark, "feed_bars", feed)
    )
    assert_rows_equal(
        actual,
        [("A", october(3), "not_in_feed", None), ("A", october(4), "not_stored", None)],
    )


def test_turnover_share_is_null_when_total_is_zero(spark):
    bars = sector_bars(
        spark,
        [
            make_quote("A", 1, amt=1e7),
            make_quote("B", 1, amt=2e7),
            make_quote("C", 1, amt=-3e7),
        ],
    )
    assert_rows_equal(
        breadth.sector_turnover_share(bars),
        [("A", 0.1, None), ("B", 0.2, None), ("C", -0.3, None)],
    )


def test_sector_rotation_ranks_ties_equally_and_does_not_lag_across_missing_week(spark):
    quotes = [
        make_quote("A", 5, amt=1e7),
        make_quote("A", 6, amt=2e7),
        make_quote("B", 5, amt=3e7),
        make_quote("B", 12),
        make_quote("A", 19),
    ]
    expected = [
        ("A", october(5), 0.3, 0.5, 1, None, None),
        ("B", october(5), 0.3, 0.5, 1, None, None),
        ("B", october(12), 1.0, 1.0, 1, 0.5, 1),
        ("A", october(19), 1.0, 1.0, 1, None, None),
    ]
    assert_rows_equal(trends.sector_rotation(sector_bars(spark, quotes)), expected)


def test_correlation_is_null_for_constant_series_and_beta_is_null_for_constant_index(
    spark,
):
    quotes = [make_quote("still", day) for day in range(20)] + [
        make_quote("moving", day, chg=day / 100) for day in range(20)
    ]
    bars = make_df(spark, "quotes", quotes)
    industry = make_df(
        spark, "industry_members", [member("still", "a"), member("moving", "b")]
    )
    assert_rows_equal(
        returns.sector_return_correlation(bars, industry), [("a", "b", 20, None)]
    )
    varying_index_betas, constant_index_betas = (
        returns.symbol_beta(bars, industry.filter(f"sector = '{name}'"))
        for name in "ba"
    )
    assert_rows_equal(
        varying_index_betas, [("moving", 20, 1.0, 1.0), ("still", 20, 0.0, None)]
    )
    assert_rows_equal(
        constant_index_betas, [("moving", 20, None, None), ("still", 20, None, None)]
    )


def test_constant_price_has_null_strength_index_and_no_new_highs_or_lows(spark):
    bars = make_df(
        spark,
        "quotes",
        [make_quote("A", day, chg=0.0, close_price=10.07) for day in range(1, 21)],
    )
    assert_rows_equal(
        indicators.symbol_strength_index(bars),
        [("A", october(day), 0.0, 0.0, None) for day in range(14, 21)],
    )
    assert_rows_equal(
        indicators.moving_average_breadth(bars), [(october(20), 1, 0, 0, 0)]
    )


def test_turnover_surge_threshold_is_inclusive(spark):
    baseline = [10.0, 20.0] * 10
    amts_by_symbol = {
        "exact": [*baseline, 45.0],
        "below": [*baseline, 44.999],
        "short": [*baseline[1:], 900.0],
    }
    quotes = [
        make_quote(symbol, day, amt=amt)
        for symbol, amts in amts_by_symbol.items()
        for day, amt in enumerate(amts)
    ]
    actual = indicators.turnover_surges(make_df(spark, "quotes", quotes))
    assert_rows_equal(actual, [("exact", october(20), 45.0, 15.0, 3.0, False)])


def test_series_markers_use_earliest_tied_date_and_are_null_for_empty_measure(spark):
    bars = make_df(spark, "quotes", [make_quote("A", 1), make_quote("A", 2)])
    members = make_df(spark, "industry_members", [member("A")])
    markers = charts.series_markers(
        charts.scope_points(breadth.scope_breadth(bars, members, members))
    )
    actual = markers.filter("scope_kind = 'market' AND measure IN ('up', 'down')").drop(
        "scope_kind", "sector"
    )
    assert_rows_equal(
        actual, [("up", 1.0, 1.0, october(1), 1.0, october(1)), ("down", *[None] * 5)]
    )


def test_shard_coverage_merges_nested_and_adjacent_ranges_but_splits_on_one_day_gap(
    spark,
):
    ranges = [(1, 10), (2, 3), (11, 12), (14, 14)]
    files = make_df(
        spark,
        "shard_files",
        [shard(f"A_{october(start)}_{october(end)}.csv") for start, end in ranges],
    )
    expected = [
        ("A", october(1), october(12), 3, 2),
        ("A", october(14), october(14), 1, 0),
    ]
    assert_rows_equal(
        shards.shard_coverage(shards.build_shard_manifest(files)), expected
    )
