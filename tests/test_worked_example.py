"""Tests for date-window reports against hand-calculated results for 18 bars."""

import pytest

from daybars import DateWindow, Market
from daybars.operators import breadth
from daybars.plans import quality, reports
from daybars.schemas import BAR_FIELDS
from tests.compare import assert_rows_equal
from tests.tables import (
    SUSPENDED,
    TRADING,
    make_df,
    member,
    october,
    make_quote,
    write_tables,
)

WINDOW = DateWindow.parse("20201019", "2020-10-26")

# symbol, day of October, the eight bar fields, volume
BARS = [
    ("A", 19, 1e8, 1.0, 11.0, 10.0, 11.0, TRADING, 11.0, 1, 100),
    ("A", 20, 1e8, 1.1, 12.1, 11.0, 12.1, TRADING, 12.1, 1, 100),
    ("A", 21, 1.25e7, 0.4, 13.31, 12.1, 12.5, TRADING, 13.31, 0, 100),
    ("A", 22, 1e8, -0.5, 12.5, 12.0, 12.0, TRADING, 13.75, 0, 100),
    ("A", 23, 1e8, 1.2, 13.2, 12.0, 13.2, TRADING, 13.2, 1, 100),
    ("A", 26, 1e8, 1.32, 14.52, 13.2, 14.52, TRADING, 14.52, 1, 100),
    ("A", 27, 1e8, 1.45, 15.97, 14.52, 15.97, TRADING, 15.97, 1, 100),
    ("B", 20, 2e8, 1.0, 11.0, 10.0, 11.0, TRADING, 11.0, 1, 200),
    ("B", 21, 0.0, 0.0, 11.0, 11.0, 11.0, SUSPENDED, 12.1, 0, 0),
    ("B", 22, 2e8, 1.1, 12.1, 11.0, 12.1, TRADING, 12.1, 1, 200),
    ("C", 20, 4e5, 0.0, 10.0, 10.0, 10.0, TRADING, 11.0, 0, None),
    ("C", 21, None, 1.0, 11.0, 10.0, 11.0, TRADING, 11.0, 1, 300),
    ("C", 22, 3e8, None, 11.0, 11.0, 11.0, TRADING, 12.1, 0, 300),
    ("D", 20, 5e7, 1.0, 11.0, 10.0, 11.0, TRADING, 11.0, 1, 50),
    ("D", 22, 5e7, 1.1, 12.1, 11.0, 12.1, TRADING, 12.1, 1, 50),
    ("E", 20, 9e8, 0.5, 10.5, 10.0, 10.5, TRADING, 10.5, 1, 900),
    ("F", 20, 9e8, -1.0, 10.0, 9.0, 9.0, TRADING, 11.0, -1, 900),
    ("G", 20, 9e8, 1.0, 11.0, 10.0, 11.0, TRADING, 11.0, 1, 900),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    fields = (*BAR_FIELDS, "volume")
    quotes = [
        make_quote(symbol, day, **dict(zip(fields, values, strict=True)))
        for symbol, day, *values in BARS
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        quotes=quotes,
        feed_bars=quotes,
        industry_members=[
            member("A", "Energy", "Alpha"),
            member("B", "Energy", "Best"),
            member("C", "Tech", "Gamma"),
            member("D", "Tech", "Delta"),
            member("E", "Tech", "*ST Echo"),
            member("F", "Tech", None),
        ],
        index_members=map(member, "AAC"),
        universe_members=map(member, "ABCDEFG"),
    )


def collect_symbol_days(df):
    return [(row.symbol, row.trade_date.day) for row in df.collect()]


def test_market_breadth_rounds_each_bar_and_leaves_missing_categories_null(
    spark, data_dir
):
    expected = [
        (october(20), 3, None, 1, 3.5),
        (october(21), 2, None, None, 0.13),
        (october(22), 2, 1, None, 6.5),
        (october(23), 1, None, None, 1.0),
        (october(26), 1, None, None, 1.0),
    ]
    assert_rows_equal(reports.market_breadth(spark, data_dir, WINDOW), expected)


def test_fill_zero_sets_missing_categories_to_zero(spark, data_dir):
    filled_df = breadth.market_breadth(
        Market(spark, data_dir, WINDOW).working_set(), fill_zero=True
    )
    assert (october(21), 2, 0, 0, 0.13) in filled_df.collect()


def test_index_breadth_deduplicates_members(spark, data_dir):
    assert (october(22), "大盘", None, 1, None, 4.0) in reports.index_breadth(
        spark, data_dir, WINDOW
    ).collect()


def test_sector_totals_count_symbol_days(spark, data_dir):
    expected = [("Energy", 6, 1, 0, 8.13), ("Tech", 3, 0, 1, 4.0)]
    assert_rows_equal(reports.sector_totals(spark, data_dir, WINDOW), expected)


def test_empty_symbol_filter_selects_none_for_breadth_and_all_for_snapshot(
    spark, data_dir
):
    empty_df = make_df(spark, "index_members", [])
    assert reports.market_breadth(spark, data_dir, WINDOW, empty_df).isEmpty()
    assert_rows_equal(
        reports.snapshot_breadth(spark, data_dir, october(20), empty_df),
        [(5, 1, 1, 3050)],
    )


def test_filtered_snapshot_includes_special_treatment_symbols(spark, data_dir):
    symbols_df = make_df(spark, "index_members", map(member, "EEF"))
    assert_rows_equal(
        reports.snapshot_breadth(spark, data_dir, october(20), symbols_df),
        [(1, 1, 0, 1800)],
    )


def test_first_limit_ups_require_exactly_one_limit_up_in_window(spark, data_dir):
    assert collect_symbol_days(reports.first_limit_ups(spark, data_dir, WINDOW)) == [
        ("C", 21)
    ]


def test_streaks_span_missing_dates_but_not_suspended_bars_or_window_start(
    spark, data_dir
):
    actual = collect_symbol_days(reports.consecutive_limit_ups(spark, data_dir, WINDOW))
    assert sorted(actual) == [("A", 23), ("A", 26), ("D", 20), ("D", 22)]


def test_broken_limit_up_touches_limit_and_closes_below(spark, data_dir):
    assert collect_symbol_days(reports.broken_limit_ups(spark, data_dir, WINDOW)) == [
        ("A", 21)
    ]


def test_limit_up_counts(spark, data_dir):
    assert_rows_equal(
        reports.limit_ups_per_symbol(spark, data_dir, WINDOW),
        [("A", 3), ("B", 2), ("C", 1), ("D", 2)],
    )
    assert_rows_equal(
        reports.sector_limit_up_counts(spark, data_dir, WINDOW),
        [("Energy", 5, 0, 2), ("Tech", 3, 1, 2)],
    )


def test_bar_sequence_returns_consecutive_row_numbers(spark, data_dir):
    assert [
        row.row_no for row in reports.bar_sequence(spark, data_dir, WINDOW).collect()
    ] == list(range(13))


def test_sort_quotes_orders_by_symbol_and_date(spark, data_dir):
    actual = collect_symbol_days(reports.sort_quotes(spark, data_dir, WINDOW))
    assert actual == sorted(actual)


def test_working_set_exclusions_include_reason(spark, data_dir):
    excluded_df = quality.working_set_exclusions(spark, data_dir, WINDOW).select(
        "symbol", "reason"
    )
    assert_rows_equal(
        excluded_df, [("E", "st"), ("F", "no_name"), ("G", "no_industry")]
    )


def test_missing_quotes_table_raises_with_download_hint(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="download"):
        reports.clean_quotes(
            spark, write_tables(tmp_path, industry_members=[member("A")])
        )
