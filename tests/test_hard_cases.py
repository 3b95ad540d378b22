"""Tests for each query's trickiest business rule, using small inputs and hand-computed expected results.

October 2020 began on a Thursday, so days 19 and 26 are Mondays. The default window is (19, 48].
"""

import pytest

from daybars.plans import (
    history,
    ingest,
    limit_history,
    lists,
    quality,
    reports,
    requests,
)
from tests.compare import assert_rows_equal
from tests.tables import (
    SUSPENDED,
    TRADING,
    timestamp_at,
    member,
    october,
    make_quote,
    shard,
    make_shard_line,
    write_tables,
)

# A is in two industries and marked ST in only one; B is duplicated; S has only an ST name.
INDUSTRY = [
    member("A"),
    member("A", "fuels", "*ST A"),
    member("B"),
    member("B"),
    member("S", "telecom", "ST"),
]
CATALOGUE = [
    {"sector_id": name, "scheme": "industry", "sector": name}
    for name in ("metals", "fuels")
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given quotes and tables, with default membership and catalogue tables."""

    def run_query(query, *quotes, **tables):
        defaults = {
            "industry_members": INDUSTRY,
            "index_members": [member("B")],
            "sector_catalogue": CATALOGUE,
        }
        return query(
            spark, write_tables(tmp_path, quotes=quotes, **(defaults | tables))
        )

    return run_query


def make_constituent(
    sector: str, day: int, symbol: str, name: str | None = "Plain"
) -> dict:
    return {
        "sector_id": sector,
        "snapshot_date": october(day),
        "symbol": symbol,
        "sec_name": name,
    }


def make_request(
    request_id: int, start: str | None, end: str | None, symbols: str | None
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(23),
        "start_text": start,
        "end_text": end,
        "symbol_list": symbols,
    }


def make_limit_up_quotes(symbol: str, *days: int) -> list[dict]:
    return [make_quote(symbol, day, limit_flag=1) for day in days]


def test_preview_sorts_by_code_point_and_keeps_suspended_bars(run):
    quotes = [
        make_quote(symbol, day, trade_status=SUSPENDED)
        for symbol in "aB"
        for day in (22, 21, 20, 19)
    ]
    actual = run(reports.preview_quotes, *quotes, industry_members=map(member, "aB"))
    assert [(row.symbol, row.trade_date.day) for row in actual.collect()] == [
        *zip("BBBaa", (20, 21, 22, 20, 21))
    ]


def test_sector_slice_includes_st_symbol_that_is_non_st_in_another_sector(run):
    industry = [
        member("A"),
        *[member("A", "machinery", "ST A")] * 2,
        member("S", "machinery", "ST"),
    ]
    actual = run(
        reports.sector_slice,
        make_quote("A", 20, chg=None),
        make_quote("S", 20),
        industry_members=industry,
    )
    assert_rows_equal(actual, [(october(20), 0, 0, 0, 1.0)])


def test_classify_moves_excludes_suspended_bars_and_missing_changes(run):
    quotes = [
        make_quote("A", day, chg=chg)
        for day, chg in enumerate([1e-9, -0.0, -1.0, None, float("nan")], 20)
    ]
    actual = run(
        reports.classify_moves,
        *quotes,
        make_quote("B", 20, chg=0.0, trade_status=SUSPENDED),
    )
    assert_rows_equal(
        actual.select("trade_date", "direction"),
        [(october(20), "上涨"), (october(21), "平"), (october(22), "下跌")],
    )


def test_quote_snapshot_returns_deduplicated_universe_bars_for_snapshot_date(run):
    feed = [
        *[make_quote("S", 48, chg=float("inf"))] * 2,
        make_quote("S", 47),
        make_quote("unlisted", 48),
    ]
    actual = run(
        reports.quote_snapshot,
        feed_bars=feed,
        universe_members=[member("S", name="ST")] * 2,
    )
    assert_rows_equal(
        actual.select("symbol", "chg", "volume", "trade_status"),
        [("S", None, 100, TRADING)],
    )


def test_limit_up_stocks_uses_latest_flag_and_non_st_memberships_only(run):
    revised_quotes = [
        make_quote("B", 21, landed_at=timestamp_at(1)),
        *make_limit_up_quotes("B", 21),
    ]
    suspended_quote = make_quote(
        "A", 20, limit_flag=1, trade_status=SUSPENDED, amt=2.5e6
    )
    actual = run(
        reports.limit_up_stocks,
        suspended_quote,
        *revised_quotes,
        *make_limit_up_quotes("B", 19, 48),
        *make_limit_up_quotes("S", 20),
    )
    expected = [
        ("A", october(20), "metals", "Plain", 0.03),
        ("B", october(48), "metals", "Plain", 1.0),
    ]
    assert_rows_equal(actual.select(actual.columns[:5]), expected)


def test_multiple_sectors_or_duplicate_quotes_do_not_count_as_repeat_limit_ups(run):
    quotes = make_limit_up_quotes("A", 19, 20, 20) + make_limit_up_quotes("B", 20, 40)
    actual = run(
        reports.repeat_limit_ups,
        *quotes,
        industry_members=[member("A"), member("A", "fuels"), member("B")],
    )
    assert_rows_equal(
        actual.select("symbol", "trade_date"), [("B", october(20)), ("B", october(40))]
    )


def test_sector_is_in_report_when_its_st_symbol_is_non_st_in_another_sector(run):
    industry = [*INDUSTRY, member("C", "Metals ")]
    quotes = (
        make_quote("A", 20),
        make_quote("S", 20),
        make_quote("C", 20, trade_status=SUSPENDED),
    )
    actual = run(reports.distinct_sectors, *quotes, industry_members=industry)
    assert_rows_equal(
        actual,
        [("metals", True), ("fuels", True), ("telecom", False), ("Metals ", False)],
    )


def test_trading_dates_come_from_index_members(run):
    actual = run(
        reports.trading_dates,
        make_quote("A", 20),
        make_quote("B", 21, trade_status=SUSPENDED),
        make_quote("B", 33, chg=None),
    )
    assert_rows_equal(actual, [(october(33), "2020-11-02")])


def test_sector_pivot_stays_aligned_with_nulls_on_non_trading_dates(run):
    actual = run(
        reports.sector_pivot,
        make_quote("B", 20, chg=-1.0),
        make_quote("A", 21, amt=3e8),
    )
    first_day_rows = [
        (october(20), *cells)
        for cells in zip(
            ("up", "down", "flat", "amount"), [None] * 4, (0.0, 1.0, 0.0, 1.0)
        )
    ]
    second_day_rows = [
        (october(21), measure, value, value)
        for measure, value in {"up": 1, "down": 0, "flat": 0, "amount": 3}.items()
    ]
    assert_rows_equal(
        actual.select("trade_date", "measure", "fuels", "metals"),
        first_day_rows + second_day_rows,
    )


def test_breadth_series_reports_zero_counts_as_null_except_for_sectors(run):
    actual = run(
        reports.breadth_series, make_quote("A", 21), make_quote("B", 20, chg=-1.0)
    ).filter("measure = 'up'")
    expected = [
        ("market", None, ["2020-10-20", "2020-10-21"], [None, 1.0]),
        ("index", None, ["2020-10-20"], [None]),
        ("sector", "metals", ["2020-10-20", "2020-10-21"], [0.0, 1.0]),
        ("sector", "fuels", ["2020-10-21"], [1.0]),
    ]
    assert_rows_equal(actual.drop("measure"), expected)


def test_missing_symbols_accepts_malformed_shards_but_ignores_invalid_filenames(run):
    files = [
        shard(f"{stem}_20201002.csv", header="x")
        for stem in ("A_20201001", "B_20200230", "c_20201001")
    ]
    assert_rows_equal(
        run(
            ingest.missing_symbols,
            shard_files=files,
            universe_members=map(member, "ABBC"),
        ),
        [("B",), ("C",)],
    )


def test_quote_history_uses_inclusive_date_range_per_symbol(run):
    feed = [
        make_quote(symbol, day) for symbol in "ABZ" for day in (9, 10, 19, 48, 49)
    ] * 2
    files = [shard("A_20201010_20201001.csv"), shard("Z_20201001_20201010.csv")]
    actual = run(
        ingest.quote_history,
        feed_bars=feed,
        shard_files=files,
        universe_members=map(member, "ABC"),
    )
    assert_rows_equal(
        actual.select("symbol", "trade_date"),
        zip("AAABB", map(october, (10, 19, 48, 19, 48))),
    )


def test_stack_shards_maps_columns_by_header_and_counts_blank_lines_in_line_no(run):
    lines = "20201020,5.0,A,nan,9", "", "2020-10-20,1.5,A,1e2,9", "2020-10-20,1,,1,9"
    files = [
        shard("any.csv", *lines, header=",VOLUME,WIND_CODE,AMT,AMT"),
        shard("other.CSV", make_shard_line("A", 1)),
    ]
    actual = run(ingest.stack_shards, shard_files=files).select(
        "line_no", "symbol", "amt", "chg", "volume"
    )
    assert_rows_equal(actual, [(2, "A", None, None, 5), (4, "A", 100.0, None, None)])


def test_sector_constituents_uses_latest_snapshot_per_sector(run):
    rows = [
        make_constituent("metals", 1, "A"),
        make_constituent("metals", 48, "B"),
        make_constituent("fuels", 1, "C"),
        make_constituent("fuels", 49, "D"),
    ]
    actual = run(
        lists.sector_constituents,
        constituents=[*rows, make_constituent("unknown", 1, "E")],
    )
    assert_rows_equal(
        actual.select("sector", "symbol"), [("metals", "B"), ("fuels", "C")]
    )


def test_non_st_members_excludes_only_exact_st_substring_or_missing_name(run):
    names = ["BEST", "st", "ＳＴ", " ", " ", "", None]
    actual = run(
        lists.non_st_members,
        industry_members=[member("A", name=name) for name in names],
    )
    assert_rows_equal(actual.select("sec_name"), [("st",), ("ＳＴ",), (" ",)])


def test_membership_interval_spans_missing_snapshot_but_ends_on_name_change(run):
    names_by_day = {1: None, 3: None, 4: "", 6: ""}
    rows = [
        make_constituent("metals", day, "A", name) for day, name in names_by_day.items()
    ]
    actual = run(
        lists.membership_history,
        constituents=[
            *rows,
            make_constituent("fuels", 2, "B"),
            make_constituent("metals", 5, "B"),
        ],
    )
    expected = [
        (None, october(1), october(4)),
        ("", october(4), october(5)),
        ("", october(6), None),
    ]
    assert_rows_equal(
        actual.filter("symbol = 'A'").select("sec_name", "valid_from", "valid_to"),
        expected,
    )


def test_audit_reports_all_defects_of_latest_bar_version_only(run):
    invalid_quote = make_quote(
        "A",
        1,
        quote_id=7,
        amt=-1.0,
        chg=float("nan"),
        high_price=12.0,
        low_price=11.5,
        close_price=11.0,
    )
    corrected_quotes = [
        make_quote("B", 1, amt=-1.0),
        make_quote("B", 1, close_price=None, limit_flag=1, trade_status=SUSPENDED),
    ]
    defects = (
        "missing_value",
        "negative_amt",
        "price_order",
        "above_limit",
        "flag_mismatch",
    )
    assert_rows_equal(
        run(quality.audit_quotes, invalid_quote, *corrected_quotes),
        [("A", october(1), defect, 7) for defect in defects],
    )


def test_weekend_does_not_create_or_split_coverage_gap(run):
    actual = run(
        quality.coverage_gaps,
        make_quote("A", 22),
        make_quote("A", 27),
        *(make_quote("B", day) for day in (23, 26, 27, 28)),
    )
    assert_rows_equal(actual, [("A", october(23), october(26), 2)])


def test_any_non_trading_status_is_suspension_and_trailing_period_stays_open(run):
    suspended_quotes = [
        make_quote("A", day, trade_status=status)
        for day, status in ((1, None), (5, f"{TRADING} "), (9, ""))
    ]
    expected = [
        ("A", october(1), october(5), 2, october(8), False),
        ("A", october(9), october(9), 1, None, None),
    ]
    assert_rows_equal(
        run(
            quality.suspension_spells,
            *suspended_quotes,
            make_quote("A", 8, limit_flag=None),
        ),
        expected,
    )


def test_request_window_defaults_use_utc_date_and_are_null_for_invalid_end_date(run):
    rows = [
        make_request(1, None, "", "b, A,,b,B"),
        make_request(2, "", "20200230", ",,"),
    ]
    rows.append(make_request(3, "20201020", "2020-10-20", None))
    expected = [
        (1, october(32), october(62), True, "20201101-20201201", " A,B,b"),
        (2, None, None, False, None, ""),
        (3, october(20), october(20), False, "20201020-20201020", None),
    ]
    assert_rows_equal(run(requests.request_windows, analysis_requests=rows), expected)


def test_watchlist_defaults_to_universe_only_when_null_or_empty(run):
    rows = [
        make_request(request_id, "bad", "20201020", symbols)
        for request_id, symbols in enumerate([None, "", ",", "Z,Z, A"])
    ]
    feed = [
        make_quote("A", 20),
        make_quote("A", 20),
        make_quote("Z", 20, chg=None, volume=5),
    ]
    tables = {
        "analysis_requests": [*rows, make_request(9, None, "bad", None)],
        "universe_members": [member("A")] * 2,
    }
    actual = run(requests.watchlist_snapshots, feed_bars=feed, **tables).drop(
        "trade_date"
    )
    assert_rows_equal(
        actual, [(0, 1, 0, 0, 100), (1, 1, 0, 0, 100), (2, 0, 0, 0, 0), (3, 0, 0, 0, 5)]
    )


def test_point_in_time_breadth_uses_membership_as_of_trade_date(run):
    rows = [
        make_constituent("metals", 2, "A"),
        make_constituent("metals", 4, "A", "ST"),
    ]
    rows += [make_constituent("fuels", 3, "A"), make_constituent("fuels", 5, "B")]
    actual = run(
        history.point_in_time_sector_breadth,
        *(make_quote("A", day) for day in range(1, 7)),
        constituents=rows,
    )
    assert_rows_equal(
        actual.select("sector", "trade_date"),
        zip(["metals"] * 2 + ["fuels"] * 2, map(october, (2, 3, 3, 4))),
    )


def test_rollup_totals_do_not_double_count_multi_sector_symbols(run):
    actual = run(
        history.breadth_rollup,
        make_quote("A", 31),
        make_quote("A", 32, chg=0.0),
        make_quote("B", 32, chg=-1.0),
    )
    expected = [
        ("sector", "metals", None, 2, 1, 1, 1, 3.0),
        ("sector", "fuels", None, 1, 1, 0, 1, 2.0),
        ("month", None, october(1), 1, 1, 0, 0, 1.0),
        ("month", None, october(32), 2, 0, 1, 1, 2.0),
        ("total", None, None, 2, 1, 1, 1, 3.0),
    ]
    assert_rows_equal(actual.filter("grain != 'sector_month'"), expected)


def test_advance_decline_line_accumulates_across_missing_days(run):
    quotes = (
        make_quote("A", 1),
        make_quote("B", 1),
        make_quote("B", 2, chg=None),
        make_quote("B", 40, chg=-1.0),
    )
    actual = (
        run(history.advance_decline_line, *quotes)
        .filter("sector = 'metals'")
        .drop("sector")
    )
    assert_rows_equal(
        actual, [(october(1), 2, 2), (october(2), 0, 2), (october(40), -1, 1)]
    )


def test_breadth_oscillator_does_not_decay_over_missing_days(run):
    actual = run(
        history.breadth_oscillator,
        make_quote("B", 1),
        make_quote("B", 40, chg=-1.0),
        make_quote("B", 41, chg=0.0),
    )
    expected = [(1, 1.0, 1.0, 0.0), (-1, 0.8, 0.9, -0.1), (0, 0.72, 0.855, -0.135)]
    assert_rows_equal(actual.drop("sector", "trade_date"), expected)


def test_turnover_leaders_break_ties_by_symbol_and_report_share_of_sector_total(run):
    quotes = [make_quote(symbol, 1, amt=1.0) for symbol in "aBCDEFGHIJ"] + [
        make_quote("z", 1, amt=10.0),
        make_quote("y", 1, amt=-5.0),
    ]
    actual = run(
        history.sector_turnover_leaders,
        *quotes,
        industry_members=map(member, "aBCDEFGHIJyz"),
    )
    expected = [
        (1, "z", 0.5),
        *((rank, symbol, 0.05) for rank, symbol in enumerate("BCDEFGHIJ", 2)),
    ]
    assert_rows_equal(actual.select("place", "symbol", "turnover_share"), expected)


def test_weekly_bars_end_on_sunday_and_use_last_non_null_close(run):
    quotes = [
        make_quote("A", 20, close_price=9.0, high_price=12.0, limit_flag=1),
        make_quote("A", 23, close_price=5.0, trade_status=SUSPENDED),
        make_quote("A", 25, close_price=None, low_price=8.0),
        make_quote("A", 26, amt=None),
    ]
    expected = [
        ("A", october(19), 2, 1, 12.0, 8.0, 9.0, 2e8),
        ("A", october(26), 1, 0, 10.5, 9.5, 10.0, None),
    ]
    assert_rows_equal(run(history.weekly_bars, *quotes), expected)


def test_streak_continuation_rate_counts_only_symbols_with_next_bar(run):
    quotes = (
        *make_limit_up_quotes("A", 1, 5),
        *make_limit_up_quotes("B", 1),
        make_quote("B", 2, limit_flag=None),
        *make_limit_up_quotes("C", 1),
    )
    actual = run(
        limit_history.streak_ladder, *quotes, industry_members=[*INDUSTRY, member("C")]
    )
    assert_rows_equal(
        actual, [(october(1), 1, 3, 2, 1, 0.5), (october(5), 2, 1, 0, 0, None)]
    )


def test_inconsistent_bar_counts_as_both_sealed_and_broken_limit_up(run):
    inconsistent_quote = make_quote("A", 1, limit_flag=1, high_price=11.0)
    quotes = (
        inconsistent_quote,
        make_quote("B", 1, high_price=11.0),
        make_quote("B", 2, high_price=10.999),
    )
    assert_rows_equal(
        run(limit_history.daily_limit_sentiment, *quotes),
        [("metals", october(1), 1, 2, 1 / 3)],
    )


def test_streak_truncated_by_rolling_window_counts_as_first_limit_up(run):
    later_quotes = (make_quote("S", day) for day in (30, 31, 32))
    actual = run(
        limit_history.rolling_limit_up_counts,
        *make_limit_up_quotes("A", 1, 2),
        *later_quotes,
    )
    expected = [(1, 1, 1, 0), (2, 2, 0, 2), (30, 2, 0, 2), (31, 1, 1, 0)]
    assert_rows_equal(
        actual, [(october(day), "metals", *counts) for day, *counts in expected]
    )


def test_follow_through_skips_suspended_bars_and_interpolates_median(run):
    events = *make_limit_up_quotes("A", 1), make_quote(
        "B", 1, limit_flag=1, high_price=11.0
    )
    later_quotes = [
        make_quote("A", 2, close_price=1.0, trade_status=SUSPENDED),
        make_quote("A", 3, close_price=12.0),
    ]
    later_quotes += [make_quote("B", day, close_price=12.0 - day) for day in (2, 3, 4)]
    expected = [
        ("metals", "limit_up", 1, 2, 1, 1.1, 1.1),
        ("metals", "limit_up", 3, 1, 0, 0.8, 0.8),
    ]
    assert_rows_equal(
        run(limit_history.limit_up_follow_through, *events, *later_quotes), expected
    )
