"""Tests for refetch planning, history repair and report restatements. The malformed files are synthetic."""

import pytest

from daybars import DateWindow
from daybars.plans import ingest, quality, repair, reports
from daybars.sources.workspace import Workspace
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.tables import (
    timestamp_at,
    member,
    october,
    make_quote,
    shard,
    make_shard_line,
    write_tables,
)


@pytest.fixture
def damaged_dir(tmp_path):
    """Tables for trading days 21-23 and 26-28. A is missing the 23rd and differs from the feed on the 26th and 28th."""
    complete = [make_quote("B", day) for day in (21, 22, 23, 26, 27, 28)]
    return write_tables(
        tmp_path / "tables",
        quotes=[*complete, *(make_quote("A", day) for day in (21, 22, 26, 27, 28))],
        feed_bars=[
            *complete,
            *(make_quote("A", day) for day in (21, 22, 23, 27)),
            make_quote("A", 26, chg=None),
        ]
        * 2,
        shard_files=[
            shard("A_20201001_20201021.csv", make_shard_line("A", 21), "cut", "cut"),
            shard("A_20200901_20200902.csv", header="error"),
            shard("A_20201021_20201028.csv"),
            shard("Z_20201201_20201202.csv", header="error"),
            shard("Z_20201210_20201211.csv", header="error"),
            shard("notes.txt"),
        ],
    )


def test_refetch_ranges_merge_unless_separated_by_trading_day(spark, damaged_dir):
    ranges = [
        ("A", -29, 21, 2, 0, 0),
        ("A", 23, 26, 0, 1, 2),
        ("A", 28, 28, 0, 0, 1),
        ("Z", 62, 72, 2, 0, 0),
    ]
    expected = [
        (symbol, october(start), october(end), *counts)
        for symbol, start, end, *counts in ranges
    ]
    assert_rows_equal(repair.refetch_plan(spark, damaged_dir), expected)


def test_interrupted_repair_resumes_and_archives_replaced_bars(
    spark, damaged_dir, tmp_path, stop_before_publishing
):
    workspace = tmp_path / "work"
    with stop_before_publishing("repair/repaired"):
        repair.repair_history(spark, damaged_dir, workspace=str(workspace))
    repaired = repair.repair_history(
        spark, damaged_dir, workspace=str(workspace)
    ).filter("symbol = 'A'")
    outcomes = (
        "confirmed",
        "untouched",
        "inserted",
        "corrected",
        "untouched",
        "unconfirmed",
    )
    expected = zip(
        map(october, (21, 22, 23, 26, 27, 28)),
        (0.1, 0.1, 0.1, None, 0.1, 0.1),
        outcomes,
    )
    assert_rows_equal(repaired.select("trade_date", "chg", "outcome"), expected)
    assert_rows_equal(
        repair.replaced_bars(spark, str(workspace)).select("trade_date", "chg"),
        [(october(26), 0.1)],
    )
    assert len([*workspace.glob("repair/*/*.done")]) == 3


def test_late_deliveries_restate_only_changed_metrics(spark, tmp_path):
    published = [
        make_quote("A", 1, amt=1e7),
        make_quote("A", 2),
        make_quote("B", 2, chg=-1.0),
        make_quote("A", 3),
    ]
    late = [
        make_quote("A", 1, amt=3e7),
        make_quote("A", 2, chg=-1.0),
        make_quote("B", 2),
        make_quote("A", 3),
        make_quote("A", 63),
    ]
    quotes = published + [
        {**row, "landed_at": timestamp_at(0.001)}
        for row in [*late, make_quote("B", 62, amt=None)]
    ]
    data_dir = write_tables(
        tmp_path,
        quotes=quotes,
        industry_members=map(member, "AB"),
        index_members=[member("B")],
    )
    amount_change = (october(1), "amount", 0.1, 0.3, 0.2)
    count_change = (october(62), "up", 0.0, 1.0, 1.0)
    scopes = (
        ("market_breadth", None),
        ("sector_breadth", "metals"),
        ("index_breadth", "大盘"),
    )
    expected = [(*scope, *amount_change) for scope in scopes[:2]] + [
        (*scope, *count_change) for scope in scopes
    ]
    # The opposite revisions to A and B on the 2nd cancel out, except in the index, which contains only B.
    expected += [
        (*scopes[2], october(2), "up", 0.0, 1.0, 1.0),
        (*scopes[2], october(2), "down", 1.0, 0.0, -1.0),
    ]
    assert {
        *quality.report_restatements(spark, data_dir, cut_off=timestamp_at(0)).collect()
    } == {*expected}


def test_restatement_causes_include_superseded_late_revisions(spark, tmp_path):
    def make_delivery(symbol, quote_id, hours, **fields):
        return make_quote(
            symbol, 1, quote_id=quote_id, landed_at=timestamp_at(hours), **fields
        )

    quotes = [
        make_delivery("A", 9, -1, amt=9e8),
        make_delivery("A", 8, 0),
        make_delivery("A", 1, 1),
        make_delivery("A", 2, 1, amt=3e8, chg=-1.0),
        make_delivery("A", 3, 2, amt=1.5e8),
        make_delivery("B", 4, 1, amt=float("nan"), chg=0.0),
        make_delivery("S", 5, 1),
    ]
    industry = [member("A"), member("B"), member("S", name="*ST")]
    data_dir = write_tables(
        tmp_path, quotes=quotes, industry_members=industry, index_members=[]
    )
    causes = quality.restatement_causes(
        spark, data_dir, cut_off=timestamp_at(0)
    ).filter("report = 'market_breadth'")
    # A was revised from up to down and back, so neither count is restated.
    expected = [
        ("amount", 2, 1, 2.0, 0.5),
        ("amount", 3, 2, -1.5, 0.5),
        ("flat", 4, None, 1.0, 1.0),
    ]
    assert_rows_equal(
        causes.select(
            "measure", "quote_id", "previous_quote_id", "contribution", "difference"
        ),
        expected,
    )


@pytest.fixture
def false_streak_dir(tmp_path):
    """A's gap on the 22nd creates a false limit-up streak. In the feed, B's starts a day earlier and C's is longer."""

    def make_bars(symbol, flags):
        return [
            make_quote(symbol, day, limit_flag=int(flag))
            for day, flag in enumerate(flags, 21)
            if flag != " "
        ]

    return write_tables(
        tmp_path / "tables",
        quotes=[*make_bars("A", "1 1"), *make_bars("B", "011"), *make_bars("C", "110")],
        feed_bars=[
            *make_bars("A", "1 1"),
            make_quote("A", 22, chg=-0.1),
            *make_bars("B", "111"),
            *make_bars("C", "111"),
        ],
        shard_files=[],
        industry_members=map(member, "ABC"),
        index_members=[member("A")],
    )


def test_repair_reports_changes_despite_interruptions(
    spark, false_streak_dir, tmp_path, stop_before_publishing
):
    workspace = str(tmp_path / "work")
    for commit_path in ("work/quotes", "repair/report_changes", "repair/repaired"):
        with stop_before_publishing(commit_path):
            repair.repaired_history_reports(
                spark, false_streak_dir, workspace=workspace
            )
    changes = repair.repaired_history_reports(
        spark, false_streak_dir, workspace=workspace
    )
    expected = [
        ("limit_up_streaks", "A", october(21), "ended", None, None, 2, None),
        ("limit_up_streaks", "B", october(22), "ended", None, None, 2, None),
        ("limit_up_streaks", "B", october(21), "created", None, None, None, 3),
        ("limit_up_streaks", "C", october(21), "changed", None, None, 2, 3),
        ("market_breadth", None, october(22), "changed", None, 1, None, None),
        ("sector_breadth", None, october(22), "changed", 0, 1, None, None),
        ("index_breadth", None, october(22), "created", None, 1, None, None),
    ]
    columns = (
        "report",
        "symbol",
        "trade_date",
        "change",
        "old_down",
        "new_down",
        "old_bars",
        "new_bars",
    )
    assert_rows_equal(changes.select(*columns), expected)

    assert_rows_equal(
        reports.market_breadth(spark, workspace).filter("down = 1"),
        [(october(22), 2, 1, None, 3.0)],
    )
    assert reports.trading_dates(spark, workspace).count() == 3
    assert quality.coverage_gaps(spark, workspace).isEmpty()


def test_repaired_bars_override_stale_shards_but_not_newer_downloads(spark, tmp_path):
    workspace = str(tmp_path / "work")

    def write_inputs(name, close, *files):
        feed = [
            make_quote("A", 20),
            make_quote("A", 35, close_price=close),
            make_quote("A", 40),
        ]
        return write_tables(
            tmp_path / name,
            universe_members=[member("A")],
            feed_bars=feed,
            shard_files=files,
        )

    def download(data_dir, end):
        merged = ingest.download_and_merge(
            spark, data_dir, DateWindow(october(19), october(end)), workspace=workspace
        )
        return to_sorted_rows(
            merged.filter(f"trade_date = '{october(35)}'").select("close_price")
        )

    assert download(write_inputs("faulty", 1.0), 48) == [(1.0,)]
    outcomes = repair.repair_history(
        spark, write_inputs("corrected", 2.0), workspace=workspace
    )
    assert_rows_equal(
        outcomes.select("outcome"), zip(["untouched", "corrected", "untouched"])
    )
    versions = Workspace.open(spark, workspace).quotes.contents().months.values()
    assert [int(version[:10]) for version in versions] == [1, 2]

    stale_shard = shard("Z_20201001_20201117.csv", make_shard_line("A", 35, close=1.0))
    assert download(write_inputs("with a stale file", 2.0, stale_shard), 48) == [(2.0,)]
    assert download(write_inputs("without it again", 2.0), 48) == [(2.0,)]
    assert download(write_inputs("later", 3.0), 49) == [(3.0,)]
