"""Tests that reports built from monthly summaries match a full recompute and that only changed months are refreshed."""

from random import Random

import pytest

from daybars import DateWindow
from daybars.operators import limits, working_set
from daybars.plans import nightly
from daybars.schemas import BAR_KEY
from daybars.sources.monthly_view import MonthlyView, compute_fingerprint
from daybars.sources.workspace import Workspace
from tests.compare import assert_rows_equal
from tests.tables import (
    make_df,
    member,
    october,
    make_quote,
    shard,
    make_shard_line,
    snapshot_mtimes,
)

AUTUMN_WINDOW = DateWindow(october(-30), october(61))
SEPTEMBER = "2020-09-01"
OCTOBER = "2020-10-01"
NOVEMBER = "2020-11-01"


def make_shards_df(spark, *days):
    files = (
        shard(f"A_{october(day)}_{october(day)}.csv", make_shard_line("A", day))
        for day in days
    )
    return make_df(spark, "shard_files", files)


def test_limit_up_outline_preserves_streaks_in_any_window(spark):
    rng = Random(5)
    bar_keys = [
        (str(symbol), day)
        for symbol in range(40)
        for day in rng.sample(range(-29, 62), rng.choice([3, 9, 70]))
    ]
    bars = make_df(
        spark,
        "quotes",
        [
            make_quote(*key, limit_flag=rng.choice([1, 0, 0, -1, None]))
            for key in bar_keys
        ],
    )
    outline = limits.limit_up_outline(bars)
    assert outline.count() < bars.count() / 2
    for window in (
        AUTUMN_WINDOW,
        DateWindow(october(-3), october(33)),
        DateWindow(october(10), october(20)),
    ):
        flagged_dfs = [
            limits.flag_limit_up_streaks(working_set.filter_to_window(df, window))
            for df in (outline, bars)
        ]
        assert_rows_equal(*(df.select(*BAR_KEY, "in_streak") for df in flagged_dfs))


def test_monthly_view_refresh_reflects_merges_repairs_and_deletes(
    spark, tmp_path, stop_before_publishing
):
    workspace = Workspace.open(spark, str(tmp_path))
    view = MonthlyView(workspace.root / "closes", "trade_date date, close_price double")

    def refresh(fingerprint=""):
        return view.refresh(
            workspace.quotes,
            lambda bars: bars.select("trade_date", "close_price").dropna(),
            fingerprint,
        )

    assert refresh() == [] and view.read(AUTUMN_WINDOW).isEmpty()
    workspace.quotes.merge_all(make_shards_df(spark, 0, 1))
    assert refresh() == [SEPTEMBER, OCTOBER]

    workspace.quotes.merge_all(make_shards_df(spark, 0, 1, 32))
    with stop_before_publishing("closes"):
        refresh()
    assert view.read(AUTUMN_WINDOW).count() == 2
    assert refresh() == [NOVEMBER]
    mtimes_before = snapshot_mtimes(tmp_path)
    assert refresh() == [] and snapshot_mtimes(tmp_path) == mtimes_before

    workspace.quotes.repair(
        make_df(spark, "quotes", [make_quote("A", 1, close_price=None)]), None
    )
    assert refresh() == [OCTOBER]
    assert_rows_equal(
        view.read(AUTUMN_WINDOW), [(october(0), 10.0), (october(32), 10.0)]
    )
    assert refresh("other lists") == [SEPTEMBER, OCTOBER, NOVEMBER]

    workspace.quotes.merge_all(make_shards_df(spark, 32))
    refresh()
    assert_rows_equal(view.read(AUTUMN_WINDOW), [(october(32), 10.0)])


def test_streak_spans_months_without_rereading_earlier_partition(spark, tmp_path):
    workspace = Workspace.open(spark, str(tmp_path))
    members = make_df(spark, "industry_members", [member("A")])
    workspace.quotes.repair(
        make_df(
            spark, "quotes", [make_quote("A", 30), make_quote("A", 31, limit_flag=1)]
        ),
        None,
    )
    assert (
        nightly.build_reports_from_summaries(
            workspace, members, members, AUTUMN_WINDOW
        )["first_limit_ups"].count()
        == 1
    )

    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("quotes/*/bars/*/*.parquet")
    }
    # Corrupt the October partition so that any attempt to read it fails.
    for path in original_files:
        path.write_bytes(b"not Parquet")
    workspace.quotes.repair(
        make_df(spark, "quotes", [make_quote("A", 33, limit_flag=1)]), None
    )
    reports = nightly.build_reports_from_summaries(
        workspace, members, members, AUTUMN_WINDOW
    )
    assert_rows_equal(
        reports["consecutive_limit_ups"].select("trade_date"),
        [(october(31),), (october(33),)],
    )
    assert_rows_equal(reports["sector_totals"], [("metals", 3, 0, 0, 3.0)])

    for path, content in original_files.items():
        path.write_bytes(content)
    reclassified_members = make_df(spark, "industry_members", [member("A", "fuels")])
    assert_rows_equal(
        nightly.build_reports_from_summaries(
            workspace, reclassified_members, members, AUTUMN_WINDOW
        )["sector_totals"],
        [("fuels", 3, 0, 0, 3.0)],
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    tables = [
        "(1, null), (2, 2)",
        "(2, 2), (1, null)",
        "(null, 1), (2, 2)",
        "(1, null), (2, 2), (2, 2), (2, 2)",
    ]
    fingerprints = [compute_fingerprint(spark.sql(f"VALUES {rows}")) for rows in tables]
    assert fingerprints[0] == fingerprints[1] and len({*fingerprints}) == 3
