"""Test running reports by name with default dates, industries inferred from the data, and downloaded data."""

import csv
from datetime import date

import pytest

from daybars.analysis import Analysis
from daybars.conventions import SCHEMES
from tests.compare import assert_rows_equal
from tests.tables import (
    member,
    october,
    make_quote,
    shard,
    make_shard_line,
    write_tables,
)


def test_dates_default_to_today_and_pivot_columns_to_member_industries(spark, tmp_path):
    quotes = [make_quote("A", 20), make_quote("A", 0, trade_date=date.today())]
    data_dir = write_tables(
        tmp_path,
        quotes=quotes,
        industry_members=[member("A", "tea"), member("B", "rice")],
    )
    pivot_df = Analysis(spark, data_dir).run("sector_pivot")
    assert pivot_df.columns[2:] == ["rice", "tea"]
    assert_rows_equal(
        pivot_df.filter("measure = 'up'"), [(date.today(), "up", None, 1.0)]
    )


def test_reports_run_on_refreshed_quotes_and_constituents(spark, tmp_path):
    workspace = str(tmp_path / "work")
    data_dir = write_tables(
        tmp_path / "tables",
        sector_catalogue=[
            {"sector_id": scheme, "scheme": scheme, "sector": f"all {scheme}"}
            for scheme in SCHEMES
        ],
        constituents=[
            {"sector_id": scheme, "snapshot_date": october(1), **member("A")}
            for scheme in SCHEMES
        ],
        feed_bars=[make_quote("A", 20), make_quote("A", 21, high_price=11.0, chg=-0.1)],
        shard_files=[],
    )
    Analysis(spark, data_dir, "20201019", "20201117").run(
        "refresh_and_report", workspace=workspace
    )

    analysis = Analysis(spark, workspace, "2020-10-20", "2020-10-30")
    assert_rows_equal(
        analysis.run("broken_limit_ups").select("symbol", "trade_date"),
        [("A", october(21))],
    )
    assert (
        analysis.run("sector_pivot").filter("measure = 'down'").first()["all industry"]
        == 1.0
    )
    assert analysis.run("weekly_bars").first().bars == 2
    with pytest.raises(FileNotFoundError, match="feed_bars"):
        analysis.run("quote_snapshot")


def test_analyze_download_pivots_arbitrary_sector_labels(spark, tmp_path):
    labels = ["Tea", "tea", "measure", "a.b `c`", '茶, "green"']
    data_dir = write_tables(
        tmp_path / "tables",
        sector_catalogue=[
            {"sector_id": label, "scheme": "industry", "sector": label}
            for label in labels
        ],
        constituents=[
            {"sector_id": label, "snapshot_date": october(1), **member("A")}
            for label in labels
        ],
        feed_bars=[],
        shard_files=[shard("A_20201020_20201020.csv", make_shard_line("A", 20))],
    )
    metrics_df = Analysis(spark, data_dir, end="20201021").run(
        "analyze_download", workspace=str(tmp_path / "work")
    )
    advancers_df = metrics_df.filter("report = 'sector_pivot' and measure = 'up'")
    assert_rows_equal(
        advancers_df.select("sector", "value"), [(label, 1.0) for label in labels]
    )
    [csv_path] = tmp_path.glob("work/reports/analysis/*/*/sector_pivot/*.csv")
    assert next(csv.reader(csv_path.read_text("utf-8").splitlines())) == [
        "trade_date",
        "measure",
        *sorted(labels),
    ]
