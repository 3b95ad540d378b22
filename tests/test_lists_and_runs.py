"""Tests for stored membership lists and the end-to-end jobs that write CSV reports."""

import csv
from pathlib import Path

import pytest

from daybars.period import STUDY_WINDOW
from daybars.plans import lists, nightly, nightly_sql
from daybars.sources.workspace import Workspace
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.tables import (
    make_df,
    member,
    october,
    make_quote,
    snapshot_mtimes,
    write_tables,
)


@pytest.fixture
def snapshots_dir(tmp_path):
    """Tables with one sector per scheme, containing A from October and B from December."""
    schemes = ("industry", "index", "universe")
    return write_tables(
        tmp_path / "tables",
        sector_catalogue=[
            {"sector_id": name, "scheme": name, "sector": f"all {name}"}
            for name in schemes
        ],
        constituents=[
            {
                "sector_id": name,
                "snapshot_date": october(day),
                "symbol": symbol,
                "sec_name": "",
            }
            for name in schemes
            for symbol, day in (("A", 1), ("B", 62))
        ],
    )


def read_csv_report(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read a report's part files in filename order and return the header and data rows."""
    parts = [
        [*csv.reader(part.read_text("utf-8").splitlines(True))]
        for part in sorted(folder.glob("*.csv"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def test_build_membership_overwrites_lists_and_defaults_to_today(
    spark, snapshots_dir, tmp_path
):
    workspace = str(tmp_path / "work")
    for as_of, symbol in ((october(61), "A"), (None, "B")):
        members = lists.build_membership(spark, snapshots_dir, as_of, workspace)
        assert_rows_equal(members.select("symbol"), [(symbol,)] * 3)


def test_build_membership_requires_catalogue_and_workspace_path(
    spark, snapshots_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="sector_catalogue"):
        lists.build_membership(spark, write_tables(tmp_path / "bare", constituents=[]))
    with pytest.raises(ValueError, match="path"):
        lists.build_membership(spark, snapshots_dir, workspace="")


def test_initialise_builds_only_missing_or_incomplete_lists(
    spark, snapshots_dir, tmp_path, stop_before_publishing
):
    workspace = tmp_path / "work"
    store = lists.ListStore(Workspace.open(spark, str(workspace)))
    custom_members = make_df(spark, "industry_members", [member("Z", name=None)] * 2)
    store.store("industry", custom_members)
    with stop_before_publishing("current/index"):
        store.store("index", custom_members)

    expected = [("index", "all index", "A", ""), ("universe", "all universe", "A", "")]
    expected += [("industry", "metals", "Z", None)] * 2
    assert_rows_equal(
        lists.initialise_membership(spark, snapshots_dir, october(5), str(workspace)),
        expected,
    )
    before = snapshot_mtimes(workspace)
    assert_rows_equal(
        lists.initialise_membership(spark, snapshots_dir, october(70), str(workspace)),
        expected,
    )
    assert snapshot_mtimes(workspace) == before


def test_exported_reports_are_complete_and_sorted_by_key(spark, sample_dir, tmp_path):
    exported = nightly.export_reports(spark, sample_dir, workspace=str(tmp_path))
    assert_matches_sql(exported, sample_dir, nightly_sql.EXPORT_REPORTS)
    folder = Path(
        Workspace.open(spark, str(tmp_path))
        .reports("export", STUDY_WINDOW)
        .folder()
        .path
    )
    for name, sql in nightly_sql.STANDARD_REPORTS.items():
        expected = run_sql(sample_dir, sql)
        header, rows = read_csv_report(folder / name)
        assert header == expected.column_names
        text_columns = [
            column
            for column in header
            if column in ("symbol", "trade_date", "sector", "sec_name")
        ]
        actual = [
            [row[header.index(column)] for column in text_columns] for row in rows
        ]
        assert actual == [
            [str(value) for value in row]
            for row in to_sorted_rows(expected.select(text_columns))
        ]


def test_export_replaces_previous_and_incomplete_exports(
    spark, tmp_path, stop_before_publishing
):
    tables_dir = tmp_path / "tables"
    workspace = str(tmp_path / "work")
    data_dir = write_tables(
        tables_dir,
        quotes=[make_quote("A", 20)],
        industry_members=[member("A")],
        index_members=[],
    )
    nightly.export_reports(spark, data_dir, workspace=workspace)
    with stop_before_publishing("reports/export"):
        nightly.export_reports(spark, data_dir, workspace=workspace)

    write_tables(tables_dir, quotes=[make_quote("A", 20, amt=2e8)])
    exported = nightly.export_reports(spark, data_dir, workspace=workspace).select(
        "report", "amount"
    )
    assert_rows_equal(
        exported,
        [("market_breadth", 2.0), ("sector_breadth", 2.0), ("sector_totals", 2.0)],
    )
    folder = Path(
        Workspace.open(spark, workspace).reports("export", STUDY_WINDOW).folder().path
    )
    assert read_csv_report(folder / "index_breadth") == (
        ["trade_date", "sector", "up", "down", "flat", "amount"],
        [],
    )


def test_interrupted_refresh_reuses_lists_and_shards(
    spark, sample_dir, tmp_path, stop_before_publishing
):
    with stop_before_publishing("/quotes/"):
        nightly.refresh_and_report(spark, sample_dir, workspace=str(tmp_path))
    before = snapshot_mtimes(tmp_path / "lists"), snapshot_mtimes(tmp_path / "shards")
    assert all(before)
    report = nightly.refresh_and_report(spark, sample_dir, workspace=str(tmp_path))
    assert_matches_sql(report, sample_dir, nightly_sql.REFRESH_AND_REPORT)
    assert (
        snapshot_mtimes(tmp_path / "lists"),
        snapshot_mtimes(tmp_path / "shards"),
    ) == before
