"""End-to-end CLI tests, from CSV import to CSV report export."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from daybars import cli
from tests.compare import assert_rows_equal
from tests.tables import (
    member,
    make_quote,
    shard,
    make_shard_line,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path_factory):
    """Provide a helper that runs a query command and returns its full result as an Arrow table."""

    def run_command(*args):
        output = tmp_path_factory.mktemp("output") / "result"
        cli.main([*map(str, args), "--output", str(output), "--format", "parquet"])
        return pq.read_table(output)

    return run_command


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "market_breadth" in help_text
    assert all(name in help_text for name in cli.discover_queries())


def test_date_range_defaults_to_30_days_ending_today(run, tmp_path):
    days = [date.today() - timedelta(days_ago) for days_ago in (30, 29, 0, -1)]
    quotes = [make_quote(symbol, 0, trade_date=day) for symbol in "AB" for day in days]
    data_dir = write_tables(tmp_path, quotes=quotes, industry_members=map(member, "AB"))
    result = run("market_breadth", data_dir, "--symbols", "A", "--sorted")
    assert result.select(["trade_date", "up"]).to_pydict() == {
        "trade_date": days[1:3],
        "up": [1, 1],
    }


@pytest.mark.parametrize(
    ("option", "message"), [("2020-11-17", "download"), ("17.11.2020", "yyyyMMdd")]
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, option, message):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["clean_quotes", str(tmp_path), "--end", option])
    assert exc_info.value.code == 1
    assert message in capsys.readouterr().err


def test_csv_shards_to_reports_end_to_end(run, tmp_path):
    data_dir = tmp_path / "tables"
    workspace = tmp_path / "work"
    shard_dir = write_files(
        tmp_path / "shards",
        [shard("A_20201019_20201020.csv", make_shard_line("A", 20))],
    )
    members_csv = tmp_path / "members.csv"
    members_csv.write_text(
        ",date,wind_code,sec_name,wind_type1\n0,2020-10-01,A,Alpha,metals\n"
    )
    date_args = ("--start", "20201019", "--end", "2020-11-17")

    run("merge_shards", data_dir, "--folder", shard_dir, "--workspace", workspace)
    cli.main(["export_merged_csv", str(workspace), str(tmp_path / "merged")])
    membership_args = (f"--industry={members_csv}", f"--index={members_csv}")
    cli.main(
        [
            "import_csv",
            str(data_dir),
            f"--quotes={tmp_path / 'merged'}",
            *membership_args,
        ]
    )

    assert_rows_equal(
        run("sector_totals", data_dir, *date_args), [("metals", 1, 0, 0, 0.0)]
    )
    assert (
        run(
            "export_reports", data_dir, *date_args, "--workspace", workspace, "--merged"
        )["up"].to_pylist()
        == [1] * 4
    )
