"""Tests that streaming tables match their batch SQL regardless of batching, arrival order and restarts."""

import os

import pytest

from daybars import Market
from daybars.plans import ingest_sql, streams, streams_sql
from daybars.sources.filesystem import Location
from daybars.sources.tables import stream_table
from daybars.streaming.breadth import SectorBreadth
from daybars.streaming.limit_ups import LimitUpAlerts, OpenStreaks
from daybars.streaming.quotes import CurrentBars, MergedShards
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    SUSPENDED,
    timestamp_at,
    make_df,
    member,
    october,
    make_quote,
    read_rows,
    shard,
    make_shard_line,
    write_files,
    write_tables,
)

# (query, source table, last table written by each batch, SQL for the expected result)
STREAMS = [
    (streams.stream_shard_ingest, "shard_files", "bars", ingest_sql.MERGE_SHARDS),
    (streams.stream_current_bars, "quotes", "bars", streams_sql.COUNTED_CURRENT_BARS),
    (
        streams.stream_sector_breadth,
        "quotes",
        "breadth",
        streams_sql.SECTOR_BREADTH_HISTORY,
    ),
    (
        streams.stream_limit_up_alerts,
        "quotes",
        "alert_log",
        streams_sql.LIMIT_UP_ALERTS,
    ),
    (streams.stream_open_streaks, "quotes", "streaks", streams_sql.OPEN_STREAKS),
    (streams.stream_landing_monitor, "quotes", "hours", streams_sql.HOURLY_LANDINGS),
]


@pytest.fixture
def industry(spark):
    return make_df(
        spark,
        "industry_members",
        [member("A"), member("A"), member("B"), member("S", name="ST")],
    )


@pytest.mark.parametrize(
    ("query", "source", "table", "sql"),
    STREAMS,
    ids=[row[0].__name__ for row in STREAMS],
)
def test_restart_after_mid_batch_failure_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, stop_before_publishing, query, source, table, sql
):
    rows = read_rows(awkward_dir, source)
    tables_dir = tmp_path / "tables"
    options = {"workspace": str(tmp_path / "work"), "files_per_batch": 1}
    data_dir = write_tables(
        tables_dir, industry_members=read_rows(awkward_dir, "industry_members")
    )
    write_tables(tables_dir, **{source: rows[0::3]})
    write_tables(tables_dir, **{source: rows[1::3]})
    with stop_before_publishing(f"/{table}/0000000002"):
        query(spark, data_dir, **options)
    write_tables(tables_dir, **{source: rows[2::3]})
    assert_matches_sql(query(spark, data_dir, **options), data_dir, sql)


def test_shard_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    shard_dir = tmp_path / "files"
    workspace = tmp_path / "work"

    def ingest():
        bars_df = streams.stream_shard_ingest(
            spark, str(tmp_path), str(workspace), folder=str(shard_dir)
        )
        return bars_df.select("trade_date", "close_price")

    write_files(
        shard_dir,
        [shard("A_20201001_20201030.csv", make_shard_line("A", 20, close=2.0), "cut")],
    )
    assert_rows_equal(ingest(), [(october(20), 2.0)])
    old_shard = shard(
        "A_20201001_20201020.csv",
        make_shard_line("A", 19, close=1.0),
        make_shard_line("A", 20, close=1.0),
    )
    write_files(
        shard_dir,
        [
            old_shard,
            {"file_name": "B_20201001_20201020.csv", "csv_text": ""},
            shard("_stray", header="x"),
        ],
    )
    os.utime(shard_dir / old_shard["file_name"], (1e9, 1e9))
    assert_rows_equal(ingest(), [(october(19), 1.0), (october(20), 2.0)])
    rejects_df = MergedShards(
        Location(spark, str(workspace / "live" / "merged_shards"))
    ).rejects()
    expected = [
        ("A_20201001_20201030.csv", 3, "cut", "bad_width"),
        ("B_20201001_20201020.csv", None, "", "empty"),
        ("_stray", None, "x\n", "bad_name"),
    ]
    assert_rows_equal(rejects_df, expected)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, quotes=[make_quote("A", 1)])
    bars = CurrentBars(Location(spark, str(tmp_path / "live")))
    query = bars.start(
        stream_table(spark, data_dir, "quotes"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path, quotes=[make_quote("A", 1, chg=-1.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        bars.read().drop("quote_id", "landed_at", "deliveries"),
        Market(spark, data_dir).bars(),
    )


def test_resuming_table_without_checkpoint_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path, quotes=[make_quote("A", 2)])
    bars = CurrentBars(Location(spark, str(tmp_path / "live")))
    bars.update(make_df(spark, "quotes", [make_quote("A", 1)]), 1)
    with pytest.raises(ValueError, match="no progress"):
        bars.catch_up(stream_table(spark, data_dir, "quotes"))


def test_corrections_reclassify_symbol_and_remove_retracted_day(
    spark, tmp_path, industry
):
    breadth = SectorBreadth(Location(spark, str(tmp_path)), industry)
    breadth.update(
        make_df(
            spark,
            "quotes",
            [make_quote("A", 1), make_quote("A", 2), make_quote("A", 3)],
        ),
        1,
    )
    breadth.update(
        make_df(
            spark,
            "quotes",
            [make_quote("A", 1, chg=-1.0), make_quote("A", 2, trade_status=SUSPENDED)],
        ),
        2,
    )
    assert_rows_equal(
        breadth.read(),
        [("metals", october(1), 0, 1, 0, 1.0), ("metals", october(3), 1, 0, 0, 1.0)],
    )


def test_breadth_is_unaffected_by_compaction_and_membership_changes(
    spark, tmp_path, industry
):
    for version in range(1, 10):
        members_df = (
            industry
            if version == 1
            else make_df(spark, "industry_members", [member("A", "fuels")])
        )
        breadth = SectorBreadth(Location(spark, str(tmp_path)), members_df)
        batch = [
            make_quote("A", 1, chg=(-1.0) ** version, amt=version * 1e7),
            make_quote("B", 1 + version % 2, chg=0.0),
        ]
        breadth.update(make_df(spark, "quotes", batch), version)
    assert_rows_equal(
        breadth.read(),
        [("metals", october(1), 0, 1, 1, 1.9), ("metals", october(2), 0, 0, 1, 1.0)],
    )


def test_alert_is_logged_once_in_first_triggering_batch(spark, tmp_path, industry):
    alerts = LimitUpAlerts(Location(spark, str(tmp_path)), industry)
    first_batch = [
        make_quote("A", 1, limit_flag=1),
        make_quote("B", 1, landed_at=timestamp_at(5)),
        make_quote("S", 1, limit_flag=1),
    ]
    second_batch = [
        make_quote("A", 1, limit_flag=1, landed_at=timestamp_at(1)),
        make_quote("B", 1, limit_flag=1, landed_at=timestamp_at(2)),
    ]
    for version, batch in ((1, first_batch), (2, second_batch), (2, second_batch)):
        alerts.update(make_df(spark, "quotes", batch).select(*alerts.reads), version)
    assert_rows_equal(
        alerts.alert_log(),
        [("A", october(1), timestamp_at(0), 1), ("B", october(1), timestamp_at(2), 2)],
    )
    assert_rows_equal(
        alerts.read(),
        [
            ("A", october(1), timestamp_at(0), timestamp_at(1), 2, True),
            ("B", october(1), timestamp_at(2), timestamp_at(2), 1, False),
        ],
    )


def test_late_bar_splits_streak_and_correction_merges_it(spark, tmp_path, industry):
    streaks = OpenStreaks(Location(spark, str(tmp_path)), industry)
    batches = [
        ([make_quote("A", day, limit_flag=1) for day in (1, 2, 4)], (3, 3, 3)),
        ([make_quote("A", 3, limit_flag=None)], (1, 2, 3)),
        ([make_quote("A", 3, limit_flag=1)], (4, 4, 4)),
    ]
    for version, (batch, expected) in enumerate(batches, start=1):
        streaks.update(make_df(spark, "quotes", batch), version)
        assert_rows_equal(streaks.read(), [("A", october(4), *expected)])


def test_late_bars_split_and_merge_streak_across_months(spark, tmp_path, industry):
    streaks = OpenStreaks(Location(spark, str(tmp_path)), industry)
    batches = [
        (
            [
                make_quote("A", -2),
                *(make_quote("A", day, limit_flag=1) for day in (-1, 0, 32, 33, 34)),
            ],
            (5, 5, 5),
        ),
        ([make_quote("A", 15)], (3, 3, 5)),
        ([make_quote("A", 15, limit_flag=1), make_quote("A", 33)], (1, 4, 5)),
    ]
    for version, (batch, expected) in enumerate(batches, start=1):
        streaks.update(make_df(spark, "quotes", batch), version)
        assert_rows_equal(streaks.read(), [("A", october(34), *expected)])


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (OpenStreaks, [("A", october(32), 2, 2, 2)]),
        (
            SectorBreadth,
            [
                ("metals", october(31), 1, 0, 0, 1.0),
                ("metals", october(32), 0, 0, 1, 1.0),
            ],
        ),
    ],
)
def test_batch_prunes_unaffected_month_partitions(
    spark, tmp_path, industry, table, expected
):
    live_table = table(Location(spark, str(tmp_path)), industry)
    live_table.update(
        make_df(
            spark, "quotes", [make_quote("A", 31, limit_flag=1), make_quote("A", 32)]
        ),
        1,
    )
    # Corrupt the October partition so that any attempt to read it fails.
    [october_file] = tmp_path.glob("bars/*/month=2020-10-01/*.parquet")
    october_file.write_bytes(b"not Parquet")
    live_table.update(
        make_df(spark, "quotes", [make_quote("A", 32, limit_flag=1, chg=0.0)]), 2
    )
    assert_rows_equal(live_table.read(), expected)
