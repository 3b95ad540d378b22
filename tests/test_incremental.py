"""Tests that incremental refreshes read only new data and match a full merge. The corrupt files are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybars import DateWindow, Market
from daybars.analysis import Analysis
from daybars.plans import ingest, ingest_sql, streams
from daybars.sources import quote_table
from daybars.sources.bar_files import render_shards
from daybars.sources.file_stores import ShardStore
from daybars.sources.filesystem import Location
from daybars.sources.workspace import Workspace
from daybars.streaming.quotes import MergedShards, QuoteRefresh
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.tables import (
    make_df,
    member,
    october,
    make_quote,
    shard,
    make_shard_line,
    snapshot_mtimes,
    write_files,
    write_tables,
)

OCTOBER = DateWindow(october(19), october(35))
NOVEMBER = DateWindow(october(35), october(61))


@pytest.fixture
def market_dir(tmp_path):
    """Write tables where A has a September shard, C's covers only the first default window, and D_E is invalid in shard names."""
    symbols = ["A", "B", "C", "D_E"]
    return write_tables(
        tmp_path / "tables",
        universe_members=map(member, symbols),
        feed_bars=[
            make_quote(symbol, day)
            for symbol in symbols
            for day in (19, 31, 35, 48, 49, 61)
        ],
        shard_files=[
            shard("A_20200901_20200930.csv", make_shard_line("A", -5), "cut"),
            shard(
                "C_20201019_20201117.csv",
                make_shard_line("C", 19, close=1.0),
                make_shard_line("C", 48, close=1.0),
            ),
            shard("D_E_20201019_20201117.csv", make_shard_line("D_E", 20)),
        ],
    )


def add_shard(store, symbol, day):
    bars = make_df(store.location.spark, "feed_bars", [make_quote(symbol, day)])
    store.add(
        render_shards(
            bars.withColumns(
                dict.fromkeys(("shard_start", "shard_end"), col("trade_date"))
            )
        )
    )


@pytest.mark.parametrize("job", [ingest.download_and_merge, ingest.incremental_refresh])
def test_second_refresh_skips_processed_shards_and_unaffected_partitions(
    spark, market_dir, tmp_path, job
):
    work_dir = tmp_path / "work"
    baseline_dir = str(tmp_path / "apart")
    ingest.write_shards(spark, market_dir, OCTOBER, workspace=baseline_dir)
    full_merge_df = ingest.download_and_merge(
        spark, market_dir, NOVEMBER, workspace=baseline_dir
    )

    job(spark, market_dir, OCTOBER, workspace=str(work_dir))
    earlier_month_files = {
        path: path.read_bytes()
        for path in work_dir.glob("quotes/*/bars/month=2020-[01][09]-01/*.parquet")
    }
    # Delete the processed shards and corrupt the earlier partitions so that any attempt to read them fails.
    for path in work_dir.glob("shards/**/*.csv"):
        path.unlink()
    for path in earlier_month_files:
        path.write_bytes(b"not Parquet")
    job(spark, market_dir, NOVEMBER, workspace=str(work_dir))
    for path, content in earlier_month_files.items():
        path.write_bytes(content)

    quotes = Workspace.open(spark, str(work_dir)).quotes
    assert_rows_equal(quotes.read().select(full_merge_df.columns), full_merge_df)
    versions = {
        month: int(version[:10]) for month, version in quotes.contents().months.items()
    }
    assert versions == {"2020-09-01": 1, "2020-10-01": 1, "2020-11-01": 2}
    assert_rows_equal(
        quotes.rejects().select("reason"), [("bad_width",), ("bad_name",)]
    )
    assert {"month=2020-11-01"} == {
        file.split("/")[-2] for file in quotes.read(NOVEMBER).inputFiles()
    }

    mtimes_before = snapshot_mtimes(work_dir / "quotes") | snapshot_mtimes(
        work_dir / "shards"
    )
    job(spark, market_dir, NOVEMBER, workspace=str(work_dir))
    assert (
        snapshot_mtimes(work_dir / "quotes") | snapshot_mtimes(work_dir / "shards")
        == mtimes_before
    )


@pytest.mark.parametrize("packed", [False, True])
def test_refresh_recovers_from_failure_at_each_commit_and_is_idempotent(
    spark, market_dir, tmp_path, stop_before_publishing, packed
):
    def refresh():
        return ingest.incremental_refresh(
            spark, market_dir, workspace=str(tmp_path / "work"), packed=packed
        )

    manifests = [f"manifest/000000000{version}" for version in (1, 2, 3)]
    for commit in (
        *manifests[:2],
        "quotes/0000000001",
        "plans/20201031",
        manifests[2],
        "quotes/0000000002",
    ):
        with stop_before_publishing(commit):
            refresh()
    for _ in range(2):
        assert_matches_sql(refresh(), market_dir, ingest_sql.INCREMENTAL_REFRESH)


def test_refresh_accepts_date_strings_and_is_visible_to_reports(
    spark, market_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    for start, end, last_day in (
        ("20201019", "2020-11-17", 48),
        (None, "20201130", 61),
    ):
        actual = Analysis(spark, market_dir, start, end).run(
            "incremental_refresh", workspace=work_dir
        )
        assert Market(spark, work_dir).bars().agg(F.max("trade_date")).first()[
            0
        ] == october(last_day)
    assert_matches_sql(actual, market_dir, ingest_sql.INCREMENTAL_REFRESH)


def test_out_of_order_incremental_merges_match_full_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quote_table, "MAX_LEDGERS", 2)
    rng, files = Random(0), []
    for shard_index in range(24):
        lines = [
            make_shard_line(
                rng.choice("AB"), rng.choice([0, 1, 31, 32]), close=rng.random()
            )
            for _ in range(3)
        ]
        files.append(
            shard(
                f"{shard_index}_20201001_2020110{rng.randint(1, 3)}.csv", *lines, "cut"
            )
        )
    quotes = Workspace.open(spark, str(tmp_path / "work")).quotes
    for offset in range(0, 24, 6):
        quotes.merge_new(
            make_df(spark, "shard_files", files[max(offset - 2, 0) : offset + 6])
        )
    expected = run_sql(
        write_tables(tmp_path, shard_files=files), ingest_sql.MERGE_SHARDS
    )
    assert_rows_equal(quotes.read().select(expected.column_names), expected)
    assert quotes.rejects().count() == 24 and len(quotes.contents().ledgers) == 2


def test_merge_tracks_modified_and_deleted_files_and_restores_superseded_rows(
    spark, tmp_path
):
    shard_dir = tmp_path / "files"
    work_dir = str(tmp_path / "work")

    def merge(*files):
        merged = ingest.merge_shards(
            spark, str(tmp_path), write_files(shard_dir, files), work_dir
        )
        return (
            to_sorted_rows(merged.select("close_price")),
            Workspace.open(spark, work_dir).quotes.rejects().count(),
        )

    older_shard = shard("A_20201001_20201020.csv", make_shard_line("A", 20, close=1.0))
    newer_filename = "A_20201001_20201130.csv"
    assert merge(
        older_shard,
        shard(
            newer_filename,
            make_shard_line("A", 20, 2.0),
            make_shard_line("A", 40),
            "cut",
        ),
    ) == ([(2.0,), (10.0,)], 1)
    assert merge(shard(newer_filename, make_shard_line("A", 20, close=3.0))) == (
        [(3.0,)],
        0,
    )
    (shard_dir / newer_filename).unlink()
    assert merge() == ([(1.0,)], 0)


@pytest.mark.parametrize("packed", [False, True])
def test_streaming_ingest_matches_batch_merge_across_restarts(
    spark, market_dir, tmp_path, stop_before_publishing, packed
):
    download_options = {"workspace": str(tmp_path / "work"), "packed": packed}
    store_dir = str(tmp_path / "work" / "shards")

    def run_stream():
        return to_sorted_rows(
            streams.stream_shard_ingest(
                spark, market_dir, str(tmp_path / "live"), folder=store_dir
            )
        )

    current_rows = []
    for window in (OCTOBER, NOVEMBER):
        with stop_before_publishing("shards/manifest"):
            ingest.write_shards(spark, market_dir, window, **download_options)
        assert run_stream() == current_rows
        ingest.write_shards(spark, market_dir, window, **download_options)
        with stop_before_publishing("merged_shards/bars"):
            run_stream()
        previous_rows, current_rows = current_rows, run_stream()
        assert_rows_equal(
            current_rows, ingest.merge_shards(spark, market_dir, folder=store_dir)
        )
        assert len(current_rows) > len(previous_rows) and "D_E" in {
            symbol for symbol, *_ in current_rows
        }


def test_stream_reads_each_shard_exactly_once_after_compaction_and_marker_cleanup(
    spark, tmp_path
):
    store = ShardStore(Location(spark, str(tmp_path / "store")), packed=True)
    recorded_batches = []

    class Recorder(MergedShards):
        def update(self, batch, batch_id):
            recorded_batches.append(sorted(int(row.symbol) for row in batch.collect()))

    for shard_number in range(1, 10):
        add_shard(store, str(shard_number), 1)
        if shard_number in (6, 9):
            Recorder(Location(spark, str(tmp_path / "early"))).catch_up(
                store.stream(1 if shard_number == 9 else None)
            )
    for marker in (tmp_path / "store" / "manifest").glob("000000000[1-7]-*.done"):
        marker.unlink()
    Recorder(Location(spark, str(tmp_path / "late"))).catch_up(store.stream())
    assert recorded_batches == [[*range(1, 7)], [7], [8], [9], [*range(1, 10)]]


def test_streaming_refresh_picks_up_new_shards(spark, tmp_path):
    workspace = Workspace.open(spark, str(tmp_path))
    query = QuoteRefresh(workspace.root / "live", workspace.quotes).start(
        workspace.shards.stream(), "100 milliseconds"
    )
    try:
        for day in (1, 2):
            add_shard(workspace.shards, "A", day)
            query.processAllAvailable()
            assert workspace.read_quotes().count() == day
    finally:
        query.stop()
