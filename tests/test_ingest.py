"""Tests for shard planning, ingestion, validation and merging. The malformed files are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import col

from daybars import DateWindow
from daybars.plans import ingest
from daybars.sources.bar_files import render_shards
from daybars.sources.file_stores import ShardStore
from daybars.sources.filesystem import Location
from daybars.sources.workspace import Workspace
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.tables import (
    SHARD_HEADER,
    timestamp_at,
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

DIRTY_FILES = [
    shard(
        "A_20201001_20201021.csv",
        make_shard_line("A", 20, close=1.0),
        "",
        "2020-10-21,A,cut",
        SHARD_HEADER,
        make_shard_line("", 21),
        make_shard_line("A", 21, close=2.0),
    ),
    shard(
        "A_2020-10-30_2020-10-20.csv",
        make_shard_line("A", 20, close=3.0),
        make_shard_line("A", 20, close=4.0),
    ),
    shard("B %+_20201001_20201021.csv", "0,refused", header=",ERROR_TEXT"),
    {**shard("C_20201001_20201021.csv"), "csv_text": ""},
    shard("notes.txt", header="hello"),
    shard(".D_20201001_20201021.csv"),
    shard("_notes", header="hello"),
]


@pytest.fixture
def feed_dir(tmp_path):
    """Tables where A's stored data ends early, B has none, C covers exactly the window, and D is not in the feed."""
    return write_tables(
        tmp_path / "tables",
        universe_members=map(member, "ABCD"),
        feed_bars=[
            make_quote(symbol, day)
            for symbol in "ABC"
            for day in (9, 10, 19, 48, 49, 70)
        ]
        * 2,
        shard_files=[
            shard("A_20201001_20201010.csv", make_shard_line("A", 2)),
            shard("C_2020-10-19_20201117.csv"),
        ],
    )


def test_backfill_plan_covers_window_and_extends_to_stored_data(spark, tmp_path):
    end_days = [("early", 0), ("inside", 32), ("inside", 5), ("late", 62)]
    files = [shard(f"{symbol}_20200901_{october(end)}.csv") for symbol, end in end_days]
    data_dir = write_tables(
        tmp_path,
        shard_files=files,
        universe_members=map(member, ["new", "early", "inside"]),
    )
    expected = [
        ("new", True, None, october(19), october(48)),
        ("early", True, october(0), october(0), october(48)),
        ("inside", True, october(32), october(19), october(48)),
        ("late", False, october(62), october(19), october(62)),
    ]
    assert_rows_equal(ingest.backfill_plan(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [ingest.shard_manifest, ingest.validate_shards, ingest.merge_shards]
)
def test_folder_input_matches_table_input_and_is_not_modified(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "tables", shard_files=DIRTY_FILES)
    sidecar_files = map(shard, ["_SUCCESS", ".notes.txt.crc", ".5f1c.part"])
    folder = write_files(tmp_path / "my files", [*DIRTY_FILES, *sidecar_files])
    before = snapshot_mtimes(tmp_path)
    assert_rows_equal(job(spark, data_dir, folder=folder), job(spark, data_dir))
    assert snapshot_mtimes(tmp_path) == before


def test_merge_keeps_last_line_of_latest_shard_and_quarantines_invalid_input(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, shard_files=DIRTY_FILES)
    workspace = str(tmp_path / "work")
    merged = ingest.merge_shards(spark, data_dir, workspace=workspace)
    assert_rows_equal(
        merged.select("trade_date", "close_price"),
        [(october(20), 4.0), (october(21), 2.0)],
    )
    expected = [
        ("A_20201001_20201021.csv", 4, "2020-10-21,A,cut", "bad_width"),
        ("A_20201001_20201021.csv", 5, SHARD_HEADER, "bad_date"),
        ("A_20201001_20201021.csv", 6, make_shard_line("", 21), "no_symbol"),
        ("B %+_20201001_20201021.csv", None, ",ERROR_TEXT\n0,refused\n", "bad_header"),
        ("C_20201001_20201021.csv", None, "", "empty"),
        ("notes.txt", None, "hello\n", "bad_name"),
        ("_notes", None, "hello\n", "bad_name"),
    ]
    assert_rows_equal(Workspace.open(spark, workspace).quotes.rejects(), expected)


def test_restart_writes_only_unfinished_shards(spark, feed_dir, tmp_path):
    landing_dir = tmp_path / "work" / "shards"
    first_run = to_sorted_rows(
        ingest.download_and_merge(spark, feed_dir, workspace=str(landing_dir.parent))
    )
    names = [
        "A_20201010_20201117.csv",
        "B_20201019_20201117.csv",
        "D_20201019_20201117.csv",
    ]
    names = [
        f"{hashlib.sha256(name[:1].encode()).hexdigest()[:2]}/{name}" for name in names
    ]
    assert {
        path.relative_to(landing_dir).as_posix() for path in landing_dir.rglob("*.csv")
    } == {*names}
    assert (landing_dir / names[2]).read_text() == f"{SHARD_HEADER}\n"
    expected_keys = [("A", 2), ("A", 10), ("A", 19), ("A", 48), ("B", 19), ("B", 48)]
    assert [row[:2] for row in first_run] == [
        (symbol, october(day)) for symbol, day in expected_keys
    ]

    # Simulate a run that was interrupted while writing B's shard.
    partial_dir = tmp_path / "stopped" / "shards"
    existing_files = {names[0]: (landing_dir / names[0]).read_text("utf-8")}
    existing_files[f"{names[1][:3]}.b.part"] = f"{SHARD_HEADER}\n2020-10-19,B,1"
    write_files(
        partial_dir,
        [
            {"file_name": name, "csv_text": text}
            for name, text in existing_files.items()
        ],
    )
    before = snapshot_mtimes(partial_dir)
    assert_rows_equal(
        ingest.download_and_merge(spark, feed_dir, workspace=str(partial_dir.parent)),
        first_run,
    )
    written = {
        path
        for path, _ in snapshot_mtimes(partial_dir).items() - before.items()
        if path.suffix == ".csv"
    }
    assert written == {partial_dir / name for name in names[1:]}


def test_rerun_for_same_window_reuses_plan(
    spark, feed_dir, tmp_path, stop_before_publishing
):
    workspace = tmp_path / "work"

    def get_csv_mtimes():
        return {
            path: mtime
            for path, mtime in snapshot_mtimes(workspace).items()
            if path.suffix == ".csv"
        }

    with stop_before_publishing("shards/manifest"):
        ingest.write_shards(spark, feed_dir, workspace=str(workspace))
    before = get_csv_mtimes()
    expected = to_sorted_rows(ingest.write_shards(spark, feed_dir))
    for _ in range(2):
        assert_rows_equal(
            ingest.write_shards(spark, feed_dir, workspace=str(workspace)), expected
        )
    assert len(before) == 3 and get_csv_mtimes() == before

    write_tables(tmp_path / "tables", universe_members=[member("E")])
    ingest.write_shards(spark, feed_dir, workspace=str(workspace))
    assert [path.name for path in get_csv_mtimes().keys() - before.keys()] == [
        "E_20201019_20201117.csv"
    ]


def test_narrower_window_picks_up_corrected_and_new_bars(spark, tmp_path):
    def download(name, first_day, *feed):
        data_dir = write_tables(
            tmp_path / name,
            universe_members=[member("A")],
            feed_bars=feed,
            shard_files=[],
        )
        window = DateWindow(october(first_day), october(48))
        return ingest.download_and_merge(
            spark, data_dir, window, workspace=str(tmp_path / "work")
        )

    download("before", 19, make_quote("A", 20), make_quote("A", 22))
    merged = download(
        "after",
        21,
        make_quote("A", 20),
        make_quote("A", 22, close_price=7.0),
        make_quote("A", 23),
    )
    assert_rows_equal(
        merged.select("trade_date", "close_price"),
        zip(map(october, (20, 22, 23)), (10.0, 7.0, 10.0)),
    )


def test_shards_are_named_after_filename_safe_symbols(spark, tmp_path):
    safe = ["^HSI", "A B", "浦" * 27, ".A", "~%5E", "A,B:C"]
    unsafe = ["A_B", "A/B", "", "浦" * 90]
    symbols = safe + unsafe
    landing_dir = tmp_path / "work" / "shards"
    feed = [make_quote(symbol, 20) for symbol in symbols]
    data_dir = write_tables(
        tmp_path / "tables",
        universe_members=map(member, symbols),
        feed_bars=feed,
        shard_files=[],
    )
    written = ingest.write_shards(spark, data_dir, workspace=str(landing_dir.parent))
    assert {path.name for path in landing_dir.glob("??/*")} == {
        f"{symbol}_20201019_20201117.csv" for symbol in safe
    }
    for df in (written, ingest.backfill_plan(spark, data_dir, folder=str(landing_dir))):
        assert_rows_equal(df.select("symbol"), zip(symbols))
    assert ingest.missing_symbols(spark, data_dir, folder=str(landing_dir)).isEmpty()


@pytest.mark.parametrize(
    "job", [ingest.validate_shards, ingest.merge_shards, ingest.upsert_quotes]
)
def test_job_reads_each_file_once(spark, tmp_path, text_reads, job):
    job(spark, write_tables(tmp_path, shard_files=DIRTY_FILES, quotes=[])).collect()
    assert text_reads.value == len(DIRTY_FILES)


def test_folder_manifest_does_not_open_files(spark, tmp_path, capsys):
    ingest.shard_manifest(
        spark, str(tmp_path), folder=write_files(tmp_path, DIRTY_FILES)
    ).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("packed", [False, True])
def test_incremental_download_starts_at_previous_end_date(
    spark, feed_dir, tmp_path, packed
):
    options = {"workspace": str(tmp_path / "work"), "packed": packed}
    ingest.write_shards(spark, feed_dir, **options)
    written = ingest.write_shards(
        spark, feed_dir, DateWindow(october(60), october(75)), **options
    )
    expected = [(48, 75, 48), (48, 75, 49), (48, 75, 70)]
    actual = written.filter("symbol = 'B'").select(
        "shard_start", "shard_end", "trade_date"
    )
    assert_rows_equal(actual, [tuple(map(october, days)) for days in expected])


@pytest.mark.parametrize("packed", [False, True])
def test_store_does_not_overwrite_existing_shards(spark, tmp_path, packed):
    store = ShardStore(Location(spark, str(tmp_path / "store")), packed)
    for symbols, status in (("A", "old"), ("AB", "new")):
        bars = make_df(
            spark,
            "feed_bars",
            [make_quote(symbol, 1, trade_status=status) for symbol in symbols],
        )
        store.add(
            render_shards(
                bars.withColumns(
                    dict.fromkeys(("shard_start", "shard_end"), col("trade_date"))
                )
            )
        )
    assert_rows_equal(
        store.files().select("symbol", col("csv_text").contains("old")),
        [("A", True), ("B", False)],
    )


def test_interrupted_upsert_resumes_and_is_idempotent(
    spark, tmp_path, stop_before_publishing
):
    lines = [make_shard_line("A", day, close=5.0) for day in (20, 21, 22)]
    data_dir = write_tables(
        tmp_path,
        quotes=[
            make_quote("A", 19),
            make_quote("A", 20, landed_at=timestamp_at(1)),
            make_quote("A", 21),
        ],
        shard_files=[shard("A_20201020_20201022.csv", *lines, landed=1)],
    )

    def upsert():
        table = ingest.upsert_quotes(spark, data_dir, workspace=str(tmp_path / "work"))
        return [
            (row.close_price, row.outcome)
            for row in table.orderBy("trade_date").collect()
        ]

    with stop_before_publishing("upserted_quotes/0000000002"):
        upsert()
    assert upsert() == [
        (10.0, "kept"),
        (10.0, "kept"),
        (5.0, "replaced"),
        (5.0, "inserted"),
    ]
    assert upsert() == [(10.0, "kept"), (10.0, "kept"), (5.0, "kept"), (5.0, "kept")]
