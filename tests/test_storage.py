"""Tests for table durability after failed writes and scratch storage in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit
from daybars.sources.filesystem import Location
from daybars.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    new_scratch_path,
    rolling_table,
    short_lived_shuffles,
    temporary_tables,
)
from daybars.sources.versioned import KeyedTable, SnapshotTable, get_active_versions
from tests.compare import assert_rows_equal


def make_stub_session(conf):
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(Location(spark, str(tmp_path)), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])


def test_read_without_committed_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(Location(spark, str(tmp_path / "absent")), "id bigint").read()


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(
        Location(spark, str(tmp_path)),
        "id bigint, seen bigint",
        lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen")),
        sort_by="id",
    )
    assert table.read().isEmpty()
    for version in range(1, 11):
        updates_df = spark.range(version, numPartitions=1).withColumn(
            "seen", lit(1).cast("bigint")
        )
        table.upsert(updates_df, version)
        table.upsert(updates_df, version)
    assert_rows_equal(table.read(), [(key, 10 - key) for key in range(10)])
    assert_rows_equal(table.read(2), [(0, 2), (1, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    with pytest.raises(ValueError, match="version 10"):
        table.upsert(updates_df, 1)


def test_active_versions_are_bounded_and_contain_each_upsert_once():
    upserts_by_version = {}
    for latest in range(1, 600):
        compacted = set(get_active_versions(latest - 1)) - set(
            get_active_versions(latest)
        )
        upserts_by_version[latest] = [
            latest,
            *(
                upsert
                for version in compacted
                for upsert in upserts_by_version[version]
            ),
        ]
        active = get_active_versions(latest)
        assert sorted(
            upsert for version in active for upsert in upserts_by_version[version]
        ) == list(range(1, latest + 1))
        assert len(active) <= 21


def test_cleanup_removes_temporary_tables_and_preserves_other_directories(
    spark, tmp_path
):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with temporary_tables(spark, "trial") as materialize, short_lived_shuffles(spark):
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Location(spark, file).exists()
    assert (
        not Location(spark, file).exists()
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )
    Location(spark, str(tmp_path)).remove_early()
    assert tmp_path.exists()


def test_rolling_table_retains_only_latest_state(spark):
    files, state_df = [], spark.range(2, numPartitions=1)
    with rolling_table(spark, "trial") as materialize:
        for _ in range(3):
            state_df = materialize(state_df.withColumn("id", col("id") + 10))
            files += state_df.inputFiles()
        assert_rows_equal(state_df, [(30,), (31,)])
        assert [Location(spark, file).exists() for file in files] == [
            False,
            False,
            True,
        ]
    assert not Location(spark, files[-1]).exists()


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "trial").path.startswith(
        "hdfs:///shared/daybars-trial-"
    )
