"""Tests that file writes and row numbering give the same result when tasks fail partway and are retried."""

from pyspark.sql.functions import col, format_string, lit, repeat

from daybars.operators.ordering import with_row_number
from daybars.sources.file_stores import ShardStore
from daybars.sources.filesystem import Location
from tests.compare import assert_rows_equal
from tests.tables import october


def test_each_file_is_fully_written_exactly_once(spark, tmp_path, dying_once):
    shards_df = spark.range(400).select(
        col("id").cast("string").alias("symbol"),
        *(lit(october(1)).alias(name) for name in ("shard_start", "shard_end")),
        format_string("%d_20201001_20201001.csv", "id").alias("file_name"),
        repeat(lit("line\n"), 500).alias("csv_text"),
    )
    store = ShardStore(Location(spark, str(tmp_path)))
    store.add(dying_once(shards_df))
    assert_rows_equal(store.files().drop("landed_at", "run_no"), shards_df)


def test_row_numbers_have_no_gaps_or_duplicates(spark, dying_once):
    assert_rows_equal(
        with_row_number(dying_once(spark.range(100))),
        [(number, number) for number in range(100)],
    )
