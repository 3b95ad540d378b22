"""Tests that operators which distribute hot keys and global sorts match single-partition results."""

from itertools import pairwise
from random import Random
from statistics import median
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
)

from daybars import Market
from daybars.operators import (
    breadth,
    components,
    ordering,
    quality,
    report_changes,
    shards,
    sieve,
    skew,
    watchlists,
)
from daybars.operators.components import connected_components
from daybars.plans import quality_sql, reports, reports_sql, requests_sql
from daybars.plans.quality import STUDY_CUT_OFF
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.tables import timestamp_at, make_df, october, make_quote

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def table(spark, rows, column_names):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows, strict=True), strict=True)))
    )


def count_hot_key_partitions(df):
    return len(
        {
            row.task
            for row in df.withColumn("task", spark_partition_id()).collect()
            if row.key == "hot"
        }
    )


@pytest.mark.parametrize("values", [2, 1000])
def test_detects_hot_key_changes_across_range_boundaries(spark, values):
    rng = Random(0)
    steps = rng.sample(range(600), 600)
    rows = [
        ("hot" if step % 3 else f"cold{step % 40}", step, rng.randrange(values))
        for step in steps
    ]
    actual = skew.detect_changes(
        table(spark, rows, "key step value"),
        ["key"],
        ["step"],
        "value",
        rows_per_part=50,
    )
    expected = [
        (*row, *previous[1:])
        for previous, row in pairwise(sorted(rows))
        if row[0] == previous[0] and row[2] != previous[2]
    ]
    assert_rows_equal(actual.select("key", "step", "value", "previous.*"), expected)
    assert count_hot_key_partitions(actual) > 1


def test_salted_join_distributes_hot_key_and_keeps_all_matches(spark):
    left_rows = [
        ("hot" if number % 2 else f"cold{number % 9}", number) for number in range(400)
    ]
    right_rows = [
        (key, copy) for key in ("hot", "cold0", "absent") for copy in range(3)
    ]
    join_inputs = table(spark, left_rows, "key number"), table(
        spark, right_rows, "key copy"
    )
    joined = skew.salted_join(*join_inputs, ["key"], salt="number", rows_per_part=25)
    assert_rows_equal(
        joined,
        [
            (key, number, copy)
            for key, number in left_rows
            for right_key, copy in right_rows
            if right_key == key
        ],
    )
    assert count_hot_key_partitions(joined) > 1


@pytest.mark.parametrize("broadcast_rows", [5, 1000])
def test_lookup_join_keeps_hot_key_spread_across_partitions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    skewed_df = spark.range(0, 600, 1, 4).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) as key", "id"
    )
    lookup_df = skewed_df.filter("key != '7'").groupBy("key").count()
    actual = skew.skew_aware_lookup_join(skewed_df, lookup_df, "key", "count")
    assert_rows_equal(actual, skewed_df.join(lookup_df, "key"))
    assert count_hot_key_partitions(actual) == 4
    assert skew.skew_aware_lookup_join(
        skewed_df, lookup_df.limit(0), "key", "count"
    ).isEmpty()


def test_all_hot_keys_are_split_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    skewed_df = table(
        spark, [(number % 3, number) for number in range(30)], "key number"
    )
    assert_rows_equal(
        skew.crowded_keys(skewed_df, ["key"], 2), [(0, 5), (1, 5), (2, 5)]
    )
    assert_rows_equal(
        skew.salted_join(skewed_df, spark.range(3).toDF("key"), ["key"], "number", 2),
        skewed_df,
    )


def test_quote_revisions_match_sql_when_bar_keys_are_split(spark, awkward_dir):
    revisions = quality.quote_revisions(
        Market(spark, awkward_dir).quotes, deliveries_per_task=2
    )
    assert_matches_sql(revisions, awkward_dir, quality_sql.QUOTE_REVISIONS)


def test_watchlist_breadth_matches_sql_when_symbols_are_split(spark, awkward_dir):
    market = Market(spark, awkward_dir)
    requests = market.table("analysis_requests")
    bars = market.working_set(breadth.FIELDS)
    actual = watchlists.watchlist_breadth(requests, bars, requests_per_task=2)
    assert_matches_sql(actual, awkward_dir, requests_sql.WATCHLIST_BREADTH)


def test_watchlist_breadth_returns_result_for_each_duplicate_request(spark):
    request = {
        "requested_at": timestamp_at(0),
        "end_text": "20201021",
        "symbol_list": "A,B,A",
    }
    request_ids = range(-20_000, 40_000, 100)
    requests = make_df(
        spark,
        "analysis_requests",
        [{**request, "request_id": request_id} for request_id in request_ids],
    )
    actual = watchlists.watchlist_breadth(
        requests, make_df(spark, "quotes", [make_quote(symbol, 20) for symbol in "ABC"])
    )
    assert_rows_equal(
        actual,
        [(request_id, october(20), 2, None, None, 2.0) for request_id in request_ids],
    )


def test_bar_sequence_is_numbered_and_sorted_across_partitions(spark, awkward_dir):
    actual = reports.bar_sequence(spark, awkward_dir).toArrow()
    assert (
        actual.to_pylist() == run_sql(awkward_dir, reports_sql.BAR_SEQUENCE).to_pylist()
    )


def test_medians_are_exact_for_large_tied_and_small_groups(spark):
    rng = Random(0)
    groups = {
        "crowded": [rng.random() for _ in range(1000)],
        "tied": [1.0] * 300 + [2.0] * 300,
        "odd": [3.0, 1.0, 7.0],
        "single": [4.0],
    }
    rows = [
        (key, value, number)
        for key, values in groups.items()
        for number, value in enumerate(values)
    ]
    actual = ordering.exact_medians(
        table(spark, rows, "key value number"), ["key"], "value", ["number"]
    )
    assert_rows_equal(actual, [(key, median(values)) for key, values in groups.items()])


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = list(pairwise(range(100, 250)))
    star = [(999, leaf) for leaf in range(500, 700)]
    actual = connected_components(
        table(spark, [*chain, *star, *star[:5], (7, 7), (2, 1)], "a b")
    )
    groups = (
        actual.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        groups, [([*range(100, 250)],), ([*range(500, 700), 999],), ([7],), ([1, 2],)]
    )


def test_large_star_graphs_converge_in_two_iterations(spark):
    star_edges = table(spark, [(leaf % 10, leaf) for leaf in range(10, 3_000)], "a b")
    with patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        actual = connected_components(star_edges)
    assert contract_spy.call_count == 2
    groups = (
        actual.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(groups, [([*range(hub, 3_000, 10)],) for hub in range(10)])


@pytest.mark.parametrize(
    ("word_bits", "passing"),
    [(sieve.WORD_BITS, range(500, 520)), (0, range(500, 100_001))],
)
def test_selective_download_plan_filters_feed_before_shuffle(
    spark, monkeypatch, capsys, word_bits, passing
):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    feed = make_df(spark, "feed_bars", [make_quote("", day) for day in range(1, 11)])
    feed = feed.withColumn(
        "symbol", explode(sequence(lit(1), lit(10_000)).cast("array<string>"))
    )
    range_rows = [
        (str(number), october(1), october(5)) for number in range(1, 10_000, 100)
    ]
    ranges = table(spark, range_rows, "symbol shard_start shard_end")
    assert sieve.bloom_filter_by_ranges(feed, ranges).count() in passing

    actual = shards.quote_history(ranges, feed)
    actual.explain()
    plan_below_last_shuffle = (
        capsys.readouterr()
        .out.partition("trade_status")[2]
        .rpartition("trade_status")[0]
    )
    assert (
        "LeftSemi"
        in plan_below_last_shuffle.rpartition("Exchange hashpartitioning(symbol")[2]
    )
    expected = [
        (symbol, october(day)) for symbol, *_ in range_rows for day in range(1, 6)
    ]
    assert_rows_equal(actual.select("symbol", "trade_date"), expected)


def test_restatement_causes_match_sql_when_hot_keys_are_split(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 20)
    market = Market(spark, awkward_dir)
    causes = report_changes.restatement_causes(
        market.quotes, market.industry, market.index, STUDY_CUT_OFF, 2
    )
    assert_matches_sql(causes, awkward_dir, quality_sql.RESTATEMENT_CAUSES)
