"""Tests for physical plan properties that matter at scale, such as pushdown, shuffles and join strategies."""

import re

import pytest

from daybars import Market
from daybars.plans import (
    history,
    ingest,
    learning,
    limit_history,
    lists,
    nightly,
    quality,
    reports,
    requests,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# Queries that use the current bars in multiple branches of the plan.
BRANCHING_QUERIES = [
    history.sector_turnover_leaders,
    history.sector_return_correlation,
    history.symbol_beta,
    requests.watchlist_breadth,
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Yield a function that returns a query's initial physical plan as text, or its final plan if run=True."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, run=False):
        result = query(spark, awkward_dir)
        if run:
            result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    [scan] = find_table_scans(plan_of(reports.market_breadth), "quotes")
    assert (
        "GreaterThan(trade_date,2020-10-19), LessThanOrEqual(trade_date,2020-11-17)"
        in scan
    )
    assert "price" not in scan


@pytest.mark.parametrize(
    "query", [requests.watchlist_breadth, quality.reconcile_with_feed]
)
def test_date_bounds_of_joined_input_are_pushed_down(plan_of, query):
    assert all(
        "GreaterThanOrEqual(trade_date,2020" in scan
        for scan in find_table_scans(plan_of(query), "quotes")
    )


def test_quotes_are_partially_aggregated_before_first_shuffle(plan_of):
    plan_above_scan = plan_of(reports.consecutive_limit_ups).split("quotes.parquet")[0]
    assert "partial_max" in plan_above_scan.rpartition("Exchange")[2]


def test_windows_and_join_share_one_shuffle_by_symbol(plan_of):
    plan_above_scan = plan_of(reports.sector_limit_up_counts).split("quotes.parquet")[0]
    keys = [
        re.sub(r"#\d+", "", match)
        for match in re.findall(r"hashpartitioning\((.*?), \d+\)", plan_above_scan)
    ]
    assert keys == ["sector", "symbol", "symbol, trade_date"]


def test_export_scans_cached_working_set_twice_without_reshuffling(
    spark, awkward_dir, capsys, monkeypatch
):
    plans = {}

    def record_plan(df, label):
        df.explain()
        plans[label] = capsys.readouterr().out.partition("InMemoryTableScan")
        return df

    monkeypatch.setattr(nightly, "materialize", record_plan)
    monkeypatch.setattr(
        nightly, "run_together", lambda _, *actions: [action() for action in actions]
    )
    market = Market(spark, awkward_dir)
    nightly.build_standard_reports(market.bars(), market.industry, market.index)
    assert len(plans) == 2
    assert all(
        cache_scan and "hashpartitioning(symbol" not in above
        for above, cache_scan, _ in plans.values()
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (lists.membership_history, r"sector_id#\d+, snapshot_date"),
        (learning.infer_missing_sector, "trade_date"),
    ],
)
def test_joins_on_low_cardinality_keys_are_broadcast(plan_of, query, key):
    assert set(re.findall(rf"(\w+Join) \[{key}", plan_of(query))) == {
        "BroadcastHashJoin"
    }


def test_turnover_leaders_apply_top_ten_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*10, Partial", plan_of(history.sector_turnover_leaders)
    )


def test_backfill_plan_does_not_read_file_contents(plan_of):
    assert "csv_text" not in plan_of(ingest.backfill_plan)


@pytest.mark.parametrize("query", BRANCHING_QUERIES)
def test_branches_share_one_quotes_scan(plan_of, query):
    assert len(find_table_scans(plan_of(query, run=True), "quotes")) == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.index_breadth,
        reports.sector_turnover_share,
        reports.first_limit_ups,
        reports.series_markers,
        history.breadth_rollup,
        history.point_in_time_sector_breadth,
        history.symbol_strength_index,
        limit_history.rolling_limit_up_counts,
        quality.coverage_gaps,
        requests.watchlist_snapshots,
        ingest.stack_shards,
        *BRANCHING_QUERIES,
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(query))
