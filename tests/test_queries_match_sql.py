"""Tests that every query with an exact expected result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybars.plans import (
    history,
    history_sql,
    ingest,
    ingest_sql,
    limit_history,
    limit_history_sql,
    lists,
    lists_sql,
    nightly,
    nightly_sql,
    quality,
    quality_sql,
    repair,
    repair_sql,
    reports,
    reports_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql, run_sql

QUERIES = [
    (reports.clean_quotes, reports_sql.CLEAN_QUOTES),
    (reports.sort_quotes, reports_sql.SORT_QUOTES),
    (reports.preview_quotes, reports_sql.PREVIEW_QUOTES),
    (reports.bar_sequence, reports_sql.BAR_SEQUENCE),
    (reports.market_breadth, reports_sql.MARKET_BREADTH),
    (reports.index_breadth, reports_sql.INDEX_BREADTH),
    (reports.sector_breadth, reports_sql.SECTOR_BREADTH),
    (reports.sector_slice, reports_sql.SECTOR_SLICE),
    (reports.sector_totals, reports_sql.SECTOR_TOTALS),
    (reports.sector_turnover_share, reports_sql.SECTOR_TURNOVER_SHARE),
    (reports.classify_moves, reports_sql.CLASSIFY_MOVES),
    (reports.quote_snapshot, reports_sql.QUOTE_SNAPSHOT),
    (reports.snapshot_breadth, reports_sql.SNAPSHOT_BREADTH),
    (reports.limit_up_stocks, reports_sql.LIMIT_UP_STOCKS),
    (reports.first_limit_ups, reports_sql.FIRST_LIMIT_UPS),
    (reports.repeat_limit_ups, reports_sql.REPEAT_LIMIT_UPS),
    (reports.consecutive_limit_ups, reports_sql.CONSECUTIVE_LIMIT_UPS),
    (reports.broken_limit_ups, reports_sql.BROKEN_LIMIT_UPS),
    (reports.limit_ups_per_symbol, reports_sql.LIMIT_UPS_PER_SYMBOL),
    (reports.sector_limit_up_counts, reports_sql.SECTOR_LIMIT_UP_COUNTS),
    (reports.distinct_sectors, reports_sql.DISTINCT_SECTORS),
    (reports.trading_dates, reports_sql.TRADING_DATES),
    (reports.sector_pivot, reports_sql.SECTOR_PIVOT),
    (reports.breadth_series, reports_sql.BREADTH_SERIES),
    (reports.series_markers, reports_sql.SERIES_MARKERS),
    (nightly.export_reports, nightly_sql.EXPORT_REPORTS),
    (nightly.incremental_reports, nightly_sql.INCREMENTAL_REPORTS),
    (nightly.analyze_download, nightly_sql.ANALYZE_DOWNLOAD),
    (nightly.refresh_and_report, nightly_sql.REFRESH_AND_REPORT),
    (ingest.shard_manifest, ingest_sql.SHARD_MANIFEST),
    (ingest.shard_coverage, ingest_sql.SHARD_COVERAGE),
    (ingest.missing_symbols, ingest_sql.MISSING_SYMBOLS),
    (ingest.backfill_plan, ingest_sql.BACKFILL_PLAN),
    (ingest.quote_history, ingest_sql.QUOTE_HISTORY),
    (ingest.stack_shards, ingest_sql.STACK_SHARDS),
    (ingest.validate_shards, ingest_sql.VALIDATE_SHARDS),
    (ingest.merge_shards, ingest_sql.MERGE_SHARDS),
    (ingest.write_shards, ingest_sql.WRITE_SHARDS),
    (ingest.download_and_merge, ingest_sql.DOWNLOAD_AND_MERGE),
    (ingest.incremental_refresh, ingest_sql.INCREMENTAL_REFRESH),
    (ingest.upsert_quotes, ingest_sql.UPSERT_QUOTES),
    (lists.build_membership, lists_sql.MEMBERS_AS_OF),
    (lists.sector_constituents, lists_sql.MEMBERS_AS_OF),
    (lists.non_st_members, lists_sql.NON_ST_MEMBERS),
    (lists.membership_history, lists_sql.MEMBERSHIP_HISTORY),
    (quality.audit_quotes, quality_sql.AUDIT_QUOTES),
    (quality.quote_revisions, quality_sql.QUOTE_REVISIONS),
    (quality.coverage_gaps, quality_sql.COVERAGE_GAPS),
    (quality.report_restatements, quality_sql.REPORT_RESTATEMENTS),
    (quality.restatement_causes, quality_sql.RESTATEMENT_CAUSES),
    (repair.refetch_plan, repair_sql.REFETCH_PLAN),
    (repair.repair_history, repair_sql.REPAIR_HISTORY),
    (repair.repaired_history_reports, repair_sql.REPAIRED_HISTORY_REPORTS),
    (quality.reconcile_with_feed, quality_sql.RECONCILE_WITH_FEED),
    (quality.working_set_exclusions, quality_sql.WORKING_SET_EXCLUSIONS),
    (quality.suspension_spells, quality_sql.SUSPENSION_SPELLS),
    (requests.request_windows, requests_sql.REQUEST_WINDOWS),
    (requests.watchlist_breadth, requests_sql.WATCHLIST_BREADTH),
    (requests.watchlist_snapshots, requests_sql.WATCHLIST_SNAPSHOTS),
    (history.point_in_time_sector_breadth, history_sql.POINT_IN_TIME_SECTOR_BREADTH),
    (history.breadth_rollup, history_sql.BREADTH_ROLLUP),
    (history.advance_decline_line, history_sql.ADVANCE_DECLINE_LINE),
    (history.breadth_oscillator, history_sql.BREADTH_OSCILLATOR),
    (history.sector_rotation, history_sql.SECTOR_ROTATION),
    (history.sector_turnover_leaders, history_sql.SECTOR_TURNOVER_LEADERS),
    (history.weekly_bars, history_sql.WEEKLY_BARS),
    (history.moving_average_breadth, history_sql.MOVING_AVERAGE_BREADTH),
    (history.turnover_surges, history_sql.TURNOVER_SURGES),
    (history.symbol_strength_index, history_sql.SYMBOL_STRENGTH_INDEX),
    (history.sector_return_correlation, history_sql.SECTOR_RETURN_CORRELATION),
    (history.symbol_beta, history_sql.SYMBOL_BETA),
    (limit_history.limit_up_streaks, limit_history_sql.LIMIT_UP_STREAKS),
    (limit_history.streak_ladder, limit_history_sql.STREAK_LADDER),
    (limit_history.daily_limit_sentiment, limit_history_sql.DAILY_LIMIT_SENTIMENT),
    (limit_history.rolling_limit_up_counts, limit_history_sql.ROLLING_LIMIT_UP_COUNTS),
    (limit_history.limit_up_follow_through, limit_history_sql.LIMIT_UP_FOLLOW_THROUGH),
    (limit_history.co_limit_up_pairs, limit_history_sql.CO_LIMIT_UP_PAIRS),
    (limit_history.limit_up_theme_groups, limit_history_sql.LIMIT_UP_THEME_GROUPS),
    (streams.stream_shard_ingest, ingest_sql.MERGE_SHARDS),
    (streams.stream_current_bars, streams_sql.COUNTED_CURRENT_BARS),
    (streams.stream_sector_breadth, streams_sql.SECTOR_BREADTH_HISTORY),
    (streams.stream_limit_up_alerts, streams_sql.LIMIT_UP_ALERTS),
    (streams.stream_open_streaks, streams_sql.OPEN_STREAKS),
    (streams.stream_landing_monitor, streams_sql.HOURLY_LANDINGS),
]


@pytest.fixture(scope="module")
def comparisons(spark, request, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each spends most of its time waiting on inputs this small."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}

    def compare(tables, query, sql):
        assert_matches_sql(query(spark, data_dirs[tables]), data_dirs[tables], sql)

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(compare, **test.callspec.params) for test in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node].result()


def test_every_query_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        query.__name__ for query, sql in QUERIES if not run_sql(awkward_dir, sql)
    ] == []
