"""Test that queries on the bucketed bars table return the same results without shuffling it."""

import pytest

from daybars.market import BARS_TABLE_SETTING
from daybars.plans import (
    limit_history,
    limit_history_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from daybars.plans.bucketing import store_current_bars
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def stored_bars(spark, awkward_dir):
    store_current_bars(spark, awkward_dir, "awkward_bars", buckets=4)
    spark.conf.set(BARS_TABLE_SETTING, "awkward_bars")
    yield
    spark.conf.unset(BARS_TABLE_SETTING)


@pytest.mark.usefixtures("stored_bars", "like_a_cluster")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.consecutive_limit_ups, reports_sql.CONSECUTIVE_LIMIT_UPS),
        (limit_history.limit_up_streaks, limit_history_sql.LIMIT_UP_STREAKS),
        (quality.audit_quotes, quality_sql.AUDIT_QUOTES),
    ],
    ids=["window", "history", "audit"],
)
def test_bucketed_query_matches_sql_without_shuffling_bars(
    spark, awkward_dir, capsys, query, sql
):
    result = query(spark, awkward_dir)
    result.explain()
    plan_above_scan, scan, _ = capsys.readouterr().out.partition("awkward_bars")
    assert scan
    assert "Exchange" not in plan_above_scan
    assert_matches_sql(result, awkward_dir, sql)


@pytest.mark.usefixtures("stored_bars")
def test_rejects_bucketed_table_built_from_different_data_dir(spark, empty_dir):
    with pytest.raises(ValueError, match="holds the bars of"):
        reports.clean_quotes(spark, empty_dir)
