"""Identify history ranges that need a refetch, repair them, and report the resulting changes.

The history is the ``quotes`` table. If ``merged`` is set or that table does not exist, the workspace's
merged quote table is used instead. In both cases the repaired bars are written to the workspace's quote
table, so they are visible to every report on the workspace.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybars.conventions import SCHEMES
from daybars.market import Market
from daybars.operators import quality, repairs, report_changes, shards
from daybars.plans import ingest
from daybars.plans.lists import ListStore
from daybars.plans.together import run_together
from daybars.schemas import BAR_FIELDS, BAR_KEY, build_schema_ddl
from daybars.sources.bar_files import BarFiles
from daybars.sources.versioned import SnapshotTable
from daybars.sources.workspace import Workspace

BAR_SCHEMA = build_schema_ddl((*BAR_KEY, *BAR_FIELDS))
SCHEMAS = {
    "start": BAR_SCHEMA,
    "plan": "symbol string, fetch_start date, fetch_end date, bad_shards long, missing_days long, disagreements long",
    "repaired": f"{BAR_SCHEMA}, outcome string, replaced struct<{build_schema_ddl(BAR_FIELDS)}>",
    "report_changes": report_changes.CHANGE_SCHEMA,
}


def refetch_plan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the date ranges to refetch due to corrupt shards, missing days or mismatches with the feed."""
    market = Market(spark, data_dir)
    rejects = BarFiles.shards(ingest.read_shard_files(market, folder)).rejects()
    return _plan_repair(market.quotes, market.table("feed_bars"), rejects)


def repair_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Fetch the ranges in ``refetch_plan`` and persist the repaired history, with an outcome for each bar.

    The initial snapshot and the plan are persisted first, so an interrupted run resumes from them.
    After a run completes, the next one starts from the current state of the tables.
    """
    with _repair_quotes(
        Market(spark, data_dir), Workspace.open(spark, workspace), folder, merged
    ) as repaired:
        return repaired.drop("replaced")


def repaired_history_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Repair the history and return the streaks and daily breadth metrics it created, ended or changed.

    New values come from the workspace's quote table, and old values from the same table with the repair
    reverted. The diff is persisted as part of the repair, so it is not lost if the run is interrupted.
    """
    market = Market(spark, data_dir)
    space = Workspace.open(spark, workspace)
    with _repair_quotes(market, space, folder, merged) as repaired:
        stored = Market(spark, space.root.path)
        list_source = market if market.has("industry_members") else stored
        changed_keys = repaired.filter(
            col("outcome").isin("inserted", "corrected")
        ).select(*BAR_KEY)
        old_bars = (
            stored.bars()
            .join(changed_keys, [*BAR_KEY], "left_anti")
            .unionByName(_select_replaced_bars(repaired))
        )
        diff = report_changes.diff_reports(
            old_bars,
            stored.bars(),
            changed_keys,
            list_source.industry,
            list_source.index,
        )
        _table(space, "report_changes").replace(diff)
    return _table(space, "report_changes").read()


def replaced_bars(spark: SparkSession, workspace: str) -> DataFrame:
    """Return the previous values of the bars corrected by the latest repair."""
    return _select_replaced_bars(
        _table(Workspace.open(spark, workspace), "repaired").read()
    )


@contextmanager
def _repair_quotes(
    market: Market, space: Workspace, folder: str | None, merged: bool
) -> Iterator[DataFrame]:
    """Repair the quote table and yield each bar's outcome. The run completes only when the context exits."""
    spark, feed, merged = (
        market.spark,
        market.table("feed_bars"),
        merged or not market.has("quotes"),
    )
    history = Market(spark, space.root.path) if merged else market
    baseline, plan, results = (
        _table(space, name) for name in ("start", "plan", "repaired")
    )

    def build_plan() -> DataFrame:
        if merged:
            # Earlier merges already recorded the corrupt shards, so there is no need to reread them.
            return _plan_repair(history.quotes, feed, space.quotes.rejects())
        return refetch_plan(spark, market.data_dir, folder)

    last_completed_version = results.latest()
    max_feed_date, *_ = run_together(
        spark,
        lambda: feed.agg(F.max("trade_date")).first()[0],
        lambda: baseline.latest() > last_completed_version
        or baseline.replace(history.bars()),
        lambda: plan.latest() > last_completed_version or plan.replace(build_plan()),
        *(partial(_copy_list_if_missing, market, space, scheme) for scheme in SCHEMES),
    )
    with results.new_version() as version:
        repairs.repair(baseline.read(), plan.read(), feed).write.parquet(version.path)
        repaired = spark.read.schema(results.schema).parquet(version.path)
        was_fetched = col("outcome").isin("inserted", "corrected", "confirmed")
        space.quotes.repair(
            repaired.filter(was_fetched) if merged else repaired, max_feed_date
        )
        yield repaired


def _plan_repair(quotes: DataFrame, feed: DataFrame, rejects: DataFrame) -> DataFrame:
    corrupt_shards = shards.build_shard_manifest(rejects.select("file_name").distinct())
    gaps = quality.find_coverage_gaps(quotes)
    mismatches = quality.reconcile_with_feed(quotes, feed)
    return repairs.build_refetch_plan(corrupt_shards, gaps, mismatches, quotes)


def _copy_list_if_missing(market: Market, space: Workspace, scheme: str) -> None:
    """Copy a membership list into the workspace if missing, so reports can run on the workspace alone."""
    if (
        market.has(f"{scheme}_members")
        and not space.list_for(scheme, window=None).exists()
    ):
        ListStore(space).store(scheme, market.table(f"{scheme}_members"))


def _select_replaced_bars(repaired: DataFrame) -> DataFrame:
    return repaired.filter("outcome = 'corrected'").select(*BAR_KEY, "replaced.*")


def _table(space: Workspace, name: str) -> SnapshotTable:
    return SnapshotTable(space.root / "repair" / name, SCHEMAS[name])
