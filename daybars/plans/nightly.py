"""End-to-end pipelines that produce CSV reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from daybars.conventions import INDEX_LABEL
from daybars.functions.bars import is_limit_up
from daybars.market import Market
from daybars.operators import breadth, charts, limits, working_set
from daybars.operators.membership import union_all
from daybars.period import STUDY_DOWNLOAD_WINDOWS, STUDY_WINDOW, DateWindow
from daybars.plans import ingest
from daybars.plans.lists import ListStore
from daybars.plans.together import run_together
from daybars.sources.csv_tables import read_csv, write_csv
from daybars.sources.filesystem import Location
from daybars.sources.monthly_view import compute_fingerprint
from daybars.sources.scratch import cached, materialize
from daybars.sources.versioned import VersionStore
from daybars.sources.workspace import Workspace


def export_reports(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    workspace: str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Write the seven breadth and limit-up reports as CSV and return the union of their main columns.

    If ``merged`` is set, read the bars written to the workspace by an earlier download or merge.
    """
    market = Market(spark, data_dir, window)
    ws = Workspace.open(spark, workspace)
    reports = build_standard_reports(
        ws.read_quotes(window) if merged else market.bars(),
        market.industry,
        market.index,
    )
    return _union_main_columns(publish_reports(reports, ws.reports("export", window)))


def incremental_reports(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow | Sequence[DateWindow] = STUDY_DOWNLOAD_WINDOWS,
    since: date | None = None,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Run the recurring job: download a window and write the seven reports, recomputing only changed months.

    Multiple windows run sequentially. Reports cover the days after ``since`` (default: the first window's
    start) through the current window's end. Return the last run's reports in the ``export_reports`` format.
    """
    market = Market(spark, data_dir)
    ws = Workspace.open(spark, workspace, packed)
    if not (windows := [window] if isinstance(window, DateWindow) else window):
        raise ValueError("at least one window is required")
    for download_window in windows:
        report_window = DateWindow(since or windows[0].start, download_window.end)
        ingest.incremental_refresh(
            spark, data_dir, download_window, folder, ws.root.path, packed
        )
        reports = build_reports_from_summaries(
            ws, market.industry, market.index, report_window
        )
        published_reports = publish_reports(
            reports, ws.reports("incremental", report_window)
        )
    return _union_main_columns(published_reports)


def refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Build the membership lists, download and merge quotes, then publish a daily report per sector.

    A restart reuses the lists and shards already completed for this window.
    """
    ws = Workspace.open(spark, workspace, packed)
    list_store = _refresh(ws, Market(spark, data_dir), window, folder)
    sector_bars = working_set.join_sectors(
        ws.read_quotes(window), list_store.read("industry")
    )
    report = breadth.aggregate_breadth(
        sector_bars, "sector", "trade_date", limit_ups=count_if(is_limit_up())
    )
    reports = {"sector_days": report.orderBy("sector", "trade_date")}
    return publish_reports(reports, ws.reports("refresh", window))["sector_days"]


def analyze_download(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Build the membership lists, download and merge quotes, write twelve CSV reports and return them unpivoted.

    Afterwards, any report can be run on its own by passing the workspace as its ``data_dir``.
    """
    ws = Workspace.open(spark, workspace, packed)
    list_store = _refresh(ws, Market(spark, data_dir), window, folder)
    bars = ws.read_quotes(window).drop("file_name")
    industry = list_store.read("industry")
    non_st_bars = working_set.exclude_special_treatment(bars, industry)
    reports = build_standard_reports(bars, industry, list_store.read("index")) | {
        "sector_turnover_share": breadth.sector_turnover_share(
            working_set.join_sectors(bars, industry)
        ),
        "sector_limit_up_counts": limits.sector_limit_up_counts(bars, industry),
        "classify_moves": breadth.classify_moves(non_st_bars),
        "broken_limit_ups": limits.broken_limit_ups(non_st_bars),
    }
    matrix = charts.sector_pivot(
        reports["sector_breadth"],
        charts.collect_sector_labels(reports["sector_breadth"]),
    )
    write_reports(reports | {"sector_pivot": matrix}, ws.reports("analysis", window))

    unpivoted = {name: _unpivot_report(df) for name, df in reports.items()} | {
        "sector_pivot": charts.unpivot_sector_matrix(matrix)
    }
    combined = union_all(
        df.withColumn("report", lit(name)) for name, df in unpivoted.items()
    )
    return combined.select(
        "report", "trade_date", "sector", "symbol", "measure", "value"
    )


def build_standard_reports(
    bars: DataFrame, industry: DataFrame, index: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven reports from one working set and return them by name, each sorted by its key.

    The working set is repartitioned by symbol and cached so the join and window need no further shuffle.
    Two passes compute daily breadth and limit-ups, from which all seven reports are derived.
    """
    with cached(
        working_set.exclude_special_treatment(bars.repartition("symbol"), industry)
    ) as non_st_bars:
        daily_breadth, limit_ups = run_together(
            bars.sparkSession,
            lambda: materialize(
                breadth.scope_breadth(non_st_bars, industry, index), "daily-breadth"
            ),
            lambda: materialize(
                limits.flag_limit_up_streaks(non_st_bars).hint("rebalance"), "limit-ups"
            ),
        )
    return _assemble_reports(daily_breadth, limit_ups, industry)


def build_reports_from_summaries(
    ws: Workspace, industry: DataFrame, index: DataFrame, window: DateWindow
) -> dict[str, DataFrame]:
    """Build the same reports as ``build_standard_reports`` from the workspace's monthly quote summaries.

    Bars are read only for months rewritten by a merge or repair since the last call. If a membership
    change affects breadth, breadth is recomputed for all months.
    """
    compute_breadth = partial(breadth.scope_breadth, industry=industry, index=index)
    run_together(
        ws.root.spark,
        lambda: ws.daily_breadth.refresh(
            ws.quotes,
            compute_breadth,
            compute_fingerprint(breadth.symbol_scopes(industry, index)),
        ),
        lambda: ws.limit_up_outline.refresh(ws.quotes, limits.limit_up_outline),
    )
    limit_ups = materialize(
        limits.flag_limit_up_streaks(ws.limit_up_outline.read(window)), "limit-ups"
    )
    return _assemble_reports(ws.daily_breadth.read(window), limit_ups, industry)


def write_reports(reports: Mapping[str, DataFrame], target: VersionStore) -> Location:
    """Write reports as CSV, atomically replacing the previous set, and return the output directory."""
    with target.new_version() as output_dir:
        run_together(
            output_dir.spark,
            *(
                partial(write_csv, df, (output_dir / name).path)
                for name, df in reports.items()
            ),
        )
    return output_dir


def publish_reports(
    reports: Mapping[str, DataFrame], target: VersionStore
) -> dict[str, DataFrame]:
    """Write reports and read them back."""
    output_dir = write_reports(reports, target)
    return {
        name: read_csv(output_dir.spark, (output_dir / name).path, df.schema)
        for name, df in reports.items()
    }


def _refresh(
    ws: Workspace, market: Market, window: DateWindow, folder: str | None
) -> ListStore:
    list_store = ListStore(ws, edition=window.end.isoformat())
    list_store.initialise(
        market.table("constituents"), market.table("sector_catalogue"), window.end
    )
    ingest.refresh_quotes(ws, market, list_store.read("universe"), window, folder)
    return list_store


def _assemble_reports(
    daily_breadth: DataFrame, limit_ups: DataFrame, industry: DataFrame
) -> dict[str, DataFrame]:
    def filter_by_scope(scope_kind: str) -> DataFrame:
        return daily_breadth.filter(col("scope_kind") == scope_kind).drop("scope_kind")

    index_breadth = filter_by_scope("index").select(
        "trade_date", lit(INDEX_LABEL).alias("sector"), *breadth.MEASURES
    )
    streak_bars = limit_ups.filter("in_streak")
    sort_keys = ("symbol", "trade_date", "sector")
    return {
        "market_breadth": breadth.nullify_zero_counts(
            filter_by_scope("market").drop("sector")
        ).orderBy("trade_date"),
        "index_breadth": breadth.nullify_zero_counts(index_breadth).orderBy(
            "trade_date"
        ),
        "sector_breadth": filter_by_scope("sector").orderBy("sector", "trade_date"),
        "sector_totals": filter_by_scope("sector")
        .groupBy("sector")
        .agg(*breadth.measure_sum_aggs())
        .orderBy("sector"),
        "limit_up_stocks": limits.limit_up_stocks(limit_ups, industry).orderBy(
            *sort_keys
        ),
        "first_limit_ups": limits.first_limit_ups(limit_ups, industry).orderBy(
            *sort_keys
        ),
        "consecutive_limit_ups": limits.limit_up_stocks(streak_bars, industry).orderBy(
            *sort_keys
        ),
    }


def _union_main_columns(reports: Mapping[str, DataFrame]) -> DataFrame:
    combined = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return combined.select(
        "report", "trade_date", "sector", "symbol", *breadth.MEASURES
    )


def _unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot all measures of a summary report, or only ``amount`` for a bar-level report."""
    key_columns = [
        name for name in ("trade_date", "sector", "symbol") if name in report.columns
    ]
    return report.unpivot(
        key_columns, ["amount"] if "symbol" in key_columns else None, "measure", "value"
    )
