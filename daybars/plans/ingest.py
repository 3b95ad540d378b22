"""Quote ingestion: plan each symbol's download, then write, validate and merge CSV shards.

Jobs read shards from the ``shard_files`` table or, if ``folder`` is given, from a directory of CSV
files, which may be a workspace's ``shards``. Neither source is modified. Output goes to ``workspace``.
Rerunning a job on the same workspace resumes it; without a workspace, it starts in a new directory.
Merges are incremental: they read only files not yet in the quote table, and rewrite only the affected months.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from daybars.market import Market
from daybars.operators import shards
from daybars.operators.skew import ensure_min_partitions
from daybars.operators.working_set import latest_per_key
from daybars.period import STUDY_DOWNLOAD_WINDOWS, STUDY_WINDOW, DateWindow
from daybars.plans.together import run_together
from daybars.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    SHARD_ORDER,
    SHARD_RANGE,
    build_schema_ddl,
)
from daybars.sources.bar_files import BarFiles, render_shards
from daybars.sources.scratch import materialize, temporary_tables
from daybars.sources.versioned import KeyedTable
from daybars.sources.workspace import Workspace
from daybars.streaming.quotes import QuoteRefresh

UPSERTED_COLUMNS = (*BAR_KEY, *BAR_FIELDS, "landed_at")


def shard_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the symbol and date range from every valid shard file name, without reading file contents."""
    return shards.build_shard_manifest(
        Market(spark, data_dir).file_names("shard_files", folder)
    )


def shard_coverage(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the downloaded date ranges per symbol and the number of days requested more than once."""
    return shards.shard_coverage(shard_manifest(spark, data_dir, folder))


def missing_symbols(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the symbols in the universe that have never been downloaded."""
    return shards.find_missing_symbols(
        shard_manifest(spark, data_dir, folder), Market(spark, data_dir).universe
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Return the date range that a download would fetch for each symbol."""
    manifest = shard_manifest(spark, data_dir, folder)
    return shards.build_backfill_plan(
        manifest, Market(spark, data_dir).universe, window
    )


def quote_history(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Return the feed bars in each listed symbol's planned range, without writing anything."""
    plan = backfill_plan(spark, data_dir, window, folder)
    fetched = shards.quote_history(
        shards.listed_ranges(plan), Market(spark, data_dir).table("feed_bars")
    )
    return fetched.filter(col("trade_date").isNotNull())


def stack_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Union the parseable rows of all CSV files by column name, keeping every version of each bar."""
    files = BarFiles.any_csv(read_shard_files(Market(spark, data_dir), folder))
    return files.bars("file_name", "line_no", fields=(*BAR_FIELDS, "volume"))


def validate_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Return each file's validation result, and quarantine data that cannot be merged so it can be refetched."""
    files = BarFiles.shards(read_shard_files(Market(spark, data_dir), folder))
    files = files.parse_once(partial(materialize, label="line-verdicts"))
    Workspace.open(spark, workspace).quarantine("validate").replace(files.rejects())
    return files.verdicts()


def merge_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Merge overlapping shards into the stored quote table, with one bar per symbol and day."""
    ws = Workspace.open(spark, workspace)
    ws.quotes.merge_all(read_shard_files(Market(spark, data_dir), folder))
    return ws.read_quotes()


def write_shards(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Write a CSV shard for each listed symbol's planned range, and return the bars in this window's shards."""
    market = Market(spark, data_dir)
    ws = Workspace.open(spark, workspace, packed)
    download(
        ws,
        market.table("feed_bars"),
        market.universe,
        window,
        market.file_names("shard_files", folder),
    )
    files = ws.shards.files(ws.download_plan(window).read().filter("needed"))
    return (
        BarFiles.shards(files)
        .bars("shard_start", "shard_end")
        .select(*SHARD_RANGE, "trade_date", *BAR_FIELDS)
    )


def download_and_merge(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Run the download end to end: plan, fetch and write new shards, then merge them with the existing ones."""
    market = Market(spark, data_dir)
    ws = Workspace.open(spark, workspace, packed)
    refresh_quotes(ws, market, market.universe, window, folder)
    return ws.read_quotes().drop("file_name")


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow | Sequence[DateWindow] = STUDY_DOWNLOAD_WINDOWS,
    folder: str | None = None,
    workspace: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Run the recurring download: write a window's shards and stream the new ones into the quote table.

    Existing files are first imported into the workspace's shard store, making it the single source for
    both planning and streaming. Multiple windows run sequentially. Each returned bar includes its source
    shard's end date and the number of the run that wrote that shard (0 for pre-existing files).
    """
    market = Market(spark, data_dir)
    ws = Workspace.open(spark, workspace, packed)
    ws.shards.adopt(market.files("shard_files", folder))
    refresh = QuoteRefresh(ws.root / "live" / "quote_refresh", ws.quotes)
    for download_window in [window] if isinstance(window, DateWindow) else window:
        download(ws, market.table("feed_bars"), market.universe, download_window)
        refresh.catch_up(ws.shards.stream())
    return ws.quotes.read().select(*BAR_KEY, *BAR_FIELDS, "shard_end", "run_no")


def upsert_quotes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Upsert shards into a table initialized from the current quotes. Only changes are written.

    ``outcome`` indicates whether this run ``inserted``, ``replaced`` or ``kept`` a bar.
    """
    market = Market(spark, data_dir)
    ws = Workspace.open(spark, workspace)
    files = BarFiles.shards(read_shard_files(market, folder))
    table = KeyedTable(
        ws.root / "upserted_quotes",
        f"{build_schema_ddl(UPSERTED_COLUMNS)}, outcome string, run_no int",
        combine=lambda bars: latest_per_key(bars, BAR_KEY, ["run_no"]),
    )

    def upsert_bars(bars: DataFrame) -> None:
        table.upsert(
            bars.select(
                *UPSERTED_COLUMNS, "outcome", lit(table.latest() + 1).alias("run_no")
            )
        )

    def init_table() -> None:
        if not table.exists():
            upsert_bars(
                market.bars((*BAR_FIELDS, "landed_at")).withColumn(
                    "outcome", lit("kept")
                )
            )

    with temporary_tables(spark, "upsert") as save_temp:
        files, _ = run_together(
            spark,
            lambda: files.parse_once(save_temp, *UPSERTED_COLUMNS, *SHARD_ORDER),
            init_table,
        )
        incoming = shards.latest_lines(files.bars(*SHARD_ORDER, "landed_at"))
        run_together(
            spark,
            lambda: upsert_bars(shards.get_bars_to_upsert(incoming, table.read())),
            lambda: ws.quarantine("upsert").replace(files.rejects()),
        )
    outcome = when(col("run_no") == table.latest(), col("outcome")).otherwise("kept")
    return table.read().select(*UPSERTED_COLUMNS, outcome.alias("outcome"))


def refresh_quotes(
    ws: Workspace,
    market: Market,
    universe: DataFrame,
    window: DateWindow,
    folder: str | None,
) -> None:
    """Download a window for a universe, then merge all existing and new shards into the quote table."""
    download(
        ws,
        market.table("feed_bars"),
        universe,
        window,
        market.file_names("shard_files", folder),
    )
    ws.quotes.merge_all(read_shard_files(market, folder), ws.shards.files())


def download(
    ws: Workspace,
    feed: DataFrame,
    universe: DataFrame,
    window: DateWindow,
    *existing: DataFrame,
) -> None:
    """Download each listed symbol's range, unless an earlier shard or an ``existing`` file has exactly that range.

    Planned ranges depend on the shards present, so a range would change once its own shard or a later
    one is written. The plan is therefore persisted before fetching. Reruns for the same window reuse
    it and plan only the symbols missing from it.
    """
    plan = ws.download_plan(window)
    run_no = ws.begin_run(window)
    external_ranges = (
        shards.build_shard_manifest(files).select(*SHARD_RANGE) for files in existing
    )
    manifest = reduce(DataFrame.union, external_ranges, ws.shards.ranges())
    if plan.exists():
        universe = universe.join(plan.read(), "symbol", "left_anti")
    if not (plan.exists() and universe.isEmpty()):
        plan.upsert(shards.download_plan(manifest, universe, window))
    pending = ws.shards.lacking(plan.read().filter("needed"))
    if not (ws.shards.exists() and pending.isEmpty()):
        ws.shards.add(render_shards(shards.quote_history(pending, feed)), run_no)


def read_shard_files(market: Market, folder: str | None) -> DataFrame:
    """Read the shard files with enough partitions to use all cores. Directory reads need no repartitioning."""
    files = market.files("shard_files", folder)
    return ensure_min_partitions(files) if folder is None else files
