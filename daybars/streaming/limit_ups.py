"""Streaming limit-up alerts and streaks, excluding special treatment (ST) stocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybars.functions.bars import is_limit_up
from daybars.operators.runs import summarise_monthly_runs, summarise_symbol_streaks
from daybars.operators.working_set import latest_per_key, exclude_special_treatment
from daybars.schemas import BAR_KEY, DELIVERY_ORDER, build_schema_ddl
from daybars.sources.filesystem import Location
from daybars.sources.versioned import KeyedTable
from daybars.streaming.live_table import LiveTable, ResultTable, filter_to_batch_dates
from daybars.streaming.quotes import CurrentBars

OBSERVATION_SCHEMA = (
    "held boolean, first_seen_at timestamp, last_seen_at timestamp, sightings bigint"
)
ALERT_SCHEMA = "symbol string, trade_date date, seen_at timestamp, batch_no int"
MONTHLY_SUMMARY_SCHEMA = "symbol string, month date, last_date date, bars int, leading int, trailing int, longest int, limit_ups int"
STREAK_SUMMARY_SCHEMA = (
    "symbol string, last_date date, open_run int, longest_run int, limit_ups int"
)


class LimitUpAlerts(LiveTable):
    """Tracks every bar flagged as limit-up in any delivery, and whether its latest version is still flagged."""

    reads = (*BAR_KEY, *DELIVERY_ORDER, "limit_flag")

    def __init__(self, location: Location, industry: DataFrame) -> None:
        super().__init__(location)
        self._industry = industry
        # Store unflagged bars too: a flagged delivery can arrive out of order, after the one that retracts it.
        self._bars = KeyedTable(
            location / "sightings",
            f"{build_schema_ddl((*BAR_KEY, *DELIVERY_ORDER))}, {OBSERVATION_SCHEMA}",
            _aggregate_observations,
        )
        self._log = KeyedTable(location / "alert_log", ALERT_SCHEMA)

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        seen_at = when(is_limit_up(), col("landed_at"))
        observation_cols = {
            "held": is_limit_up(),
            "first_seen_at": seen_at,
            "last_seen_at": seen_at,
            "sightings": is_limit_up().cast("bigint"),
        }
        self._bars.upsert(
            batch_df.withColumns(observation_cols).drop("limit_flag"), batch_no
        )

        limit_ups = batch_df.filter(is_limit_up())
        alerts = limit_ups.groupBy(*BAR_KEY).agg(F.min("landed_at").alias("seen_at"))
        if batch_no > 1:
            alerts = alerts.join(
                filter_to_batch_dates(self._log.read(batch_no - 1), limit_ups),
                [*BAR_KEY],
                "left_anti",
            )
        new_alerts = exclude_special_treatment(alerts, self._industry)
        self._log.upsert(new_alerts.withColumn("batch_no", lit(batch_no)), batch_no)

    def read(self) -> DataFrame:
        limit_ups = exclude_special_treatment(
            self._bars.read().filter(col("sightings") > 0), self._industry
        )
        return limit_ups.select(
            *BAR_KEY, "first_seen_at", "last_seen_at", "sightings", "held"
        )

    def alert_log(self) -> DataFrame:
        """Return one alert per symbol and date, with the number of the batch that first flagged it as limit-up."""
        return self._log.read()


class OpenStreaks(LiveTable):
    """Tracks each symbol's current and longest limit-up streak.

    Each batch recomputes only the affected months, then merges the monthly summaries of its symbols.
    """

    def __init__(self, location: Location, industry: DataFrame) -> None:
        super().__init__(location)
        self._industry = industry
        self._bars = CurrentBars(location, ("limit_flag",))
        self._months = ResultTable(
            location / "months", MONTHLY_SUMMARY_SCHEMA, keys=("symbol", "month")
        )
        self._standings = ResultTable(
            location / "streaks", STREAK_SUMMARY_SCHEMA, keys=("symbol",)
        )
        self.reads = self._bars.reads

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        self._bars.update(batch_df, batch_no)
        self._months.replace_rows(
            summarise_monthly_runs(self._bars.months_touched_by(batch_no)), batch_no
        )
        self._standings.replace_rows(
            summarise_symbol_streaks(self._months.touched_by(batch_no, "symbol")),
            batch_no,
        )

    def read(self) -> DataFrame:
        return exclude_special_treatment(self._standings.read(), self._industry)


def _aggregate_observations(sightings: DataFrame) -> DataFrame:
    return latest_per_key(
        sightings,
        BAR_KEY,
        DELIVERY_ORDER,
        first_seen_at=F.min("first_seen_at"),
        last_seen_at=F.max("last_seen_at"),
        sightings=F.sum("sightings"),
    )
