"""Streaming hourly metrics for monitoring the download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from daybars.functions.dates import utc_date, utc_hour
from daybars.schemas import BAR_KEY
from daybars.sources.filesystem import Location
from daybars.sources.versioned import KeyedTable
from daybars.streaming.live_table import LiveTable, ResultTable, filter_to_batch_dates

HOUR_SCHEMA = "hour_start timestamp, deliveries bigint, symbols bigint, late bigint, max_delay_days int"
SYMBOL_HOUR_SCHEMA = "landed_on date, hour_start timestamp, symbol string, deliveries bigint, late bigint, max_delay_days int"


class LandingMonitor(LiveTable):
    """Delivery counts, distinct symbol counts and delays from the trade date, per UTC hour.

    Distinct counts are not additive across batches, so the aggregates are also stored per symbol.
    """

    reads = (*BAR_KEY, "landed_at")

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self._per_symbol = KeyedTable(
            location / "symbol_hours",
            SYMBOL_HOUR_SCHEMA,
            lambda df: df.groupBy("landed_on", "hour_start", "symbol").agg(
                *_build_delivery_aggregates()
            ),
            sort_by="landed_on",
        )
        self._hours = ResultTable(location / "hours", HOUR_SCHEMA, keys=("hour_start",))

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        landed_on = utc_date(col("landed_at"))
        delay_days = datediff(landed_on, "trade_date")
        deliveries = batch_df.select(
            landed_on.alias("landed_on"),
            utc_hour(col("landed_at")).alias("hour_start"),
            "symbol",
            lit(1).cast("bigint").alias("deliveries"),
            (delay_days > 0).cast("bigint").alias("late"),
            delay_days.alias("max_delay_days"),
        )
        self._per_symbol.upsert(deliveries, batch_no)
        affected_df = filter_to_batch_dates(
            self._per_symbol.read(), deliveries, "landed_on"
        )
        hourly_df = affected_df.groupBy("hour_start").agg(
            count("*").alias("symbols"), *_build_delivery_aggregates()
        )
        self._hours.replace_rows(hourly_df, batch_no)

    def read(self) -> DataFrame:
        return self._hours.read()


def _build_delivery_aggregates() -> list[Column]:
    return [
        F.sum("deliveries").alias("deliveries"),
        F.sum("late").alias("late"),
        F.max("max_delay_days").alias("max_delay_days"),
    ]
