"""Streaming aggregation of industry breadth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from daybars.operators import breadth
from daybars.operators.working_set import join_sectors
from daybars.schemas import MEMBER_COLUMNS, build_schema_ddl
from daybars.sources.filesystem import Location
from daybars.sources.versioned import KeyedTable, SnapshotTable
from daybars.streaming.live_table import LiveTable
from daybars.streaming.quotes import CurrentBars

KEY = ("sector", "trade_date")
SCHEMA = "sector string, trade_date date, up bigint, down bigint, flat bigint, amount double, bars bigint"


class SectorBreadth(LiveTable):
    """Daily breadth per industry.

    Each batch retracts its bars' previous contributions and adds their new ones, so a late bar does not
    require recomputing the whole day. To keep retractions consistent, the industry list is snapshotted
    on the first batch and reused; changing the list requires a new table.
    """

    def __init__(self, location: Location, industry: DataFrame) -> None:
        super().__init__(location)
        self._first_industry = industry
        self._industry = SnapshotTable(
            location / "industry", build_schema_ddl(MEMBER_COLUMNS)
        )
        self._bars = CurrentBars(location, breadth.FIELDS)
        self._days = KeyedTable(
            location / "breadth",
            SCHEMA,
            lambda df: df.groupBy(*KEY).agg(
                *breadth.measure_sum_aggs(), F.sum("bars").alias("bars")
            ),
        )
        self.reads = self._bars.reads

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self._industry.exists():
            self._industry.replace(self._first_industry)
        self._bars.update(batch_df, batch_no)
        before_df, after_df = map(self._count, self._bars.before_and_after(batch_no))
        retractions = before_df.withColumns(
            {name: -col(name) for name in (*breadth.MEASURES, "bars")}
        )
        self._days.upsert(after_df.unionByName(retractions), batch_no)

    def read(self) -> DataFrame:
        return self._days.read().filter(col("bars") > 0).drop("bars")

    def _count(self, bars: DataFrame) -> DataFrame:
        return breadth.aggregate_breadth(
            join_sectors(bars, self._industry.read()), *KEY, bars=count("*")
        )
