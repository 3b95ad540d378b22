"""Materialize the current bars as a bucketed table for reuse across queries."""

from pyspark.sql import SparkSession

from daybars.market import SOURCE_PROPERTY, Market
from daybars.operators.working_set import current_bars
from daybars.schemas import BAR_FIELDS, BAR_KEY, DELIVERY_ORDER
from daybars.sources.filesystem import Location


def store_current_bars(
    spark: SparkSession, data_dir: str, table: str, buckets: int
) -> None:
    """Save the current bars as a new catalog table, bucketed by symbol with one file per bucket.

    Deduplicating bars and shuffling them by symbol dominate query cost. A session that sets
    ``market.BARS_TABLE_SETTING`` to this table skips both. The table is a snapshot that excludes later
    quotes, so create a new one after each download. Queries on any other data directory reject the table.
    """
    bars = current_bars(Market(spark, data_dir).quotes, (*BAR_FIELDS, *DELIVERY_ORDER))
    bars.repartition(buckets, "symbol").write.bucketBy(buckets, "symbol").sortBy(
        *BAR_KEY
    ).saveAsTable(table)
    source = Location(spark, data_dir).uri().replace("'", r"\'")
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source}')",
        {"table": table},
    )
