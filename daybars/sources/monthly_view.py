"""Materialized views over the quote table, refreshed incrementally by month.

As in the quote table, each version stores only the partitions it recomputed and reuses the rest:

    <version>/rows/month=<day>/   summary rows for each month computed in this version
    <version>/contents.json       the source version and data directory of every month

A month is stale when its version in the quote table differs from the recorded one. Merges, streams and
repairs therefore need no explicit invalidation, and a failure between jobs cannot cause a missed update.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from daybars.functions.dates import month_start
from daybars.operators.working_set import filter_to_window
from daybars.period import DateWindow
from daybars.sources.quote_table import (
    MANIFEST_FILE,
    QuoteTable,
    get_overlapping_months,
)
from daybars.sources.versioned import VersionStore


class MonthPartition(NamedTuple):
    """A monthly partition's source version and data directory (None if the month has no rows)."""

    source: str
    folder: str | None


@dataclass(frozen=True)
class MonthlyView(VersionStore):
    """A view whose rows depend only on bars from the same month. ``schema`` must include ``trade_date``."""

    schema: str

    def refresh(
        self,
        quotes: QuoteTable,
        transform: Callable[[DataFrame], DataFrame],
        fingerprint: str = "",
    ) -> list[str]:
        """Recompute stale months with ``transform`` and return their start dates.

        ``fingerprint`` identifies the transform's other inputs; changing it invalidates every month. Months
        no longer in the quote table are dropped. If nothing has changed, no data is read or written.
        """
        source_manifest = quotes.contents()
        existing_months = self._months() if self.exists() else {}
        source_versions = {
            month: f"{version}/{fingerprint}"
            for month, version in source_manifest.months.items()
        }
        months = {
            month: entry
            for month, entry in existing_months.items()
            if entry.source == source_versions.get(month)
        }
        stale_months = sorted(source_versions.keys() - months.keys())
        if self.exists() and not stale_months and months == existing_months:
            return []
        df = transform(quotes.read_months(source_manifest, stale_months)).withColumn(
            "month", month_start(col("trade_date"))
        )
        with self.new_version() as version_dir:
            df.hint("rebalance", "month").write.partitionBy("month").parquet(
                (version_dir / "rows").path
            )
            new_dirs = {
                name: f"{version_dir.name}/rows/{name}"
                for name in (version_dir / "rows").matches("month=*")
            }
            months |= {
                month: MonthPartition(
                    source_versions[month], new_dirs.get(f"month={month}")
                )
                for month in stale_months
            }
            manifest = {month: entry._asdict() for month, entry in months.items()}
            (version_dir / MANIFEST_FILE).write_bytes(
                json.dumps(manifest, indent=1, sort_keys=True).encode()
            )
        return stale_months

    def read(self, window: DateWindow) -> DataFrame:
        """Read the rows in ``window``, scanning only the overlapping monthly partitions."""
        months = self._months()
        folders = filter(
            None,
            (months[month].folder for month in get_overlapping_months(window, months)),
        )
        df = self.location.spark.read.schema(self.schema).parquet(
            *((self.location / name).path for name in folders)
        )
        return filter_to_window(df, window)

    def _months(self) -> dict[str, MonthPartition]:
        return {
            month: MonthPartition(**entry)
            for month, entry in json.loads(
                (self.folder() / MANIFEST_FILE).read_bytes()
            ).items()
        }


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a short, order-independent fingerprint of a DataFrame's rows."""
    row_hash = xxhash64(to_json(struct(*df.columns))).cast("decimal(38)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{hash_sum or 0}"
