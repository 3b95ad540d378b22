"""Convert between the Parquet input tables and the merged-quote and membership CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from daybars.operators.membership import union_member_lists
from daybars.sources import csv_tables
from daybars.sources.workspace import Workspace


def read_member_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read membership CSVs keyed by scheme and union them, adding a ``scheme`` column."""
    return union_member_lists(
        {
            scheme: csv_tables.read_member_list(spark, path)
            for scheme, path in paths.items()
        }
    )


def import_csv(spark: SparkSession, paths: Mapping[str, str], target_dir: str) -> None:
    """Import CSV files as Parquet input tables. ``paths`` is keyed by ``quotes`` or a membership scheme.

    Fails if a target table already exists. If a bar has duplicate rows, the one with the highest
    row number becomes the current version.
    """
    for dataset, path in paths.items():
        if dataset == "quotes":
            quotes = csv_tables.read_merged_quotes(spark, path).withColumn(
                "landed_at", current_timestamp()
            )
            quotes.write.parquet(f"{target_dir}/quotes.parquet")
        else:
            csv_tables.read_member_list(spark, path).write.parquet(
                f"{target_dir}/{dataset}_members.parquet"
            )


def export_merged_csv(spark: SparkSession, workspace: str, path: str) -> None:
    """Export a workspace's merged quote table in the merged CSV format for downstream tools."""
    csv_tables.write_merged_quotes(Workspace.open(spark, workspace).read_quotes(), path)
