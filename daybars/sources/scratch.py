"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybars.sources.filesystem import Location

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[..., DataFrame]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out, and then gets the temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, checkpoint_dir or tempfile.gettempdir())


def new_scratch_path(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the scratch root."""
    return get_scratch_root(spark) / f"daybars-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch directory that is deleted on application exit, and read them back.

    This truncates lineage, gives every later read the same values, and provides the planner with
    accurate size statistics.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    The function takes a DataFrame and optional partition columns.
    """
    scratch_dir = new_scratch_path(spark, label)
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()

    def write_table(rows: DataFrame, *partition_by: str) -> DataFrame:
        table_dir = scratch_dir / uuid.uuid4().hex
        rows.write.partitionBy(*partition_by).parquet(table_dir.path)
        return spark.read.schema(rows.schema).parquet(table_dir.path)

    try:
        yield write_table
    finally:
        scratch_dir.remove_early()


@contextmanager
def rolling_table(spark: SparkSession, label: str) -> Iterator[Store]:
    """Like ``temporary_tables``, but for iterative state: each table is deleted once the next is written."""
    with ExitStack() as stack:

        def write_table(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_tables(spark, label))(rows)

        yield write_table


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query, so a long job needs only enough disk for its largest query."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark).path)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within the context, preserving partitioning. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
