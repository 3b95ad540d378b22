"""Helpers for running NumPy and Arrow code over text columns in Spark tasks, in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybars.llm.worker_memory import get_stage_cache
from daybars.sources.scratch import new_scratch_path

# Working memory is a small multiple of this size, or of the longest text, since texts are never split.
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARCHIVE_NAME = "daybars-tasks.zip"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text(
    text: Column | str, compute: Callable[[pa.Array], Any], return_type: str
) -> Column:
    """Apply ``compute`` to chunks of complete texts as an Arrow UDF. Only the text column leaves the JVM."""
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_chunks(texts: pa.Array) -> pa.Array:
        get_stage_cache()
        return pa.concat_arrays(
            [
                pa.array(compute(texts[rows]), arrow_type)
                for rows in _chunk_slices(texts)
            ]
        )

    return arrow_udf(process_chunks, spark_type)(sanitize_text(text))


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``compute`` through ``mapInArrow``, making this package available on the executors."""
    _prepare_session(rows.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        get_stage_cache()
        return compute(batches)

    return rows.mapInArrow(process_batches, schema)


def iter_text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in _chunk_slices(batch["text"], chunk_bytes)
            if batch.num_rows
        )


def _chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])]


def _prepare_session(spark: SparkSession) -> None:
    """Cap Arrow batches near the chunk size unless already configured, and ship the package to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once. A package imported from an archive is already distributed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    staging_dir = new_scratch_path(spark, "code")
    (staging_dir / ARCHIVE_NAME).write_bytes(zip_buffer.getvalue())
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile((staging_dir / ARCHIVE_NAME).uri())
