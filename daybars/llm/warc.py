"""Read and write web pages as WARC files compressed with a Zstandard dictionary.

Each record is a separate frame, so it can be read independently. Small frames compress poorly on their
own, so a dictionary is trained on the records and stored in a skippable frame at the start of each file.
Each task attempt writes to a unique file name, and the manifest lists only completed files with their
page counts, so readers never see partial output from a lost executor. A successful write deletes the
files left by its other attempts.
"""

import io
import json
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybars.llm import warc_records
from daybars.llm.groups import salt, aggregate_salted
from daybars.llm.part_files import PartFiles
from daybars.llm.tasks import CHUNK_BYTES, Batches, map_batches
from daybars.operators.skew import broadcast_if_small
from daybars.sources.filesystem import Location
from daybars.sources.scratch import Store, temporary_tables

MANIFEST = "manifest.json"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

DICTIONARY_BYTES = 64 * 2**10
# Minimum number of examples the dictionary trainer accepts. Smaller samples are padded with empty pages.
MIN_EXAMPLES = 16
ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    dictionary_records: int = 1_000,
    sample_bytes: int = 16 * 2**20,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> list[str]:
    """Write each row's ``page_id``, ``url`` and ``html`` to WARC files and return the file names.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written
    as a response and the rest as revisits. Rows tied for that id are all responses; null ids sort lowest.
    Every file embeds the dictionary, which is trained on at most ``dictionary_records`` complete records
    totalling at most ``sample_bytes``. Pages are never truncated.

    Null html becomes an empty payload, a missing url becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Record ids are unique, even for duplicate rows. Revisits of a duplicate row refer
    to it by URI, date and page id, but not by record id. Empty input produces an archive with no WARC
    files. Other columns are ignored.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    target.make_folder()
    uri = target.arrow_uri()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    dictionary = _train_dictionary(captures, dictionary_records, sample_bytes, date)
    part_files = PartFiles(uri)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"{part_files.new_stem()}.warc.zst"
            page_count = _write_file(
                chain([first_batch], batches),
                uri,
                file_name,
                dictionary,
                compression_level,
                date,
            )
            yield pa.record_batch({"name": [file_name], "pages": [page_count]})

    with temporary_tables(spark, "warc") as store:
        annotated_df = _with_originals(captures, min_revisit_bytes, store)
        page_counts_by_file = dict(
            sorted(
                map_batches(
                    annotated_df, write_partition, "name string, pages long"
                ).collect()
            )
        )
    part_files.keep_only(page_counts_by_file)
    (target / MANIFEST).write_bytes(json.dumps(page_counts_by_file, indent=1).encode())
    return [*page_counts_by_file]


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row per response or revisit. Size and digest describe the full payload.

    ``payload`` is null for revisits, and for all rows if ``with_payloads`` is false. Corrupt files raise an error.
    """
    uri = Location(spark, folder).arrow_uri()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    with _open(uri, MANIFEST) as manifest:
        manifest_entries = [*json.loads(manifest.read()).items()]

    def read_files(batches: Batches) -> Batches:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_file(
                uri, *manifest_entries[file_index], schema, with_payloads
            )

    return map_batches(
        spark.range(0, len(manifest_entries), 1, max(len(manifest_entries), 1)),
        read_files,
        RECORD_SCHEMA,
    )


def _with_originals(captures: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Add ``original`` (the response a page revisits, or null) and ``is_cited`` (whether revisits use its record id).

    ``original`` holds the response's page id, url and ``is_cited`` flag, which is false for a duplicate row.
    """
    keyed_df = captures.withColumns(
        {"digest": sha2("payload", 256), "salt": salt(captures.sparkSession, "page_id")}
    )
    dedup_candidates = keyed_df.where(length("payload") >= min_bytes).withColumn(
        "row", monotonically_increasing_id()
    )
    first_row_key, last_row_key = (
        struct("page_id", "url", (sign * col("row")).alias("row")) for sign in (-1, 1)
    )
    digest_stats = aggregate_salted(
        dedup_candidates,
        "digest",
        first=(F.max, first_row_key),
        last=(F.max, last_row_key),
        pages=(F.sum, lit(1)),
    )
    response = struct(
        "last.page_id",
        "last.url",
        (col("last.row") == -col("first.row")).alias("is_cited"),
    )
    duplicate_digests = store(
        digest_stats.where("pages > 1").select(
            "digest", "salt", response.alias("original")
        )
    )
    joined_df = keyed_df.join(
        broadcast_if_small(duplicate_digests, duplicate_digests),
        ["digest", "salt"],
        "left",
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    is_cited = col("original").eqNullSafe(
        struct("page_id", "url", lit(True).alias("is_cited"))
    )
    return joined_df.select(
        "page_id",
        "url",
        "payload",
        original.alias("original"),
        is_cited.alias("is_cited"),
    )


def _train_dictionary(
    captures: DataFrame, max_records: int, byte_budget: int, date: str
) -> bytes:
    hashed_df = captures.withColumn("draw", xxhash64("page_id", "url"))
    candidates = hashed_df.where(
        pmod("draw", lit(max(captures.count() // max_records, 1))) == 0
    ).dropDuplicates(["draw"])
    with temporary_tables(captures.sparkSession, "dictionary") as store:
        sample_df, selected_hashes = store(candidates), []
        sizes = sample_df.select(
            "draw", length("payload") + coalesce(octet_length("url"), lit(0))
        )
        for page_hash, size in sizes.orderBy("draw").take(max_records):
            if size <= byte_budget:
                selected_hashes.append(page_hash)
                byte_budget -= size
        selected_df = captures.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        pages = (
            sample_df.join(broadcast(selected_df), "draw")
            .toArrow()
            .sort_by("draw")
            .to_pylist()
        )
    pages += [
        {"page_id": index, "url": "", "payload": b""}
        for index in range(len(pages), MIN_EXAMPLES)
    ]
    examples = [
        warc_records.build_page_record(page, date, "sample", index)
        for index, page in enumerate(pages)
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, examples, k=1024, d=8
    ).as_bytes()


def _write_file(
    batches: Batches,
    uri: str,
    file_name: str,
    dictionary: bytes,
    compression_level: int,
    date: str,
) -> int:
    filesystem, folder = arrow_fs.FileSystem.from_uri(uri)
    compressor = zstandard.ZstdCompressor(
        compression_level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    page_count = 0
    with filesystem.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        file.write(warc_records.build_dictionary_frame(dictionary))
        file.write(
            compressor.compress(warc_records.build_warcinfo_record(file_name, date))
        )
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                for page in batch.slice(start, ROWS_PER_BATCH).to_pylist():
                    file.write(
                        compressor.compress(
                            warc_records.build_page_record(
                                page, date, file_name, page_count
                            )
                        )
                    )
                    page_count += 1
    return page_count


def _read_file(
    uri: str,
    file_name: str,
    remaining_pages: int,
    schema: pa.Schema,
    with_payloads: bool,
) -> Batches:
    with _open(uri, file_name) as file:
        dictionary = zstandard.ZstdCompressionDict(warc_records.read_dictionary(file))
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            file, read_across_frames=True
        )
        rows, last_flush_offset = [], 0
        for record in warc_records.parse_records(io.BufferedReader(reader, 2**16)):
            rows.append(record if with_payloads else record | {"payload": None})
            remaining_pages -= 1
            if reader.tell() - last_flush_offset >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, last_flush_offset = [], reader.tell()
        if remaining_pages:
            raise ValueError(
                f"{file_name} is damaged or cut short: the manifest counts {remaining_pages} pages more"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _open(uri: str, file_name: str) -> pa.NativeFile:
    filesystem, folder = arrow_fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{file_name}")
