"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each part stores a range of documents in three little-endian arrays:

    <name>.tokens    all token ids: uint16 if the vocabulary fits, otherwise uint32
    <name>.offsets   uint64 start offset of each document in the part, plus the final end offset
    <name>.docs      int64 id of each document, plus a flag byte that is 1 if the id is null

``manifest.json`` lists the parts in order, each with its ``base``: the total token count of all
preceding parts. Each task attempt writes under a unique name, and the manifest is written last and
lists only completed attempts. Readers therefore never see partial output from a lost executor or an
aborted job, and a successful write cleans up the files left by its other attempts.
"""

import json
import os
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from daybars.llm.encoding import Encoder
from daybars.llm.part_files import PartFiles
from daybars.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from daybars.llm.worker_memory import (
    get_or_build_for_stage,
    one_heap,
    return_free_memory,
)
from daybars.sources.filesystem import Location

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MANIFEST = "manifest.json"
OFFSET_TYPE = np.dtype("<u8")
DOC_TYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
TOKENS_PER_BATCH = 2**20
# Encoding takes more working memory per byte of text than the other operators, so its chunks are smaller.
ENCODED_CHUNK_BYTES = 2**20
WRITTEN_COLUMNS = {
    "name": "string",
    "documents": "long",
    "tokens": "long",
    "first_id": "long",
    "last_id": "long",
}


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one part."""

    name: str
    token_type: str
    documents: int
    tokens: int
    base: int


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0
) -> list[ManifestEntry]:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``; executors do not need it.
    ``folder`` must not already contain a manifest. Null or empty text produces only ``end_id``. Duplicate
    rows are preserved, ties on ``doc_id`` are broken by a hash of the text, and null ids sort last. Empty
    input produces an empty manifest. Other columns are not read.

    The shuffle is skipped if the partitions of ``docs`` already have disjoint id ranges and no null ids.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds token files")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    token_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    # Release the temporary tokenizer's memory, which the driver would otherwise hold for the rest of the session.
    return_free_memory()
    target.make_folder()
    uri = target.arrow_uri()
    bc_definition = spark.sparkContext.broadcast(definition)
    part_files = PartFiles(uri)

    def write_partition(batches: Batches) -> Batches:
        chunks = iter_text_chunks(batches, ENCODED_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is not None:
            name = part_files.new_stem()
            stats = _write_part(
                chain([first_chunk], chunks),
                f"{uri}/{name}",
                bc_definition.value,
                token_type,
                end_id,
            )
            n_docs, n_tokens, last_id = stats
            yield pa.record_batch(
                [[name], [n_docs], [n_tokens], first_chunk["doc_id"][:1], last_id],
                [*WRITTEN_COLUMNS],
            )

    def write_parts(texts: DataFrame) -> list[Row]:
        schema = ", ".join(map(" ".join, WRITTEN_COLUMNS.items()))
        return map_batches(
            texts.sortWithinPartitions(*sort_keys), write_partition, schema
        ).collect()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Partitioning can change between evaluations, so also validate the id ranges of the written parts.
    written = _sort_disjoint_partitions(
        _id_ranges(texts)
    ) and _sort_disjoint_partitions(write_parts(texts))
    if not written:
        part_files.keep_only(())
        written = sorted(write_parts(texts.repartitionByRange(*sort_keys)))
    part_files.keep_only(row.name for row in written)
    base_offsets = accumulate((row.tokens for row in written), initial=0)
    parts = [
        ManifestEntry(
            row.name, token_type, row.documents, row.tokens, next(base_offsets)
        )
        for row in written
    ]
    (target / MANIFEST).write_bytes(
        json.dumps([asdict(part) for part in parts], indent=1).encode()
    )
    return parts


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed`` is set, a binary column of little-endian uint32 values.
    """
    uri = Location(spark, folder).arrow_uri()
    with _open(f"{uri}/{MANIFEST}") as manifest:
        parts = [ManifestEntry(**entry) for entry in json.loads(manifest.read())]

    def read_parts(batches: Batches) -> Batches:
        for part_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_part(uri, parts[part_index], packed)

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<long>'}"
    return map_batches(
        spark.range(0, len(parts), 1, max(len(parts), 1)), read_parts, schema
    )


def _id_ranges(docs: DataFrame) -> list[Row]:
    last_id = when(count("doc_id") == count("*"), F.max("doc_id")).alias("last_id")
    return (
        docs.groupBy(spark_partition_id())
        .agg(F.min("doc_id").alias("first_id"), last_id)
        .collect()
    )


def _sort_disjoint_partitions(partitions: list[Row]) -> list[Row] | None:
    """Sort partitions by id range, or return None if ranges overlap or any partition contains a null id."""
    if any(partition.last_id is None for partition in partitions):
        return None
    ordered = sorted(partitions, key=lambda partition: partition.first_id)
    return (
        ordered
        if all(prev.last_id < curr.first_id for prev, curr in pairwise(ordered))
        else None
    )


def _write_part(
    chunks: Batches, stem: str, definition: str, token_type: str, end_id: int
) -> tuple[int, int, pa.Array]:
    """Write a part's three files and return its document count, token count and last ``doc_id``."""
    filesystem, path = arrow_fs.FileSystem.from_uri(stem)
    encoder = get_or_build_for_stage(Encoder, definition)
    n_docs = 0
    n_tokens = 0
    with (
        one_heap(),
        filesystem.open_output_stream(f"{path}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}.docs") as doc_file,
    ):
        offset_file.write(bytes(OFFSET_TYPE.itemsize))
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"])
            end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
            doc_ids = [
                np.asarray(chunk["doc_id"].fill_null(0)),
                np.asarray(chunk["doc_id"].is_null()),
            ]
            token_file.write(
                np.insert(ids.astype(token_type), offsets[1:], end_id).tobytes()
            )
            offset_file.write(end_offsets.astype(OFFSET_TYPE).tobytes())
            doc_file.write(np.rec.fromarrays(doc_ids, dtype=DOC_TYPE).tobytes())
            n_docs, n_tokens = n_docs + chunk.num_rows, int(end_offsets[-1])
    return n_docs, n_tokens, chunk["doc_id"][-1:]


def _read_part(uri: str, part: ManifestEntry, packed: bool) -> Batches:
    stem = f"{uri}/{part.name}"
    itemsize = np.dtype(part.token_type).itemsize
    with (
        _open(f"{stem}.tokens") as token_file,
        _open(f"{stem}.offsets") as offset_file,
        _open(f"{stem}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).view(np.int64)
        docs = np.frombuffer(doc_file.read_buffer(), DOC_TYPE)
        if (len(docs), len(offsets) - 1, token_file.size()) != (
            part.documents,
            part.documents,
            part.tokens * itemsize,
        ):
            raise ValueError(
                f"the files of {stem} do not have the sizes that the manifest gives"
            )
        start = 0
        while start < part.documents:
            end = min(
                np.searchsorted(offsets, offsets[start] + TOKENS_PER_BATCH),
                part.documents,
            )
            batch_offsets = (offsets[start : end + 1] - offsets[start]).astype(np.int32)
            ids = np.frombuffer(
                token_file.read_buffer(int(batch_offsets[-1]) * itemsize),
                part.token_type,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        docs["doc_id"][start:end].copy(),
                        mask=docs["is_null"][start:end].copy(),
                    ),
                    "start": part.base + offsets[start:end],
                    "n_tokens": np.diff(offsets[start : end + 1]),
                    "token_ids": _split_by_document(ids, batch_offsets, packed),
                }
            )
            start = end


def _split_by_document(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
    buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    filesystem, path = arrow_fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, arrow_fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
