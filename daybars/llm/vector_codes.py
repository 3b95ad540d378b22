"""Compress vectors to a few bytes each using product quantisation in exact integer arithmetic.

Vectors are split into equal subvectors (parts), and a codebook per subspace is trained on all rows with
Lloyd's algorithm (k-means). Subvectors are globally sorted once along a Hilbert curve and stored in flat
blocks with their bounding boxes and sums. Each iteration prunes centroids by distance to the bounding box,
picks among the rest with a small integer kernel, and shuffles only one partial sum per centroid and task.

Larger tables give tighter boxes and fewer candidate centroids. Results do not depend on the block layout.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    conv,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from daybars.llm.groups import take_ordered
from daybars.llm.point_blocks import Block, hilbert_keys
from daybars.llm.tasks import Batches, map_batches
from daybars.llm.words import from_byte_buffer, to_byte_buffer
from daybars.sources.scratch import materialize, short_lived_shuffles, temporary_tables

BLOCK_POINTS = 128
# Approximate size of a subvector's Hilbert key. Each component gets at least one bit.
KEY_BITS = 128
# Keeps per-task component sums from overflowing 64 bits.
MAX_COMPONENT = 2**36
BLOCK_SCHEMA = (
    "part int, row_nos binary, points binary, low binary, high binary, sums binary"
)


@dataclass(frozen=True)
class CompressedVectors:
    """``codes`` has one row per vector. ``codebooks[part, index]`` is a centroid, in units of ``1 / scale``."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from its code."""
        centroids = from_json(
            lit(str((self.codebooks / self.scale).tolist())),
            "array<array<array<double>>>",
        )

        def lookup_centroid(codebook: Column, part: Column) -> Column:
            return get(
                codebook, conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
            )

        return flatten(transform(centroids, lookup_centroid))


def compress_vectors(
    vectors: DataFrame,
    keep: Sequence[str] = (),
    parts: int = 4,
    entries: int = 256,
    iterations: int = 4,
    scale: int = 1024,
    block_points: int = BLOCK_POINTS,
) -> CompressedVectors:
    """Train codebooks on ``embedding`` and encode each row as ``vec_id``, the ``keep`` columns, ``code`` and ``error``.

    Each component x is quantised to ``floor(scale * x)``. Centroids are initialised from the ``entries`` rows
    with the smallest ids, or all rows if there are fewer. Each iteration moves a centroid to the floored mean
    of its assigned subvectors; empty clusters are unchanged. ``code`` has one byte per subvector: the index of
    the nearest centroid, with ties going to the lowest. ``error`` is the total squared distance to those centroids.

    Rows with a null vector or a null or non-finite component are dropped. The rest, including empty vectors,
    are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Duplicate rows are included in
    both training and output. Null ids sort last, and ties on id are broken by vector. Empty input gives no
    rows and empty codebooks. Other columns are not read. Overflow is never silent: the job fails if a scaled
    component exceeds ``MAX_COMPONENT`` in magnitude or an ``error`` exceeds 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            f"a code has one byte per part, so there cannot be {entries} entries"
        )
    spark = vectors.sparkSession
    passthrough_cols = [col("vec_id"), *map(col, keep)]
    is_valid = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    quantised_df = vectors.filter(is_valid).select(
        "vec_id",
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "components"
        ),
        struct(*passthrough_cols).alias("kept"),
        monotonically_increasing_id().alias("row_no"),
    )
    with temporary_tables(spark, "vector-codes") as store, short_lived_shuffles(spark):
        rows = store(quantised_df)
        layout = VectorLayout.of(rows, parts)
        seed_rows = take_ordered(
            rows.select("vec_id", "components"), entries, col("vec_id"), "components"
        ).toArrow()
        codebooks = layout.cut(seed_rows["components"].combine_chunks()).astype(
            layout.entry_type
        )
        blocks = store(_build_hilbert_blocks(rows, layout, block_points))
        for _ in range(iterations):
            codebooks = _update_centroids(blocks, layout, codebooks)
        codes = rows.select("row_no", "kept").join(
            _encode(blocks, layout, codebooks), "row_no"
        )
        return CompressedVectors(
            materialize(codes.select("kept.*", "code", "error"), "vector-codes"),
            codebooks,
            scale,
        )


@dataclass(frozen=True)
class VectorLayout:
    """Vector shape and range: ``parts`` subvectors of ``width`` components, with values from ``low`` to ``high``."""

    parts: int
    width: int
    low: int
    high: int

    @classmethod
    def of(cls, rows: DataFrame, parts: int) -> Self:
        agg_exprs = (
            F.max(size("components")),
            F.min(array_min("components")),
            F.max(array_max("components")),
        )
        max_length, low, high = (value or 0 for value in rows.agg(*agg_exprs).first())
        if max(-low, high) > MAX_COMPONENT:
            raise ValueError(
                f"components from {low} to {high} are too large for exact sums; lower the scale"
            )
        return cls(parts, max(ceil(max_length / parts), 1), min(low, 0), max(high, 0))

    @property
    def point_type(self) -> np.dtype:
        """The narrowest dtype that holds every component."""
        return np.min_scalar_type(min(self.low, -self.high - 1))

    @property
    def entry_type(self) -> type:
        """The dtype for centroids and distances: int64, or Python integers if distances could overflow it."""
        return (
            np.int64
            if self.width * (2 * max(-self.low, self.high)) ** 2 < 2**63
            else object
        )

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Zero-pad the vectors and split them into subvectors, with shape ``(parts, len(vectors), width)``."""
        padded = np.zeros((len(vectors), self.parts * self.width), np.int64)
        padded[
            np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return (
            padded.reshape(len(vectors), self.parts, self.width).swapaxes(0, 1).copy()
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert key on a grid spanning the full component range."""
        span = self.high - self.low + 1
        bits = min(max(KEY_BITS // self.width, 1), span.bit_length(), 16)
        return hilbert_keys((points - self.low << bits) // span, bits)

    def blocks_in(self, batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
        """Deserialise ``BLOCK_SCHEMA`` rows into ``(part, block)`` pairs."""
        for part, points, *stats in zip(
            *(batch[name].to_pylist() for name in ("part", *Block._fields)), strict=True
        ):
            matrix = np.frombuffer(points, self.point_type).reshape(-1, self.width)
            yield part, Block(
                matrix, *(np.frombuffer(vector, np.int64) for vector in stats)
            )


def _build_hilbert_blocks(
    rows: DataFrame, layout: VectorLayout, block_points: int
) -> DataFrame:
    def split_vectors(batches: Batches) -> Batches:
        for batch in batches:
            for part, points in enumerate(layout.cut(batch["components"])):
                matrices = {
                    "key": layout.keys(points),
                    "point": points.astype(layout.point_type),
                }
                id_cols = {
                    "part": np.full(len(points), part, np.int32),
                    "row_no": batch["row_no"],
                }
                yield pa.record_batch(
                    id_cols
                    | {
                        name: _rows_as_bytes(matrix)
                        for name, matrix in matrices.items()
                    }
                )

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            part = batch["part"].to_numpy()
            row_nos = batch["row_no"].to_numpy()
            points = (
                to_byte_buffer(batch["point"])[0]
                .view(layout.point_type)
                .reshape(-1, layout.width)
            )
            starts = np.union1d(
                np.arange(0, len(part), block_points), np.flatnonzero(np.diff(part)) + 1
            )
            blocks = map(Block.around, np.split(points, starts[1:]))
            arrays = {"row_nos": np.split(row_nos, starts[1:])} | dict(
                zip(Block._fields, zip(*blocks))
            )
            binary_cols = {
                name: [array.tobytes() for array in column]
                for name, column in arrays.items()
            }
            yield pa.record_batch({"part": part[starts]} | binary_cols)

    # Including the row number avoids skew by spreading duplicates of a frequent vector across tasks.
    sort_keys = "part", "key", "row_no"
    keyed_df = map_batches(
        rows.select("row_no", "components"),
        split_vectors,
        "part int, row_no long, key binary, point binary",
    )
    return map_batches(
        keyed_df.orderBy(*sort_keys).drop("key"), pack_blocks, BLOCK_SCHEMA
    )


def _update_centroids(
    blocks: DataFrame, layout: VectorLayout, codebooks: np.ndarray
) -> np.ndarray:
    shape = *codebooks.shape[:2], layout.width + 1

    def sum_partition(batches: Batches) -> Batches:
        local_totals = np.zeros(shape, np.int64)
        for batch in batches:
            for part, block in layout.blocks_in(batch):
                block.add_to(local_totals[part], codebooks[part])
        nonzero_indices = np.flatnonzero(local_totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": local_totals.flat[nonzero_indices]}
        )

    partial_sums = map_batches(
        blocks.drop("row_nos"), sum_partition, "cell long, total long"
    )
    global_sums = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[global_sums["cell"].to_numpy()] = global_sums["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode(
    blocks: DataFrame, layout: VectorLayout, codebooks: np.ndarray
) -> DataFrame:
    def assign_centroids(batches: Batches) -> Batches:
        for batch in batches:
            centroid_ids, errors = zip(
                *(
                    block.nearest(codebooks[part])
                    for part, block in layout.blocks_in(batch)
                )
            )
            yield pa.record_batch(
                {
                    "row_no": to_byte_buffer(batch["row_nos"])[0].view(np.int64),
                    "part": np.repeat(
                        batch["part"].to_numpy(), [*map(len, centroid_ids)]
                    ),
                    "entry": np.concatenate(centroid_ids),
                    "error": np.concatenate(errors).astype(np.int64),
                }
            )

    def format_hex_byte(part: int) -> Column:
        return lpad(F.hex(F.max(when(col("part") == part, col("entry")))), 2, "0")

    assignments = map_batches(
        blocks, assign_centroids, "row_no long, part int, entry long, error long"
    )
    code = unhex(concat(*map(format_hex_byte, range(layout.parts))))
    return assignments.groupBy("row_no").agg(
        code.alias("code"), F.sum("error").alias("error")
    )


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return from_byte_buffer(
        np.ascontiguousarray(matrix).ravel(), np.arange(len(matrix) + 1) * row_bytes
    ).cast(pa.binary())
