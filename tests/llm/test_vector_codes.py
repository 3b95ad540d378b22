"""Test that product quantization codes match naive k-means (Lloyd's algorithm), regardless of block layout."""

from math import floor, isfinite

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from daybars.llm.point_blocks import Block, hilbert_keys
from daybars.llm.vector_codes import compress_vectors
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(count, dimensions, seed=0):
    values = (
        np.random.default_rng(seed)
        .normal(0, 0.2, (count, dimensions))
        .astype(np.float32)
    )
    return [
        *zip(np.random.default_rng(seed).permutation(count).tolist(), values.tolist())
    ]


def brute_force(rows, num_subspaces=4, entries=256, iterations=4):
    """Compute reference code rows and codebooks by exhaustive search in each subspace, using exact Python integers."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None and all(x is not None and isfinite(x) for x in row[1])
    ]
    scaled_rows = [
        (vec_id, [floor(1024 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    scaled_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = -(-max(len(vector) for _, vector in scaled_rows) // num_subspaces)
    codebooks, assignments = [], []
    for subspace in range(num_subspaces):
        points = [
            (vector + [0] * num_subspaces * width)[
                subspace * width : (subspace + 1) * width
            ]
            for _, vector in scaled_rows
        ]
        codebook = points[:entries]
        for iteration in range(iterations + 1):
            distances = [
                [
                    sum((x - y) ** 2 for x, y in zip(point, centroid))
                    for centroid in codebook
                ]
                for point in points
            ]
            nearest = [(row.index(min(row)), min(row)) for row in distances]
            for index in range(len(codebook) if iteration < iterations else 0):
                if cluster := [
                    point
                    for point, (cluster_id, _) in zip(points, nearest)
                    if cluster_id == index
                ]:
                    codebook[index] = [
                        sum(column) // len(cluster) for column in zip(*cluster)
                    ]
        codebooks.append(codebook)
        assignments.append(nearest)
    codes = [
        (bytes(index for index, _ in pairs), sum(error for _, error in pairs))
        for pairs in zip(*assignments)
    ]
    return [(vec_id, *code) for (vec_id, _), code in zip(scaled_rows, codes)], codebooks


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1).T
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len({*keys}) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@settings(max_examples=300, deadline=None)
@given(
    *(
        arrays(
            np.int64,
            st.tuples(st.integers(1, 9), st.just(3)),
            elements=st.integers(-4, 4),
        )
        for _ in range(2)
    )
)
def test_pruning_preserves_nearest_centroid_and_tie_breaking(points, codebook):
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    cluster_ids, errors = Block.around(points).nearest(codebook)
    assert (cluster_ids == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()


def test_sorted_blocks_have_few_candidates_and_single_candidate_skips_point_scan():
    points = np.random.default_rng(0).integers(0, 1024, (2**16, 2))
    codebook = points[:256]
    keys = [key.tobytes() for key in hilbert_keys(points, 10)]
    blocks = [
        *map(
            Block.around,
            np.split(points[sorted(range(len(keys)), key=keys.__getitem__)], 2**11),
        )
    ]
    assert np.mean([len(block.shortlist(codebook)) for block in blocks]) < 4
    single_candidate_block = next(
        block for block in blocks if len(block.shortlist(codebook)) == 1
    )
    totals = np.zeros((256, 3), np.int64)
    single_candidate_block._replace(points=[None] * 32).add_to(totals, codebook)
    assert totals.sum(axis=0).tolist() == [
        *single_candidate_block.points.sum(axis=0),
        32,
    ]


@pytest.mark.parametrize(
    ("length", "entries", "block_points"),
    [(8, 256, 128), (8, 7, 3), (4, 20, 1), (40, 9, 16)],
)
def test_codes_errors_and_codebooks_match_brute_force(
    spark, length, entries, block_points
):
    rows = random_vectors(300, length)
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    compressed = compress_vectors(
        table(spark, rows, SCHEMA), entries=entries, block_points=block_points
    )
    codes, codebooks = brute_force(rows, entries=entries)
    assert_rows_equal(compressed.codes, codes)
    assert compressed.codebooks.tolist() == codebooks


@pytest.mark.parametrize("entries", [5, 256])
def test_edge_case_vectors_match_brute_force(
    spark, like_a_cluster, dying_once, entries
):
    regular_rows = random_vectors(12, 6)
    invalid_rows = [
        (-1, None),
        (-2, [0.5, None]),
        (-3, [float("nan")]),
        (-4, [float("-inf")] * 99),
    ]
    duplicate_id_rows = [
        (-5, [0.25] * 6),
        (-5, [0.25] * 6),
        (-5, [-0.25] * 6),
        (None, [0.125] * 6),
        (None, regular_rows[0][1]),
    ]
    rows = [
        *regular_rows,
        *invalid_rows,
        *duplicate_id_rows,
        (50, []),
        (51, [-(2.0**-30)]),
        (52, [5000.0, -5000.0]),
    ]
    compressed = compress_vectors(
        with_clashing_columns(dying_once(table(spark, rows, SCHEMA))),
        ["row_no"],
        entries=entries,
    )
    codes, codebooks = brute_force(rows, entries=entries)
    assert_rows_equal(
        compressed.codes, [(vec_id, "extra", *rest) for vec_id, *rest in codes]
    )
    assert compressed.codebooks.tolist() == codebooks


def test_reported_error_matches_squared_reconstruction_error(spark):
    vectors = dict(random_vectors(100, 8))
    compressed = compress_vectors(
        table(spark, vectors.items(), SCHEMA), parts=2, entries=20, iterations=1
    )
    for vec_id, error, decoded in compressed.codes.select(
        "vec_id", "error", compressed.decode("code")
    ).collect():
        assert error == sum(
            (floor(1024 * x) - 1024 * y) ** 2
            for x, y in zip(vectors[vec_id], decoded, strict=True)
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    compressed = compress_vectors(table(spark, rows, SCHEMA))
    assert compressed.codes.isEmpty() and compressed.codebooks.size == 0


def test_distances_beyond_64_bits_are_compared_exactly(spark):
    rows = [*random_vectors(30, 8), (30, [2.0**25] * 8), (31, [-(2.0**24)] * 8)]
    compressed = compress_vectors(table(spark, rows, SCHEMA), entries=10)
    codes, codebooks = brute_force(rows, entries=10)
    assert_rows_equal(compressed.codes, codes)
    assert compressed.codebooks.tolist() == codebooks


def test_rejects_components_too_large_for_exact_sums(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        compress_vectors(table(spark, [(1, [1e30] * 4)], SCHEMA))
