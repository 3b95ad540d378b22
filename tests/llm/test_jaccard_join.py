import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from daybars.llm import metric_join, neighbourhoods
from daybars.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from daybars.llm.shingles import compute_bin_signatures
from daybars.llm.voronoi import Region, assign_voronoi_cells
from daybars.operators import skew
from daybars.sources.scratch import temporary_tables
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_documents,
    table,
    with_clashing_columns,
    words,
)

THRESHOLDS = st.sampled_from(
    [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def label_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def brute_force(rows: list[tuple], width: int, threshold: Fraction) -> list[tuple]:
    sets = [get_shingles(text, width) for _, text in rows]
    labels = label_components(len(rows), find_similar_pairs(sets, threshold))
    canonical_ids = {}
    for doc_id, label in sorted(
        (row[0], label)
        for row, label in zip(rows, labels, strict=True)
        if row[0] is not None
    ):
        canonical_ids.setdefault(label, doc_id)
    return [
        (row[0], len(shingles), canonical_ids.get(label), labels.count(label))
        for row, shingles, label in zip(rows, sets, labels)
    ]


def generate_mutated_sets(rng: random.Random, num_sets: int) -> list[set]:
    """Generate clusters of sets by mutating earlier ones, to cover the full range of Jaccard distances."""
    sets = []
    for _ in range(num_sets):
        new_elements = {rng.getrandbits(63) for _ in range(rng.randint(1, 70))}
        parent = rng.choice(sets[-6:]) if sets and rng.random() < 0.93 else new_elements
        retained_elements = rng.sample(
            sorted(parent), max(len(parent) - rng.randint(0, 5), 1)
        )
        sets.append({*retained_elements, *sorted(new_elements)[: rng.randint(0, 5)]})
    return rng.sample(sets, num_sets)


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate a large near-duplicate cluster, edit chains, exact duplicates, short texts and shared boilerplate."""
    rng = random.Random(6)
    original = words(rng, 90)
    boilerplate = words(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(70)]
    for _ in range(3):
        texts.append(words(rng, rng.choice([66, 130])))
        texts += [edited := apply_random_edits(rng, texts[-1], 1)] + [
            edited := apply_random_edits(rng, edited, 1) for _ in range(12)
        ]
    texts += [boilerplate + words(rng, rng.randint(1, 30)) for _ in range(40)]
    texts += [words(rng, rng.randint(1, 7)) for _ in range(30)] + [
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    ]


def generate_templated_corpus(num_docs: int) -> list[tuple]:
    """Fill nine slots of a 150-word template from six values each. All pairs are similar but few meet the threshold."""
    rng = random.Random(8)
    template, texts = words(rng, 150), []
    for _ in range(num_docs):
        template[8::16] = [f"slot{slot}value{rng.randrange(6)}" for slot in range(9)]
        texts.append(" ".join(template))
    return [*enumerate(texts)]


@pytest.fixture
def moved_sets(monkeypatch) -> list[int]:
    """Record how many shingle sets each join shuffles to the comparison tasks."""
    counts = []
    original_map_batches = metric_join.map_batches

    def map_batches_spy(df, *args):
        counts.append(df.count())
        return original_map_batches(df, *args)

    monkeypatch.setattr(metric_join, "map_batches", map_batches_spy)
    return counts


@pytest.fixture
def tables_read(monkeypatch) -> list[int]:
    """Record how many materialized tables the query plan of each Parquet write reads."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        counts.append(
            len({file.rpartition("/")[0] for file in writer._df.inputFiles()})
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.integers(1, 300), THRESHOLDS)
def test_sets_at_threshold_share_a_signature(seed, num_shared, threshold):
    rng = random.Random(seed)
    num_differing = int(num_shared / threshold) - num_shared
    # A narrow hash range maximizes skew across bins.
    bits = rng.choice([64, 60])
    hashes = np.array(
        [rng.getrandbits(bits) for _ in range(num_shared + num_differing)], np.uint64
    )
    split_idx = rng.randint(0, num_differing)
    left, right = (
        compute_bin_signatures(np.sort(subset), threshold)
        for subset in (hashes[: num_shared + split_idx], hashes[split_idx:])
    )
    assert not num_differing or {*left} & {*right}


@settings(deadline=None)
@given(st.integers(), st.integers(1, 120), THRESHOLDS)
def test_region_connected_components_match_brute_force(seed, num_sets, threshold):
    sets = generate_mutated_sets(random.Random(seed), num_sets)
    labels = Region(
        [np.array([*shingles]) for shingles in sets], np.arange(num_sets), threshold
    ).connect()
    assert labels.tolist() == label_components(
        num_sets, find_similar_pairs(sets, threshold)
    )


def test_pairs_within_radius_share_a_voronoi_cell():
    points = np.random.default_rng(1).random(300)
    cells = assign_voronoi_cells(np.abs(points[:, None] - points[:8]), radius=0.01)
    shares_cell = cells @ cells.T
    assert (
        shares_cell[np.abs(points[:, None] - points) <= 0.01].all()
        and shares_cell.mean() < 0.4
    )


def test_spark_partitions_large_region_recursively(spark):
    rng = random.Random(7)
    threshold = Fraction(19, 20)
    # Use intervals on a line, where pivots give good distance estimates.
    sets = [{*range(start, start + 200)} for start in rng.sample(range(0, 160, 2), 24)]
    memberships_df = spark.range(24).selectExpr(
        "0L as region", "id as node", "200L as size", "1L as centrality"
    )
    shingles_df = table(
        spark, enumerate(map(sorted, sets)), "node long, shingles array<long>"
    )
    with temporary_tables(spark, "test") as materialize:
        materialize_spy = Mock(wraps=materialize)
        six_member_capacity = 6 * (200 + metric_join.MEMBER_OVERHEAD)
        edges_df = metric_join.find_spanning_edges(
            metric_join.with_region_loads(memberships_df),
            shingles_df,
            threshold,
            six_member_capacity,
            materialize_spy,
        )
        assert label_components(24, edges_df.collect()) == label_components(
            24, find_similar_pairs(sets, threshold)
        )
        assert (
            sum(
                "cells" in call.args[0].columns
                for call in materialize_spy.call_args_list
            )
            >= 2
        )


def test_similar_sets_share_a_region_when_only_hot_keys_are_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    sets = [
        {-1, *shingles} for shingles in generate_mutated_sets(random.Random(3), 150)
    ]
    threshold = Fraction(4, 5)
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    prefixes = [
        sorted(shingles, key=lambda shingle: (doc_freq[shingle], shingle))[
            : len(shingles) // 5 + 1
        ]
        for shingles in sets
    ]
    shingles_df = table(
        spark, enumerate(map(sorted, sets)), "node long, shingles array<long>"
    )
    with temporary_tables(spark, "test") as materialize:
        signatures_df = materialize(
            neighbourhoods.select_rarest_shingles(shingles_df, threshold, materialize)
        )
        assert_rows_equal(
            signatures_df,
            [
                (node, shingle)
                for node, prefix in enumerate(prefixes)
                for shingle in prefix
                if doc_freq[shingle] > 1
            ],
        )
        memberships = neighbourhoods.build_anchor_regions(
            signatures_df, materialize
        ).collect()
    regions = [
        {row.region for row in memberships if row.node == node}
        for node in range(len(sets))
    ]
    assert all(
        regions[src] & regions[dst] for src, dst in find_similar_pairs(sets, threshold)
    )


def test_similarity_classes_match_brute_force(spark):
    rows = generate_near_duplicate_corpus() + make_edge_case_documents()
    assert_rows_equal(
        find_similarity_classes(with_clashing_columns(table(spark, rows))),
        brute_force(rows, 5, Fraction(4, 5)),
    )


def test_similarity_classes_match_brute_force_with_small_tasks_and_no_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    twelve_member_capacity = 12 * (80 + metric_join.MEMBER_OVERHEAD)
    classes_df = find_similarity_classes(
        table(spark, generate_near_duplicate_corpus()),
        width=4,
        threshold=0.85,
        capacity=twelve_member_capacity,
    )
    assert_rows_equal(
        classes_df, brute_force(generate_near_duplicate_corpus(), 4, Fraction(17, 20))
    )


@pytest.mark.parametrize("members_per_task", [1_000, 200])
def test_templated_texts_are_joined_exactly_and_shuffled_once_if_they_fit_one_task(
    spark, moved_sets, members_per_task
):
    rows = generate_templated_corpus(500)
    capacity = members_per_task * (150 + metric_join.MEMBER_OVERHEAD)
    expected = brute_force(rows, 5, Fraction(4, 5))
    assert_rows_equal(
        find_similarity_classes(table(spark, rows), capacity=capacity), expected
    )
    assert any(class_size > 1 for *_, class_size in expected)
    assert (moved_sets == [len(rows)]) == (members_per_task >= len(rows))


def test_large_templated_corpus_is_shuffled_once(spark, moved_sets):
    rows = generate_templated_corpus(8_000)
    slots = np.array(
        [[int(word[-1]) for word in text.split()[8::16]] for _, text in rows], np.int8
    )
    # Each differing slot changes four of the 147 shingles, so at most two slots can differ within the threshold.
    edges = [
        (i, j)
        for i, doc_slots in enumerate(slots)
        for j in np.flatnonzero((slots[:i] != doc_slots).sum(axis=1) <= 2)
    ]
    classes_df = find_similarity_classes(table(spark, rows), width=4, threshold=0.85)
    assert_rows_equal(
        classes_df.select("doc_id", "component_id"),
        [*enumerate(label_components(len(rows), edges))],
    )
    assert moved_sets == [len({text for _, text in rows})]


def test_query_plans_do_not_grow_with_similarity_chain_length(spark, tables_read):
    # Sliding windows over a synthetic word sequence. Only adjacent windows meet the similarity threshold.
    rows = [
        (start, " ".join(f"word{start + offset}" for offset in range(16)))
        for start in range(150)
    ]
    classes_df = find_similarity_classes(table(spark, rows))
    assert_rows_equal(classes_df, [(start, 12, 0, 150) for start in range(150)])
    assert max(tables_read) == 2


def test_deduplication_keeps_one_row_per_class(spark):
    docs = with_clashing_columns(table(spark, make_edge_case_documents()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped = Counter(make_edge_case_documents()) - Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    )
    assert [*dropped.elements()] == [make_edge_case_documents()[i] for i in (5, 7, 10)]


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert find_similarity_classes(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_classes(table(spark, []), threshold=0)
