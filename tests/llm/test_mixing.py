import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from daybars.llm.mixing import MixConfig, mix_sources, plan_mix, with_source_targets
from daybars.operators import skew
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, table, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5)


def test_redistributes_excess_target_from_capped_sources(spark):
    # In code-point order, the sources get weights 5, 2, 1, 5 and 2 and split a budget of 1,500 words.
    rows = [("B", 100), ("a", 200), ("b", 400), ("é", 0), (None, 300)]
    targets_df = with_source_targets(
        table(spark, rows, "source string, source_size long"), RECIPE
    )
    assert_rows_equal(
        targets_df.select("source", "target"),
        zip(dict(rows), (200.0, 400.0, 300.0, 0.0, 600.0)),
    )


def test_accepts_weights_as_dataframe(spark):
    sizes_df = table(
        spark, [("a", 100), ("b", 100), (None, 100)], "source string, source_size long"
    )
    weights_df = table(
        spark,
        [("a", 1.0), (None, 9.0), ("absent", 5.0)],
        "source string, weight double",
    )
    targets_df = with_source_targets(sizes_df, MixConfig(weights_df))
    assert_rows_equal(
        targets_df.select("source", "target"), [("a", 100.0), ("b", 0.0), (None, 200.0)]
    )


def test_sample_is_pareto_order_prefix_closest_to_target(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 9), rng.choice("aaaabcde"))
        for doc_id in range(1500)
    ]
    docs = table(spark, rows, SCHEMA)
    hash_by_id = dict(
        docs.select("doc_id", xxhash64(lit(0), "doc_id", "text")).collect()
    )
    plan = plan_mix(docs, RECIPE).collect()

    def compute_pareto_rank(row) -> float:
        uniform = hash_by_id[row.doc_id] % 2**64 / 2**64
        return uniform / (1 - uniform) * row.size**RECIPE.length_tilt

    for source in "abcde":
        source_rows = sorted(
            (row for row in plan if row.source == source), key=compute_pareto_rank
        )
        full_epochs, remaining_size = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in source_rows:
            assert row.copies == full_epochs + (row.size / 2 <= remaining_size)
            remaining_size -= row.size
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert sampled_size == pytest.approx(
            source_rows[0].target, abs=max(row.size for row in source_rows) / 2
        )


def test_mix_matches_plan_on_edge_cases_regardless_of_partitioning(spark):
    rows = [
        (*row, source)
        for row in make_edge_case_documents()
        for source in (None, "b", "c")
    ] + [(1, "", "only empty")]
    docs = with_clashing_columns(table(spark, rows, SCHEMA))
    plan = plan_mix(docs, RECIPE).collect()
    mixed_df = mix_sources(docs.repartition(3), RECIPE)
    assert len(plan) == len(rows) and {row.copies for row in plan} <= {0, 1, 2}
    assert {row.size for row in plan if row.doc_id in (9001, 9002, 9003)} == {0}
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect())) == expected
    )


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    spark, like_a_cluster, monkeypatch
):
    sources = [None] * 200 + ["large"] * 200 + [f"small {i % 20}" for i in range(200)]
    rows = [
        (doc_id, "w " * (doc_id % 7), source) for doc_id, source in enumerate(sources)
    ]
    docs = with_clashing_columns(table(spark, rows, SCHEMA))
    expected = [
        (row.doc_id, row.source)
        for row in plan_mix(docs, RECIPE).collect()
        for _ in range(row.copies)
    ]
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    mixed_df = mix_sources(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_empty_table_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SCHEMA), RECIPE).isEmpty()
