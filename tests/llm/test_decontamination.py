import random
from collections.abc import Sequence
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from daybars.llm import decontamination
from daybars.llm.decontamination import (
    PieceIndex,
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from daybars.llm.words import split_terms
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    column = [*range(len(pattern) + 1)]
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != text_symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("common_uses", [decontamination.COMMON_USES, 2])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=14)),
    st.lists(st.text("abc", max_size=60)),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_index_finds_all_matches_within_max_edit_distance(
    common_uses, items, texts, max_edit_rate
):
    with patch.object(decontamination, "COMMON_USES", common_uses):
        index = PieceIndex(
            [*range(len(items))],
            pa.array(map(" ".join, items), pa.string()),
            max_edit_rate,
        )
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts), pa.string())), strict=True
    ):
        best_matches = [
            (*reference_best_match(item, text), item_id)
            for item_id, item in enumerate(items)
            if item
        ]
        expected = [
            (distance, item_id, end)
            for distance, end, item_id in best_matches
            if distance <= max_edit_rate * len(items[item_id])
        ]
        assert sorted(matches) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [10**6, 1500])
def test_detects_edited_items_without_flagging_clean_texts(spark, block_bytes):
    rng = random.Random(5)
    items = [words(rng, 25) for _ in range(20)]
    leaked_items = [
        ",\n".join(apply_random_edits(rng, item, item_id % 6)).upper()
        for item_id, item in enumerate(items)
    ]
    partial_items = [" ".join(item[:12]) for item in items]
    docs = table(
        spark,
        enumerate(
            f"{prose(rng, 50)} {snippet} {prose(rng, 50)}"
            for snippet in leaked_items + partial_items
        ),
    )
    result_df = find_contamination(
        docs,
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "matches.item_id"),
        [(doc_id, [doc_id][: doc_id < 20]) for doc_id in range(40)],
    )


def test_prefix_shared_by_all_items_yields_few_candidates():
    rng = random.Random(6)
    prefix = "Which of the following is"
    items = [
        f"{prefix} {' '.join(words(rng, rng.randint(8, 30)))}" for _ in range(5_000)
    ]
    texts = pa.array(
        [
            *(f"{prose(rng, 100)} {prefix} {prose(rng, 100)}" for _ in range(40)),
            items[7],
        ]
    )
    index = PieceIndex([*range(len(items))], pa.array(items), 0.2)
    terms = split_terms(texts)
    assert len(index._hits(terms, terms.hashes())) < 10 * len(texts)
    assert [
        [item_id for _, item_id, _ in matches] for matches in index.search(texts)
    ] == [[]] * 40 + [[7]]


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_handles_edge_case_documents_and_items_without_persisting_text(
    spark, monkeypatch, block_bytes
):
    rows = make_edge_case_documents()
    original_parquet = DataFrameWriter.parquet

    def check_schema_and_write(writer, path):
        assert "string" not in writer._df.schema.simpleString()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_schema_and_write)
    suffix = rows[5][1][-40:].partition(" ")[2]
    duplicate_text = rows[7][1]
    docs = with_clashing_columns(table(spark, rows))
    benchmark_df = with_clashing_columns(
        table(
            spark,
            [(1, suffix), (1, suffix), (2, None), (3, " ?! "), (None, duplicate_text)],
            ITEM_SCHEMA,
        )
    )
    contaminated_df = find_contamination(
        docs, benchmark_df, block_bytes=block_bytes
    ).filter("size(matches) > 0")
    expected = [(9005, [1]), (9007, [None]), (9007, [None]), (None, [None])]
    assert_rows_equal(contaminated_df.select("doc_id", "matches.item_id"), expected)
    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 4


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
