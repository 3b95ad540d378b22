import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    junk,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def ids(docs: DataFrame) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


@pytest.fixture
def write(spark, tmp_path):
    def write_tables(
        docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
    ) -> str:
        with_clashing_columns(table(spark, docs, DOCUMENT_SCHEMA)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(spark, labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        table(spark, benchmark_items, "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_produces_expected_output(spark, write, tmp_path):
    rng = random.Random(13)
    benchmark_item, texts = prose(rng, 25), {
        doc_id: prose(rng, 120) for doc_id in range(150)
    }
    texts |= {doc_id: junk(rng, 120) for doc_id in range(200, 260)}
    labels = [(doc_id, int(doc_id < 200)) for doc_id in texts]
    texts |= {
        300: texts[1],
        301: texts[2] + " more",
        400: f"{prose(rng, 50)} {benchmark_item} {prose(rng, 50)}",
    }
    rows = [
        (*row, rng.choice(["a", "b", "c", None]))
        for row in [*texts.items(), *make_edge_case_documents()]
    ]
    input_dir = write(rows, labels, [(1, benchmark_item)])

    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], input_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = map(
        ids, results
    )

    assert all(docs.columns == results[0].columns for docs in results[:-1])
    assert texts.keys() - filtered_ids.keys() == {*range(200, 260)}
    assert (filtered_ids - deduplicated_ids).keys() & texts.keys() == {300, 301}
    input_counts, filtered_counts, deduplicated_counts = (
        Counter(map(tuple, docs.select("doc_id", "text").collect()))
        for docs in results[:3]
    )
    assert all(
        filtered_counts[row] in (0, count) for row, count in input_counts.items()
    )
    assert (
        filtered_counts[9001, None]
        == filtered_counts[9002, ""]
        == filtered_counts[None, None]
    )
    assert all(
        deduplicated_counts[row] == count
        for row, count in filtered_counts.items()
        if not (row[1] or "").strip()
    )
    duplicate_row = make_edge_case_documents()[7]
    assert (
        filtered_counts[duplicate_row],
        deduplicated_counts[duplicate_row],
        deduplicated_counts[None, duplicate_row[1]],
    ) == (2, 1, 0)
    assert (deduplicated_ids - decontaminated_ids).keys() == {400}
    assert (
        mixed_ids.keys() <= decontaminated_ids.keys()
        and max(mixed_ids[doc_id] for doc_id in texts) == 2
    )
    assert written_ids == mixed_ids
    assert_rows_equal(
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "tokens")), results[-1]
    )


def test_empty_tables_return_no_rows(spark, write):
    assert corpus_pipeline.run(spark, write([], [], [])).isEmpty()
