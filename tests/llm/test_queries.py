"""Check queries on the sample tables against reference SQL where possible, and against the labels otherwise."""

import zlib
from pathlib import Path

import pandas as pd
import pytest

from daybars.llm import queries, queries_sql
from tests.compare import assert_rows_equal, run_sql

QUERY_SQL_PAIRS = [
    (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
    (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
    (queries.secret_report, queries_sql.SECRET_COUNTS),
    (queries.source_mix, queries_sql.SOURCE_TARGETS),
    (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS),
    (queries.embedding_codes, queries_sql.EMBEDDING_CODES),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sample_dir, sql)
    assert_rows_equal(query(spark, sample_dir).select(expected.column_names), expected)


def test_detects_all_verbatim_benchmark_items(spark, sample_dir):
    contaminated_df = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .select("doc_id")
    )
    assert_rows_equal(contaminated_df, run_sql(sample_dir, queries_sql.VERBATIM_LEAKS))


def test_page_language_matches_url_path(spark, sample_dir):
    languages_df = queries.page_languages(spark, sample_dir)
    pages_df = languages_df.join(
        queries.read_corpus_table(spark, sample_dir, "pages"), "page_id"
    )
    assert all(
        f"/{row.language}/" in row.url
        for row in pages_df.select("language", "url").collect()
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, column
):
    labels, docs = (
        pd.read_parquet(Path(sample_dir, f"{name}.parquet"))
        for name in ("labels", "documents")
    )
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scores = query(spark, sample_dir).toArrow()
    eval_pdf = scores.to_pandas().query("held_out").merge(labels)
    assert {*eval_pdf.doc_id} == {*labels.doc_id[is_held_out]} and (
        eval_pdf.predicted == eval_pdf[column]
    ).mean() >= 0.95

    labels.assign(**{column: labels[column] ^ is_held_out}).astype(
        {column: int}
    ).to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="none").to_parquet(tmp_path / "documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), scores)
