import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import array_repeat, avg, col, explode, sha2, when

from daybars.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    mark_duplicates,
    flag_duplicate_candidates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, table, with_clashing_columns


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
        for digest, ids in ids_by_digest.items()
        for canonical_id in [
            min((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    ]


@pytest.mark.parametrize("max_filter_words", [MAX_FILTER_WORDS, 1])
def test_duplicates_match_brute_force_regardless_of_filter_size(
    spark, like_a_cluster, max_filter_words
):
    rng = random.Random(1)
    spaces = [" ", "  ", "\t", "\r\n", " \x0b\x0c", " "]
    rows = [
        (doc_id, f"text{rng.choice(spaces)}{rng.randrange(300) * (doc_id % 3)}")
        for doc_id in range(900)
    ]
    rows += [
        (1000, "a"),
        (1001, "a "),
        (1002, "A"),
        (1003, "a\n"),
        *make_edge_case_documents(),
    ]
    assert_rows_equal(
        mark_duplicates(with_clashing_columns(table(spark, rows)), max_filter_words),
        brute_force(rows),
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    num_copies = when(col("id") < 500, col("id") % 5 + 2).otherwise(1).cast("int")
    digest = explode(
        array_repeat(sha2(col("id").cast("string"), 256), num_copies)
    ).alias("text_sha256")
    flagged_df = flag_duplicate_candidates(spark.range(20_000).select("id", digest))
    positive_rates = dict(
        flagged_df.groupBy(col("id") < 500)
        .agg(avg(col("maybe_repeated").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.06


def test_plan_has_no_python_operators_and_empty_table_returns_no_rows(spark, capsys):
    marked_df = mark_duplicates(table(spark, []))
    marked_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    assert marked_df.isEmpty() and dict(marked_df.dtypes)["group_size"] == "bigint"
