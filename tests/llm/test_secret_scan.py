"""All keys and passwords in this file are fake test data."""

import hashlib
import re
from functools import cache
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybars.llm import queries, queries_sql
from daybars.llm.corpus_words import count_words
from daybars.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits
from daybars.llm.secret_scan import (
    find_secrets,
    scan_text,
    secret_spans,
    without_values,
)
from daybars.sources.scratch import temporary_tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, table, with_clashing_columns

GUESSER = GuessCostEstimator(["horse", "battery"])
FRAGMENTS = [
    *" =:\"'\n\x0b-é",
    "ToKen",
    "api_key",
    "ſecret",
    "passwd",
    "AKIA",
    "AB12CD",
    "0123456789abcdef",
    "x.y/",
]


def find_reference_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return sorted(
        [
            ("assign", *match.span(2))
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ]
        + [
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ]
        + [
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ],
        key=lambda span: span[1],
    )


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("HorseBattery1987", ["word", "word", "date"]),
        ("yrettab24.12.1999", ["word", "date"]),
        ("kq7kq7kq7kq7", ["repeat"]),
        ("vT8#qLz!4Rw-Xk2$Pm9&Jh5^Bn7*Dc3" * 3, ["repeat"]),
        ("zxcvfdsa", ["keyboard"]),
        ("lmnopq", ["sequence"]),
        ("horseX9#vQ", ["word", "brute_force"]),
        ("", []),
    ],
)
def test_splits_password_into_pattern_segments(value, kinds):
    segments = GUESSER.split(value)
    assert [segment.kind for segment in segments] == kinds
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aZ9#é", "horse", "1999", "qwer", "aaa", "0102"]), max_size=8
    ).map("".join)
)
def test_segmentation_minimizes_guess_cost(value):
    patterns = [*GUESSER.patterns(value)]

    @cache
    def min_cost_from(start: int) -> float:
        steps = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        steps += [
            (pattern.end, pattern.bits)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + min_cost_from(end) for end, bits in steps),
            default=0.0,
        )

    assert GUESSER.bits(value) == pytest.approx(min_cost_from(0))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_fixed_patterns_are_always_reported(text):
    assert [
        span[:3] for span in scan_text(text, GUESSER) if span[0] != "credential"
    ] == find_reference_matches(text)


def test_reports_only_hard_to_guess_credentials(spark):
    secret = "vT8#qLz!4Rw"
    templates = [
        "😀 pwd = {}",
        "My passphrase is {}.",
        "db://me:{}@host/x",
        "run --password {} now",
        '"pass": "{}"',
    ]
    ignored_texts = [
        "pwd = changeme",
        "The password is required.",
        "pwd: xxxxxxxxxxxxxxxx",
        f"no context {secret}",
    ]
    corpus_word_texts = [
        "the password is zquorvblexing",
        "zquorvblexing again",
        "more zquorvblexing",
    ]
    docs = table(
        spark,
        enumerate(
            [text.format(secret) for text in templates]
            + ignored_texts
            + corpus_word_texts
        ),
    )
    secrets_df = (
        find_secrets(docs).selectExpr("doc_id", "inline(secrets)").drop("guess_bits")
    )
    starts = (text.index("{}") for text in templates)
    assert_rows_equal(
        secrets_df,
        [
            (doc_id, "credential", start, start + len(secret))
            for doc_id, start in enumerate(starts)
        ],
    )


def test_scans_edge_case_documents_without_truncation(spark):
    filler = "word " * 200_000
    key = "0123456789abcdef" * 2
    rows = [
        (1, f"{filler}token={key}"),
        (2, "secret=" + "Zq8" * 5_000),
        *make_edge_case_documents(),
    ]
    results = find_secrets(with_clashing_columns(table(spark, rows))).collect()
    spans = [
        (row.doc_id, span.kind, span.start, span.end)
        for row in results
        for span in row.secrets
    ]
    assert len(results) == len(rows)
    trailing_span = 1_000_006, 1_000_038
    assert_rows_equal(
        spans,
        [
            (1, "assign", *trailing_span),
            (1, "hex", *trailing_span),
            (2, "assign", 7, 15_007),
        ],
    )
    assert find_secrets(table(spark, [])).isEmpty()


def test_word_counts_use_distinct_texts_and_exclude_secret_values(spark):
    texts = [
        "bb bb bb only 12",
        "Aa, cc bb 12",
        "aa cc",
        "Cc dd",
        "dd",
        "dd",
        "pwd=only, cc",
        "pwd=only",
        None,
    ]
    with temporary_tables(spark, "words") as store:
        word_counts = count_words(
            table(spark, enumerate(texts)).fillna(""), without_values, store
        )
        assert_rows_equal(
            word_counts, [("aa", 2), ("bb", 2), ("cc", 4), ("dd", 2), ("pwd", 2)]
        )


def test_detects_secret_repeated_across_documents(spark):
    leak = "postgres://app:QhZrTvKxWmNbLpYd@db/x"
    docs = table(
        spark,
        enumerate([leak, leak, f"{leak} in another text", f"{leak} and in a third"]),
    )
    secrets_df = find_secrets(docs)
    assert_rows_equal(secrets_df, docs.select("doc_id", secret_spans("text")))
    assert_rows_equal(
        secrets_df.selectExpr("inline(secrets)").drop("guess_bits"),
        [("credential", 15, 31)] * 4,
    )


def test_guess_costs_match_full_dictionary_estimator(spark, like_a_cluster):
    words = [
        "ox",
        "elk",
        "heron",
        "heronry",
        "käfer",
        "pneumonoultramicroscopicsilicovolcanoconiosis",
    ]
    values = ["OxElk", "h3r0nry!", "noreh-7-KÄFER", f"{words[-1]}x", "heroXelkheron"]
    texts = [
        " ".join(words),
        ", ".join(words),
        "elk heron",
        *(f"pwd={value}" for value in values),
    ]
    word_counts = dict.fromkeys(words, 2) | {"elk": 3, "heron": 3, "pwd": 5}
    estimator = GuessCostEstimator(
        {
            word: log2(sum(word_counts.values()) / count)
            for word, count in word_counts.items()
        }
    )
    secrets_df = find_secrets(
        table(spark, enumerate(texts)), min_guess_bits=0
    ).selectExpr("doc_id", "inline(secrets)")
    assert_rows_equal(
        secrets_df.select("doc_id", "guess_bits"),
        enumerate(map(estimator.bits, values), 3),
    )


def test_report_lists_all_spans_and_hashes_only_fixed_pattern_spans(spark, tmp_path):
    texts = [
        f"😀 token={'0123456789abcdef' * 2} AKIA{'AB12' * 4} pwd: vT8#qLz!4Rw",
        None,
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    fixed_spans = "assign:2:40,hex:8:40,access:41:61"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (fixed_spans, "")
    ]
    expected = [
        (0, 1, 1, 1, digests[0], f"{fixed_spans},credential:67:78"),
        (1, 0, 0, 0, digests[1], ""),
    ]
    assert_rows_equal(queries.secret_report(spark, str(tmp_path)), expected)


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        ("password=abcdefgh", (1, 0, 0), "assign:0:17"),
        ("password=abcdefg", (0, 0, 0), ""),
        (
            'é😀 {"Api_Key" : "abcdefgh"}, myTOKEN:12345678',
            (2, 0, 0),
            "assign:5:25,assign:31:45",
        ),
        (f"secret = AKIA{'AB12' * 3}", (1, 1, 0), "assign:0:25,access:9:25"),
        (f"{'0' * 31}apikey=abcdefgh", (1, 0, 1), "hex:0:32,assign:31:46"),
        ("ſecret=abcdefgh", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    table(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    report = queries.secret_report(spark, str(tmp_path))
    assert_rows_equal(report, expected)
    assert_matches_sql(report.drop("spans"), str(tmp_path), queries_sql.SECRET_COUNTS)


def test_with_names_extends_assignment_spans_without_changing_guess_cost(spark):
    docs = table(spark, enumerate(["token = 'vT8qLz4RwXk2'", "pwd=token=vT8qLz4RwXk2"]))
    estimate_bits = GuessCostEstimator().bits
    expected = [
        (0, 0, "assign", 0, 21, estimate_bits("vT8qLz4RwXk2")),
        (1, 0, "assign", 4, 22, None),
        (1, 1, "credential", 4, 22, estimate_bits("token=vT8qLz4RwXk2")),
    ]
    secrets_df = find_secrets(docs, with_names=True)
    assert_rows_equal(
        secrets_df.selectExpr("doc_id", "posexplode(secrets)").select(
            "doc_id", "pos", "col.*"
        ),
        expected,
    )
    assert_rows_equal(
        secrets_df, docs.select("doc_id", secret_spans("text", with_names=True))
    )
