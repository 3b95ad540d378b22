import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from daybars.llm import token_files
from daybars.llm.encoding import Encoder
from daybars.llm.queries import tokenize_and_verify
from daybars.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85 　,.'$_<|>1aZéß×÷ж浦😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8"))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_releases_memory_after_computing_vocabulary_size(spark, tmp_path):
    with patch.object(token_files, "return_free_memory") as mock_release:
        write_token_files(table(spark, [(1, "one text")]), str(tmp_path))
    mock_release.assert_called_once()


def test_writes_all_token_ids_in_doc_id_order(
    spark, like_a_cluster, tokenizer, tmp_path
):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, rng.randrange(80)))
        for doc_id in rng.sample(range(500), 200)
    ]
    parts = write_token_files(table(spark, rows), str(tmp_path), end_id=50256)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        for _, text in sorted(rows)
    ]
    starts = [*accumulate(map(len, expected), initial=0)]

    assert len(parts) > 1
    token_arrays = [
        np.memmap(tmp_path / f"{part.name}.tokens", "<u2", "r") for part in parts
    ]
    offsets = [
        part.base + np.memmap(tmp_path / f"{part.name}.offsets", "<u8", "r")[:-1]
        for part in parts
    ]
    assert (
        np.concatenate(token_arrays).tolist() == sum(expected, [])
        and np.concatenate(offsets).tolist() == starts[:-1]
    )

    (tmp_path / "part-00000000-lost-attempt.tokens").write_bytes(b"\x01\x02")
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start, row.token_ids) for row in stored] == [
        *zip(sorted(dict(rows)), starts, expected)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), str(tmp_path))


@pytest.mark.parametrize(("first_id", "shuffles"), [("-id", 0), ("id % 3", 1)])
def test_shuffles_only_when_partition_id_ranges_overlap(
    spark, tmp_path, monkeypatch, first_id, shuffles
):
    docs = spark.range(12, numPartitions=3).selectExpr(
        f"{first_id} as doc_id", "'a' as text"
    )
    # Stub the pre-check to report disjoint ID ranges, even when they actually overlap.
    monkeypatch.setattr(
        token_files, "_id_ranges", lambda _: [Row(first_id=0, last_id=0)]
    )
    repartition = type(docs).repartitionByRange
    with patch.object(
        type(docs), repartition.__name__, autospec=True, side_effect=repartition
    ) as spy:
        stored = tokenize_and_verify(docs, str(tmp_path)).orderBy("start").collect()
    assert spy.call_count == shuffles
    assert sum(path.stat().st_size for path in tmp_path.glob("*.tokens")) == 2 * 24
    assert [row[:2] for row in stored] == [
        *zip(sorted(row.doc_id for row in docs.collect()), range(0, 24, 2))
    ]


def test_edge_case_documents_round_trip(spark, tokenizer):
    stored = (
        tokenize_and_verify(
            with_clashing_columns(table(spark, make_edge_case_documents()))
        )
        .orderBy("start")
        .collect()
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored], expected
    )
    assert [row.start for row in stored] == [
        *accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    ]
    assert [row.doc_id for row in stored[-4:]] == [9008, None, None, None]


def test_large_token_ids_use_32_bits_and_truncated_file_raises(spark, tmp_path):
    (part,) = write_token_files(table(spark, [(1, "")]), str(tmp_path), end_id=70_000)
    assert read_token_files(spark, str(tmp_path)).first().token_ids == [70_000]
    (tmp_path / f"{part.name}.tokens").write_bytes(b"\x01\x02")
    with pytest.raises(Exception, match="do not have the sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_part_files(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path)) == []
    assert read_token_files(spark, str(tmp_path)).isEmpty()
