"""Test that token counts match the tokenizer while skipping BPE merges for most words. All texts are synthetic."""

import json
import os
import random
import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from daybars.llm import queries, token_counts
from daybars.llm.token_counts import TokenCounter, count_tokens, verify_vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a Z 7 ' 's 'LL é É İ ı ſ ß Σ 浦 😀 ½ × < | > <|endoftext|> <|ENDOFTEXT|> <|startoftext|> </w> the".split(),
    *" \t\n\r\v\f\x00\x1c\x85\xa0\u2003\u0301\u0338\u1100\u1161\u212a",
]


def get_tokenizer_path(name=token_counts.DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_reference_tokens(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter(request):
    return TokenCounter(verify_vocabulary(get_tokenizer_path(request.param)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        max_size=5,
    )
)
def test_counts_match_tokenizer_for_arbitrary_text(counter, texts):
    assert counter.count(
        pa.array(texts, pa.string())
    ).tolist() == count_reference_tokens(counter.tokenizer, texts)


def test_counts_match_tokenizer_for_all_plain_character_pairs():
    counter = TokenCounter(verify_vocabulary())
    plain_chars = [
        char
        for char in map(chr, range(0x3000))
        if re.fullmatch(token_counts.PLAIN_WORD_PATTERN, char)
    ]
    words = [f"{first}{second}" for first, second in product(plain_chars, plain_chars)]
    assert counter.vocabulary.by_word
    assert counter.count(pa.array(words)).tolist() == count_reference_tokens(
        counter.tokenizer, words
    )


def test_merges_only_multi_token_pieces_and_caches_results(monkeypatch):
    merged, original_merge = [], TokenCounter.merge
    monkeypatch.setattr(
        TokenCounter,
        "merge",
        lambda self, piece: merged.append(piece) or original_merge(self, piece),
    )
    counter = TokenCounter(verify_vocabulary())
    for _ in range(2):
        counter.count(pa.array(["The dog's 12 Qzxvk, the qzxvk!", "the dog wjqzz"]))
    assert [*filter(None, merged)] == ["qzxvk", "wjqzz"]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "small.json"))
    vocabulary = verify_vocabulary(str(tmp_path / "small.json"))
    assert vocabulary.whole == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(vocabulary).count(pa.array(["abc bc abc"])).tolist() == [5]


def test_rejects_tokenizer_with_dropout(tmp_path):
    definition = json.loads(Tokenizer(models.BPE({"a": 0}, [], dropout=0.5)).to_str())
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="at random"):
        verify_vocabulary(str(tmp_path / "random.json"))


def test_counts_edge_case_documents_without_truncation_or_shuffle(spark, capsys):
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            prose(random.Random(lang), 200, lang) for lang in ("en", "de", "fr")
        ),
    ]
    counts = count_reference_tokens(
        Tokenizer.from_file(get_tokenizer_path()), [text for _, text in rows]
    )
    result = count_tokens(with_clashing_columns(table(spark, rows)))
    assert_rows_equal(
        result,
        [
            (doc_id, len((text or "").encode()), count)
            for (doc_id, text), count in zip(rows, counts)
        ],
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert count_tokens(table(spark, [])).isEmpty()


def test_flags_only_documents_exceeding_context_length(spark, tmp_path):
    table(spark, [(size, "a " * size) for size in (2048, 2049)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.token_lengths(spark, str(tmp_path)),
        [(2048, 4096, 2048, False), (2049, 4098, 2049, True)],
    )
