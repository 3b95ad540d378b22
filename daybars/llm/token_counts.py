"""Token counting that skips BPE merges for most words.

A tokenizer splits text into pre-tokens and applies merges to each one independently. A pre-token that is
in the vocabulary may still encode to several tokens, depending on merge order. Every vocabulary string
is therefore encoded once up front to verify which ones produce a single token. Those pre-tokens are
counted with a set lookup, and merges run only for the rest.
"""

import codecs
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from daybars.llm.encoding import BYTE_SYMBOLS
from daybars.llm.tasks import map_text
from daybars.llm.words import split_words
from daybars.llm.worker_memory import get_or_build_for_stage

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Limits for the per-worker LRU cache of merge results: number of entries, and pre-token length in symbols.
MERGE_CACHE_SIZE = 2**17
MAX_CACHED_LENGTH = 48

# Preprocessing config of the lowercase word tokenizers. Their pre-tokens never contain or span whitespace.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Words that Arrow lowercases and splits exactly like the tokenizer: visible ASCII and Latin letters, except
# "<" (used in special tokens) and the dotted capital I (which lowercases to two characters).
PLAIN_WORD_PATTERN = "^[!-;=-~À-įı-ſ]+$"


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A tokenizer ``definition``, its single-token strings (``whole``), and whether counting ``by_word`` is safe."""

    definition: str
    whole: frozenset[str]
    by_word: bool


def verify_vocabulary(tokenizer_file: str | None = None) -> VerifiedVocabulary:
    """Find single-token strings in a ``tokenizers`` file (default: ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``)."""
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    if config["model"].get("dropout"):
        raise ValueError(
            "a tokenizer that skips merges at random has no fixed token counts"
        )
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    candidates = {
        entry.removesuffix(word_suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    tokenize = tokenizer.model.tokenize
    single_tokens = frozenset(
        candidate for candidate in candidates if len(tokenize(candidate)) == 1
    )
    return VerifiedVocabulary(definition, single_tokens, _is_word_tokenizer(config))


def token_count(text: Column | str, vocabulary: VerifiedVocabulary) -> Column:
    """Return the token count of the full text, without truncation, padding or BOS/EOS tokens.

    A special token that appears literally in the text counts as one token.
    """
    bc_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return map_text(
        text,
        lambda texts: get_or_build_for_stage(TokenCounter, bc_vocab.value).count(texts),
        "long",
    )


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its ``text``.

    Requires no shuffle, and executors do not need the tokenizer file. Both counts are 0 for null or empty
    text, and long texts are never truncated. Duplicate rows and null ids are preserved, empty input
    gives empty output, and other columns are not read.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_tokens = token_count("text", verify_vocabulary(tokenizer_file))
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


class TokenCounter:
    """Counts tokens in chunks of texts. With a word tokenizer, each distinct word is processed once per chunk."""

    def __init__(self, vocabulary: VerifiedVocabulary) -> None:
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_normalised = [*map(self._normalise, self._added)]
        self._merge_or_recall = lru_cache(MERGE_CACHE_SIZE)(self.merge)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.vocabulary.by_word:
            return self._count_each(texts)
        words = split_words(texts)
        is_plain = np.asarray(
            pc.match_substring_regex(words.vocabulary, PLAIN_WORD_PATTERN)
        )
        counts = np.zeros(len(is_plain), np.int64)
        counts[is_plain] = self._count_plain(words.vocabulary.filter(is_plain))
        counts[~is_plain] = self._count_each(words.vocabulary.filter(~is_plain))
        return words.total(counts)

    def merge(self, pre_token: str) -> int:
        """Apply BPE merges to a pre-token and return the resulting token count."""
        return len(self.tokenizer.model.tokenize(pre_token))

    def _count_plain(self, words: pa.Array) -> np.ndarray:
        pre_tokens = split_words(
            pc.replace_substring_regex(pc.utf8_lower(words), PRE_TOKEN_PATTERN, r"\0 ")
        )
        encoded = pre_tokens.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        byte_level_strings = (
            codecs.charmap_decode(raw_bytes, "strict", BYTE_SYMBOLS)[0]
            for raw_bytes in encoded
        )
        return pre_tokens.total(
            np.fromiter(
                map(self._count_pre_token, byte_level_strings), np.int64, len(encoded)
            )
        )

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self._count_text, texts.to_pylist()), np.int64, len(texts)
        )

    def _count_text(self, text: str) -> int:
        normalised = self._normalise(text)
        splitter = self.tokenizer.pre_tokenizer
        if any(token in text for token in self._added) or any(
            token in normalised for token in self._added_normalised
        ):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        pre_tokens = (
            (piece for piece, _ in splitter.pre_tokenize_str(normalised))
            if splitter
            else [normalised]
        )
        return sum(map(self._count_pre_token, pre_tokens))

    def _count_pre_token(self, pre_token: str) -> int:
        if pre_token in self.vocabulary.whole:
            return 1
        return (
            self._merge_or_recall(pre_token)
            if len(pre_token) <= MAX_CACHED_LENGTH
            else self.merge(pre_token)
        )

    def _normalise(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _is_word_tokenizer(config: dict) -> bool:
    added_tokens = [token["content"] for token in config.get("added_tokens") or []]
    return (
        config.get("normalizer")
        == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": WORD_SPLITTERS}
        and all(
            "<" in content and content.split() == [content] for content in added_tokens
        )
    )
