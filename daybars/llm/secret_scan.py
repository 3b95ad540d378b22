"""Secret detection in text using regex patterns and guessability estimates.

Matches of three fixed patterns are always reported. In addition, any value in a credential context is
scored by ``guess_cost``. Hard-to-guess values are reported as secrets; easy ones, such as ``changeme``
or the next word of a sentence, are not. The dictionary of easy words is built from the corpus with
candidate values redacted, so a frequently leaked secret never becomes a dictionary word.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybars.llm.corpus_words import (
    count_words,
    extract_candidate_substrings,
    match_prefix_words,
)
from daybars.llm.guess_cost import GuessCostEstimator, generate_variants
from daybars.llm.tasks import Batches, map_text, map_batches, sanitize_text
from daybars.sources.scratch import materialize, short_lived_shuffles, temporary_tables

MIN_GUESS_BITS = 30.0
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, guess_bits: double>>"

# Fixed patterns: a regex whose last group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*SECRET_PATTERNS, "credential")

# Credential contexts: config settings, prose, command-line flags, URLs and HTTP headers.
CREDENTIAL_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code|wort)|\bpass|pwd|secret|token|credentials?|(?:api|access)[_-]?key)"
VALUE_PATTERN = r"""(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"']*[^\s"'.,;)]))"""
CONTEXT_PATTERNS = (
    rf"""(?i:{CREDENTIAL_NAME_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{VALUE_PATTERN}""",
    rf"(?i:\bpass(?:word|phrase|code) (?:is|was):? ){VALUE_PATTERN}",
    rf"(?i:--(?:password|passphrase|token|secret) +){VALUE_PATTERN}",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic) +)([A-Za-z0-9+/_.=~-]+)",
)
ALL_PATTERNS = (
    *(pattern for pattern, _ in SECRET_PATTERNS.values()),
    *CONTEXT_PATTERNS,
)


def secret_spans(
    text: Column | str,
    known_words: Sequence[str] = (),
    min_guess_bits: float = MIN_GUESS_BITS,
    with_names: bool = False,
) -> Column:
    """Return all secret spans in a text (``kind``, ``start``, ``end``, ``guess_bits``), sorted by start, then kind.

    Offsets are zero-based code point indices with an exclusive end. A span covers only the value, unless
    ``with_names`` is set, in which case an ``assign`` span runs from the key name to the end of the value.
    Spans of different kinds may overlap, but a ``credential`` is omitted if a fixed pattern matched exactly
    the same value span. ``guess_bits`` scores only the value and is null outside a credential context.
    ``known_words`` is the dictionary an attacker tries first. Null or empty text has no spans.
    """
    estimator = GuessCostEstimator(known_words)

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        candidates = pc.if_else(_may_contain_secret(texts), texts, None).to_pylist()
        return [
            (
                scan_text(candidate, estimator, min_guess_bits, with_names)
                if candidate
                else []
            )
            for candidate in candidates
        ]

    return map_text(text, scan_batch, SPANS_TYPE)


def find_secrets(
    docs_df: DataFrame, min_guess_bits: float = MIN_GUESS_BITS, with_names: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (see ``secret_spans``) for every input row, including those with null IDs.

    The attacker's dictionary contains every word found in at least two distinct texts, so duplicate rows
    are preserved but do not affect results. Texts and values are scanned and scored without truncation.
    Empty input produces empty output. Only the ``doc_id`` and ``text`` columns are read.
    """
    texts = docs_df.select("doc_id", sanitize_text("text").alias("text"))
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def extract_value_substrings(candidates: pa.Array) -> list[list[str]]:
        values_per_text = (
            [text[slice(*span)] for span in _find_credential_spans(text)]
            for text in candidates.to_pylist()
        )
        return [
            extract_candidate_substrings(
                variant
                for value in values
                for variant in generate_variants(value).values()
            )
            for values in values_per_text
        ]

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(
                batch["text"].to_pylist(),
                (
                    GuessCostEstimator(dict(words.as_py() or ()))
                    for words in batch["words"]
                ),
            )
            secrets = pa.array(
                (scan_text(*row, min_guess_bits, with_names) for row in rows),
                spans_type,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})

    with temporary_tables(
        docs_df.sparkSession, "secrets"
    ) as materialize_temp, short_lived_shuffles(docs_df.sparkSession):
        candidate_text = when(
            map_text("text", _may_contain_secret, "boolean"), col("text")
        )
        prefiltered_df = materialize_temp(
            texts.withColumns(
                {"text": candidate_text, "row_no": monotonically_increasing_id()}
            )
        )
        candidates_df, clean_df = (
            prefiltered_df.where(f"text is {null_check}")
            for null_check in ("not null", "null")
        )
        substrings = explode(
            map_text("text", extract_value_substrings, "array<string>")
        ).alias("letters")
        known_words_df = match_prefix_words(
            materialize_temp(candidates_df.select("row_no", substrings)),
            count_words(texts, without_values, materialize_temp),
            materialize_temp,
        )
        schema = f"doc_id {texts.dtypes[0][1]}, secrets {SPANS_TYPE}"
        scanned_df = map_batches(
            candidates_df.join(known_words_df, "row_no", "left"), scan_batches, schema
        )
        return materialize(
            scanned_df.union(clean_df.select("doc_id", array().cast(SPANS_TYPE))),
            "secrets",
        )


def without_values(texts: pa.Array) -> pa.Array:
    """Redact values that match a secret pattern or appear in a credential context, replacing each with a space."""

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            span
            for pattern in ALL_PATTERNS
            for span in _find_value_spans(pattern, text)
        ):
            parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return " ".join([*parts, text[cursor:]])

    is_candidate = _may_contain_secret(texts)
    redacted = pa.array(map(redact, texts.filter(is_candidate).to_pylist()), texts.type)
    return pc.replace_with_mask(texts, is_candidate, redacted)


def scan_text(
    text: str,
    estimator: GuessCostEstimator,
    min_guess_bits: float = MIN_GUESS_BITS,
    with_names: bool = False,
) -> list[tuple]:
    """Return the secret spans in a single text. See ``secret_spans``."""
    guess_bits = {
        span: estimator.bits(text[slice(*span)])
        for span in _find_credential_spans(text)
    }
    spans, matched_spans = [], set()
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = value_span = match.span(match.lastindex)
            if end - start >= min_length:
                spans.append(
                    (
                        kind,
                        match.start() if with_names else start,
                        end,
                        guess_bits.get(value_span),
                    )
                )
                matched_spans.add(value_span)
    credential_spans = (
        span
        for span, bits in guess_bits.items()
        if bits >= min_guess_bits and span not in matched_spans
    )
    spans += [("credential", *span, guess_bits[span]) for span in credential_spans]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    """Rule out most texts in one regex pass. Vertical tab is treated as whitespace to match Python's ``re``."""
    return pc.match_substring_regex(
        texts, "|".join(ALL_PATTERNS).replace(r"\s", r"\s\v")
    )


def _find_credential_spans(text: str) -> set[tuple[int, int]]:
    return {
        span
        for pattern in CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
    }


def _find_value_spans(pattern: str, text: str) -> list[tuple[int, int]]:
    return [
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    ]
