"""Text quality scoring with an additive model over features that suit any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from daybars.llm.additive_model import AdditiveModel, fit_additive_model
from daybars.llm.labelled import labelled_sample
from daybars.llm.tasks import map_text
from daybars.llm.words import (
    Words,
    from_lists,
    hash_ngrams,
    sum_segments,
    sorted_distinct,
    split_words,
    to_byte_buffer,
)

MAX_LABELLED_ROWS = 30_000
MIN_SCORE = 0.3

SENTENCE_PUNCTUATION = ".,;:?'\""
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in SENTENCE_PUNCTUATION
    ),
}
FEATURES = (
    "log_words",
    "word_length",
    "words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "words_without_letters",
    "capitalised_words",
    "distinct_words",
    "doubled_words",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
)


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> AdditiveModel:
    """Train on at most ``max_labelled_rows`` rows of ``labels_df`` (``doc_id`` and ``label``, where 1 is good).

    Only the extracted ``FEATURES`` are collected to the driver, not the texts. See ``labelled_sample`` for
    null and duplicate handling. With no labelled documents, every score is 0.5. Other columns are not read.
    """
    features = map_text(
        "text", lambda texts: list(extract_text_features(texts)), "array<double>"
    ).alias("features")
    sample_df = labelled_sample(docs_df, labels_df, max_labelled_rows).select(
        "doc_id", "label", features
    )
    table = sample_df.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix), table["label"].to_numpy()
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality, based only on its full content. Null is scored as empty."""
    return map_text(
        text, lambda texts: model.probabilities(extract_text_features(texts)), "double"
    )


def filter_by_quality(
    docs_df: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving duplicates and all columns."""
    return docs_df.filter(quality_score("text", model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURES`` per text, all 0 if it has no words. All but the first three are fractions."""
    words = split_words(texts)
    lines = from_lists(pc.split_pattern(texts, "\n"))
    vocabulary, (buffer, offsets) = words.vocabulary, to_byte_buffer(words.vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    n_chars = words.total(lengths)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)

    def count_chars(chars: bytes) -> np.ndarray:
        return sum_segments(np.isin(np.arange(256), list(chars))[buffer], offsets)

    is_doubled = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    features = {
        "log_words": np.log1p(words.counts),
        "word_length": n_chars / n_words,
        "words_per_line": words.counts / n_lines,
        "short_words": words.total(lengths <= 3) / n_words,
        "long_words": words.total(lengths >= 15) / n_words,
        "words_without_letters": words.total(
            pc.equal(pc.utf8_lower(vocabulary), pc.utf8_upper(vocabulary))
        )
        / n_words,
        "capitalised_words": words.total(pc.utf8_is_title(vocabulary)) / n_words,
        "distinct_words": words.distinct().counts / n_words,
        "doubled_words": sum_segments(is_doubled, words.offsets) / n_words,
        "repeated_pairs": _count_repeated_ngrams(words, 2) / n_words,
        "repeated_phrases": _count_repeated_ngrams(words, 5) / n_words,
        "repeated_lines": (lines.counts - lines.distinct().counts) / n_lines,
        "finished_lines": lines.total(
            pc.match_substring_regex(lines.vocabulary, r"[.?!\"]\s*$")
        )
        / n_lines,
    }
    for name, chars in CHARACTER_CLASSES.items():
        features[name] = words.total(count_chars(chars.encode())) / np.maximum(
            n_chars, 1
        )
    return np.column_stack([features[name] for name in FEATURES])


def _count_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    """Count, per text, the ``width``-word n-grams that already occurred earlier in that text."""
    ngram_hashes = hash_ngrams(words.codes.astype(np.uint64), width)
    text_indices = words.owners[: len(ngram_hashes)]
    index_bits = np.uint64(len(words).bit_length())
    keys = (ngram_hashes << index_bits | text_indices.view(np.uint64))[
        text_indices == words.owners[width - 1 :]
    ]
    deduped_text_indices = sorted_distinct(keys) & (
        np.uint64(1) << index_bits
    ) - np.uint64(1)
    return np.maximum(words.counts - width + 1, 0) - np.bincount(
        deduped_text_indices.view(np.int64), minlength=len(words)
    )
