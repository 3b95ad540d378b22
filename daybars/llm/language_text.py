"""A naive Bayes language classifier over hashed byte n-grams, trained on a full corpus."""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from daybars.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from daybars.llm.words import (
    lengths_to_offsets,
    sum_segments,
    to_byte_buffer,
    translate,
)

NGRAM_SIZES = (3, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 256
# Interpolation weight of the pooled distribution in each language's distribution.
SMOOTHING = 0.05

# Catch-all class for languages with no training data. This fraction of its n-grams follows the pooled
# distribution of the known languages, and the rest is uniform.
UNKNOWN = "und"
MIN_KNOWN_NGRAM_RATIO = 0.2

# Patterns for non-rendered content, boilerplate around the main content, and HTML tags.
HIDDEN_ELEMENTS = ("script", "style", "template", "noscript")
HIDDEN_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        *(rf"<{name}[\s>].*?(?:</{name}\s*>|\z)" for name in HIDDEN_ELEMENTS),
    ]
)
BOILERPLATE_PATTERN = "(?is)" + "|".join(
    rf"<{name}[\s>].*?</{name}\s*>" for name in ("nav", "footer", "aside")
)
TAG_PATTERN = "(?is)<[a-z!/?][^<>]*>"
# Menus and footers are often in the language of the site rather than the page.
BOILERPLATE_WEIGHT = 0.1

# Non-letter ASCII characters are normalized to a space.
SPACE_BYTE = ord(" ")
LETTERS = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model holding the log-probability of each n-gram bucket for each of its ``classes``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The known ``languages`` followed by ``UNKNOWN``, or empty if there are no known languages."""
        return (*self.languages, UNKNOWN) if self.languages else ()

    def page_log_likelihoods(self, pages: pa.Array) -> np.ndarray:
        """Return ``log_likelihoods`` of each page's visible text, weighting boilerplate by ``BOILERPLATE_WEIGHT``."""
        segments, weights, offsets = extract_visible_text(pages)
        return np.add.reduceat(
            self.log_likelihoods(segments) * weights[:, None], offsets[:-1]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods per text and class, all 0 for a text without letters.

        Each byte appears in several overlapping n-grams, so the sums are divided by that count.
        """
        totals = np.zeros((len(self.classes), len(texts)))
        for buckets, offsets in _hash_ngrams(texts):
            for class_totals, class_log_probs in zip(
                totals, self.log_probabilities, strict=True
            ):
                class_totals += sum_segments(class_log_probs.take(buckets), offsets)
        return totals.T / sum(NGRAM_SIZES)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a model by counting the n-grams of each untruncated ``text`` per ``lang``, including duplicate rows.

    Rows whose ``lang`` is null, empty or ``UNKNOWN`` are skipped. If no rows remain, the model has no languages.
    """
    labeled_docs = docs.select(
        lower("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    labeled_docs = labeled_docs.filter(~col("lang").isin("", UNKNOWN))
    languages = sorted(
        row.lang
        for row in labeled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Batches) -> Batches:
        counts = {}
        for chunk in iter_text_chunks(batches):
            for lang in chunk["lang"].unique().to_pylist():
                for buckets, _ in _hash_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ):
                    counts[lang] = counts.get(lang, 0) + np.bincount(
                        buckets, minlength=2**BUCKET_BITS
                    )
        for lang, freqs in counts.items():
            nonzero = np.flatnonzero(freqs)
            yield pa.record_batch(
                {
                    "cell": nonzero + (languages.index(lang) << BUCKET_BITS),
                    "uses": freqs[nonzero],
                }
            )

    totals = (
        map_batches(labeled_docs, count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled = (probs.sum(axis=0) + 2.0**-BUCKET_BITS) / (len(languages) + 1)
    background = (
        [
            MIN_KNOWN_NGRAM_RATIO * pooled
            + (1 - MIN_KNOWN_NGRAM_RATIO) * 2.0**-BUCKET_BITS
        ]
        if languages
        else []
    )
    return TextModel(
        tuple(languages),
        np.log(np.vstack([(1 - SMOOTHING) * probs + SMOOTHING * pooled, *background])),
    )


def extract_visible_text(pages: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the visible text segments of HTML pages, their weights, and each page's starting offset.

    Segments alternate between main content and boilerplate. An unclosed boilerplate element counts as main content.
    """
    visible = pc.replace_substring_regex(pages, rf"{HIDDEN_PATTERN}|\x01", " ")
    segments = pc.split_pattern(
        pc.replace_substring_regex(visible, BOILERPLATE_PATTERN, "\x01\\0\x01"), "\x01"
    )
    segment_counts = segments.value_lengths().to_numpy()
    offsets = lengths_to_offsets(segment_counts)
    is_boilerplate = (
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], segment_counts)
    ) % 2
    stripped = pc.replace_substring_regex(
        segments.flatten(), TAG_PATTERN, " "
    ).to_numpy(zero_copy_only=False)
    return (
        pa.array(map(_unescape, stripped), pa.string()),
        np.where(is_boilerplate, BOILERPLATE_WEIGHT, 1.0),
        offsets,
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference exceeds Python's digit limit for integer conversion.
        return text


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield a flat array of hash buckets for all texts and each text's starting offset."""
    padded = pc.binary_join_element_wise(
        "   ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    content, offsets = to_byte_buffer(padded)
    letters = np.concatenate(
        [np.full(3, SPACE_BYTE, np.uint8), translate(content, LETTERS)]
    )
    # Drop n-grams ending in two spaces: they carry no signal, and include all that cross a text boundary.
    ngram_ends = np.flatnonzero(
        (letters[3:] != SPACE_BYTE) | (letters[2:-1] != SPACE_BYTE)
    )
    four_grams = np.ndarray(len(content), "<u4", letters, strides=1)[ngram_ends]
    for ngram_size in NGRAM_SIZES:
        hashes = (four_grams >> np.uint32(32 - 8 * ngram_size)) * np.uint32(0x9E3779B1)
        yield (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp), np.searchsorted(
            ngram_ends, offsets
        )
