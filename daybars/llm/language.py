"""Identify the language of web pages by Bayesian fusion of text, markup and URL evidence.

    posterior  ∝  P(text | language) · P(declared language | language) · P(language | URL)

Markup reliability is estimated from the crawl for each declared language. The URL prior is hierarchical:
it starts from the other pages on the same host, smoothed towards the domain's other hosts, then the
suffix's other domains, and finally the whole crawl and the suffix's country. The text likelihood
dominates for long pages, while pages with little text fall back on the markup and the URL prior.

An extra unknown class covers all languages missing from the text model. It is supported by text that
fits none of the known languages, and by markup or a country suffix that indicates another language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    substring_index,
    when,
)

from daybars.llm.groups import salt, aggregate_salted
from daybars.llm.language_text import UNKNOWN, TextModel
from daybars.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from daybars.sources.scratch import materialize

RESULT_SCHEMA = "host string, declared string, text_language string, language string, confidence double"
LEVELS = ("suffix", "domain", "host")

# Smoothing strength: each level's prior is a pseudocount of this many pages at the level below.
PRIOR_PAGES = 5.0
# Prior probabilities that the markup and the country suffix indicate the correct language.
MARKUP_TRUST = 0.9
COUNTRY_TRUST = 0.7

# Country-code suffixes, grouped by their primary language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}
SUFFIX_LANGUAGES = {
    suffix: language
    for language, suffixes in COUNTRY_SUFFIXES.items()
    for suffix in suffixes.split()
}

HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:\s.])"
)
# A domain is one label plus its suffix. Suffixes such as co.uk and com.br have two labels.
SECOND_LEVEL_PATTERN = r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*\s)?(?:xml:)?lang\s*=\s*["']?\s*(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
    r"""(?i)<meta\s[^<>]*(?:content-language|og:locale)[^<>]*content\s*=\s*["']?\s*(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
)


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return ``page_id`` and the ``RESULT_SCHEMA`` columns for each page (``page_id``, ``url``, ``html``).

    ``language`` is the most probable model class (the first on a tie) and ``confidence`` is its
    posterior. Both are null if the model has no languages. The unknown class is reported as the language
    indicated by the markup or else the suffix, provided the model does not know that language, and
    otherwise as ``und``. ``text_language`` is predicted from the untruncated visible text alone, and is
    null if there are no letters, as with null or empty html. A page with no evidence of its own gets
    the most likely language under its URL prior, with that probability as its confidence.

    Pages whose url is null or has no host are pooled under the empty host. Duplicate rows and null ids
    are preserved, empty input returns no rows, and other columns are not read.
    """
    id_field = f"page_id {pages.select('page_id').dtypes[0][1]}"
    class_indices = range(len(model.classes))
    evidence = materialize(
        _gather_evidence(pages, model, id_field), "language-evidence"
    )
    fusion_model = LanguageFusionModel(
        model.classes, _votes_by_declaration(evidence, model.classes)
    )
    enriched = evidence
    for level in LEVELS if class_indices else ():
        totals = aggregate_salted(
            evidence,
            level,
            **{f"n{i}": (F.sum, get("votes", i)) for i in class_indices},
        )
        votes = array(*(f"n{i}" for i in class_indices)).alias(f"{level}_votes")
        enriched = enriched.join(totals.select(level, "salt", votes), [level, "salt"])
    return map_batches(
        enriched,
        lambda batches: map(fusion_model.decide, batches),
        f"{id_field}, {RESULT_SCHEMA}",
    )


@dataclass(frozen=True)
class LanguageFusionModel:
    """Combines text, markup and URL evidence into a language prediction.

    ``declarations[d, l]`` is the soft count of pages that declare ``d`` and whose text is classified as
    ``l``. The last row counts pages with no declaration.
    """

    classes: tuple[str, ...]
    declarations: np.ndarray

    def decide(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Predict each page's language from its own evidence and the vote totals at each of the ``LEVELS``."""
        class_names = pa.array(self.classes, pa.string())
        nulls = pa.nulls(batch.num_rows, pa.string())
        predictions = {
            "text_language": nulls,
            "language": nulls,
            "confidence": nulls.cast(pa.float64()),
        }
        if self.classes:
            declared = batch["declared"]
            text_scores = self._matrix(batch, "log_likelihoods")
            country = pa.array(SUFFIX_LANGUAGES.values()).take(
                pc.index_in(batch["suffix"], pa.array(SUFFIX_LANGUAGES))
            )
            posterior = _softmax(
                text_scores
                + np.log(self._markup(declared) * self._address_priors(batch, country))
            )
            top_class = class_names.take(posterior.argmax(axis=1))
            fallback = pc.coalesce(
                *(
                    pc.if_else(pc.is_in(hint, class_names), nulls, hint)
                    for hint in (declared, country)
                )
            )
            predictions = {
                "text_language": class_names.take(
                    pa.array(text_scores.argmax(axis=1), mask=~text_scores.any(axis=1))
                ),
                "language": pc.if_else(
                    pc.equal(top_class, UNKNOWN),
                    pc.coalesce(fallback, top_class),
                    top_class,
                ),
                "confidence": posterior.max(axis=1),
            }
        return pa.record_batch(
            {name: batch[name] for name in ("page_id", "host", "declared")}
            | predictions
        )

    def _class_of(self, languages: pa.Array) -> np.ndarray:
        """Return the class index of each language, or ``len(classes)`` for null."""
        indices = pc.index_in(languages, pa.array(self.classes)).fill_null(
            self.classes.index(UNKNOWN)
        )
        return np.where(languages.is_null(), len(self.classes), indices)

    def _markup(self, declared: pa.Array) -> np.ndarray:
        num_classes = len(self.classes)
        prior = MARKUP_TRUST * np.eye(num_classes) + (1 - MARKUP_TRUST) / num_classes
        return np.vstack(
            [_smooth(self.declarations[:-1].T, prior).T, np.ones(num_classes)]
        )[self._class_of(declared)]

    def _address_priors(
        self, batch: pa.RecordBatch, country_languages: pa.Array
    ) -> np.ndarray:
        num_classes = len(self.classes)
        global_prior = _smooth(
            self.declarations.sum(axis=0, keepdims=True), 1 / num_classes
        )
        country_prior = (
            COUNTRY_TRUST
            * np.eye(num_classes + 1, num_classes)[self._class_of(country_languages)]
        )
        prior = (
            country_prior
            + (1 - country_prior.sum(axis=1, keepdims=True)) * global_prior
        )
        # Subtract each child level's votes so that no page is counted twice or contributes to its own prior.
        votes = [
            self._matrix(batch, name)
            for name in (*(f"{level}_votes" for level in LEVELS), "votes")
        ]
        for parent_votes, child_votes in zip(votes, votes[1:], strict=False):
            prior = _smooth(np.maximum(parent_votes - child_votes, 0), prior)
        return prior

    def _matrix(self, batch: pa.RecordBatch, column: str) -> np.ndarray:
        return (
            batch[column]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, len(self.classes))
        )


def _gather_evidence(pages: DataFrame, model: TextModel, id_field: str) -> DataFrame:
    """Extract one narrow evidence row per page. ``votes`` is the text posterior, or zeros if there is no text."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_evidence(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            scores = broadcast_model.value.page_log_likelihoods(chunk["text"])
            codes = (
                pc.struct_field(pc.extract_regex(chunk["text"], pattern), 0)
                for pattern in DECLARATION_PATTERNS
            )
            matrices = {
                "log_likelihoods": scores,
                "votes": _softmax(scores) * scores.any(axis=1, keepdims=True),
            }
            yield pa.record_batch(
                {
                    "page_id": chunk["page_id"],
                    "host": chunk["host"],
                    "declared": pc.utf8_lower(pc.coalesce(*codes)),
                }
                | {
                    name: pa.array([*rows], pa.list_(pa.float64()))
                    for name, rows in matrices.items()
                }
            )

    host = regexp_extract(lower(sanitize_text("url")), HOST_PATTERN, 1).alias("host")
    schema = f"{id_field}, host string, declared string, log_likelihoods array<double>, votes array<double>"
    evidence = map_batches(
        pages.select("page_id", host, sanitize_text("html").alias("text")),
        extract_evidence,
        schema,
    )

    def get_trailing_labels(count: int) -> Column:
        with_second_level, default = (
            substring_index("host", ".", -num_labels)
            for num_labels in (count + 1, count)
        )
        return when(
            col("host").rlike(SECOND_LEVEL_PATTERN), with_second_level
        ).otherwise(default)

    salt_col = salt(pages.sparkSession, monotonically_increasing_id())
    return evidence.withColumns(
        {
            "suffix": get_trailing_labels(1),
            "domain": get_trailing_labels(2),
            "salt": salt_col,
        }
    )


def _votes_by_declaration(evidence: DataFrame, classes: tuple[str, ...]) -> np.ndarray:
    declared = col("declared")
    declared_class = (
        when(declared.isin(*classes), declared)
        .when(declared.isNotNull(), UNKNOWN)
        .alias("declared")
    )
    vote_totals = (
        evidence.select(declared_class, posexplode("votes"))
        .groupBy("declared", "pos")
        .sum("col")
    )
    counts = np.zeros((len(classes) + 1, len(classes)))
    for name, class_index, votes in vote_totals.collect():
        counts[classes.index(name) if name else -1, class_index] = votes
    return counts


def _smooth(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    return (counts + PRIOR_PAGES * prior) / (
        counts.sum(axis=1, keepdims=True) + PRIOR_PAGES
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
