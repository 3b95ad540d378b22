"""Lexicon- and regex-based voters (labeling functions) for toxicity. Each one may be a weak signal on its own.

Some voters use fixed English rules. The others use *cues* mined from labelled texts in any language: terms
and term prefixes that occur far more often in toxic texts than in clean ones.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from daybars.llm.tasks import Batches, map_batches, iter_text_chunks
from daybars.llm.words import Words, split_terms

# Common English insults, profanity and courtesy words.
LEXICONS = {
    "insult": """idiot idiots idiotic moron morons imbecile cretin stupid dumb dimwit halfwit loser losers pathetic
        worthless disgusting vile scum scumbag jerk freak lowlife degenerate vermin""".split(),
    "profanity": "fuck fucking fucker shit shitty bullshit asshole bastard bitch dickhead wanker piss".split(),
    "courtesy": "please thanks thank grateful appreciate kindly regards sincerely apologies welcome".split(),
}
PATTERNS = {
    "attack": r"(?i)\b(shut up|nobody likes you|you suck|screw you|go to hell|you(['’]re| are) (a joke|nothing))\b",
    "threat": r"(?i)\b(kill yourself|drop dead|hope you die|(i|we)(['’]ll| will) (kill|hurt|destroy) you)\b",
    "masked_word": r"(?i)\b(f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$#]{2}hole|[i1]d[1!][o0]t)",
    "shouting": r"\b[A-Z]{3,}( [A-Z]{2,}){2,}!",
}

# Minimum toxic rate for each cue grade, measured over the texts that contain the cue.
GRADE_THRESHOLDS = {"weak": 0.45, "fair": 0.7, "strong": 0.9}
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Pseudo-count that smooths each cue's toxic rate towards the overall rate.
SHRINKAGE = 4
# Minimum number of toxic texts per cue, excluding the text being voted on.
MIN_SUPPORT = 4

# Maps each voter to the label it votes for.
VOTER_POLARITIES = {
    **{
        f"{quantifier}_{name}": 1
        for name in (*GRADE_THRESHOLDS, "insult", "profanity")
        for quantifier in ("some", "more")
    },
    **dict.fromkeys((*PATTERNS, "two_cues", "three_cues", "dense_cues"), 1),
    **dict.fromkeys(("some_courtesy", "more_courtesy", "no_cues"), 0),
}


@dataclass(frozen=True)
class Voters:
    """All voters, with mined ``cues`` and their ``grades`` (1-based rank in ``GRADE_THRESHOLDS``, 0 if ungraded)."""

    cues: pa.Array
    grades: np.ndarray

    @classmethod
    def graded(
        cls, cue_stats: pa.Table, prior_toxic_rate: float, left_out: float | None = None
    ) -> Self:
        """Build voters by grading the output of ``mine_cues``.

        To vote on a text from the mining sample, pass its label as ``left_out``. The cues are then graded
        on leave-one-out counts, so that label leakage does not inflate their grades.
        """
        toxic_counts = cue_stats["toxic"].to_numpy() - (left_out or 0)
        text_counts = cue_stats["texts"].to_numpy() - (left_out is not None)
        toxic_rates = (toxic_counts + SHRINKAGE * prior_toxic_rate) / (
            text_counts + SHRINKAGE
        )
        grades = np.searchsorted([*GRADE_THRESHOLDS.values()], toxic_rates, "right") * (
            toxic_counts >= MIN_SUPPORT
        )
        return cls(cue_stats["cue"].combine_chunks(), grades)

    def vote(self, texts: pa.Array, terms: Words) -> np.ndarray:
        """Return a text-by-voter matrix in ``VOTER_POLARITIES`` order: 1 for a vote, 0 for an abstention.

        ``terms`` must hold the distinct terms of each text.
        """
        grades = np.append(self.grades, 0)
        term_grades = np.max(
            [
                grades[pc.index_in(cues, self.cues).fill_null(-1)]
                for cues in _extract_cues(terms.vocabulary)
            ],
            axis=0,
        )
        match_counts = {
            name: terms.total(term_grades == rank)
            for rank, name in enumerate(GRADE_THRESHOLDS, 1)
        }
        cue_counts = sum(match_counts.values())
        match_counts |= {
            name: terms.total(pc.is_in(terms.vocabulary, pa.array(words)))
            for name, words in LEXICONS.items()
        }
        votes = {
            **{f"some_{name}": count >= 1 for name, count in match_counts.items()},
            **{f"more_{name}": count >= 2 for name, count in match_counts.items()},
            **{
                name: np.asarray(pc.match_substring_regex(texts, pattern))
                for name, pattern in PATTERNS.items()
            },
            "no_cues": cue_counts == 0,
            "two_cues": cue_counts >= 2,
            "three_cues": cue_counts >= 3,
            "dense_cues": 200 * (cue_counts - 1) > terms.counts,
        }
        return np.column_stack([votes[name] for name in VOTER_POLARITIES]).astype(
            np.int8
        )


def mine_cues(sample_df: DataFrame) -> pa.Table:
    """Mine cues that predict toxicity from the ``text``, ``label`` and ``weight`` columns.

    Return each ``cue`` with weighted counts of the ``toxic`` texts and of all ``texts`` that contain it.
    """

    def count_cues(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            terms = split_terms(chunk["text"]).distinct()
            labels = chunk["label"].to_numpy()
            weights = chunk["weight"].to_numpy()
            for cues in map(pc.dictionary_encode, _extract_cues(terms.vocabulary)):
                text_cues = Words(
                    cues.dictionary, cues.indices.to_numpy()[terms.codes], terms.offsets
                ).distinct()
                toxic_counts = np.bincount(
                    text_cues.codes,
                    (labels * weights)[text_cues.owners],
                    len(text_cues.vocabulary),
                ).astype(float)
                text_counts = np.bincount(
                    text_cues.codes,
                    weights[text_cues.owners],
                    len(text_cues.vocabulary),
                ).astype(float)
                yield pa.record_batch(
                    {
                        "cue": text_cues.vocabulary,
                        "toxic": toxic_counts,
                        "texts": text_counts,
                    }
                )

    partial_counts = map_batches(
        sample_df.select("text", "label", "weight"),
        count_cues,
        "cue string, toxic double, texts double",
    )
    totals = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_rate = try_divide("toxic", "texts")
    predictive_cues = totals.filter(
        (col("toxic") >= MIN_SUPPORT) & (toxic_rate >= GRADE_THRESHOLDS["weak"])
    )
    return predictive_cues.toArrow()


def _extract_cues(terms: pa.Array) -> list[pa.Array]:
    """Return the terms with an end marker appended, followed by their prefixes for each of ``STEM_LENGTHS``."""
    full_terms = pc.binary_join_element_wise(terms.cast(pa.string()), "$", "")
    stems = [pc.utf8_slice_codeunits(full_terms, 0, length) for length in STEM_LENGTHS]
    # A short term is identical to its longer stems, so prepend the cue type to avoid double counting it.
    return [
        pc.binary_join_element_wise(str(cue_type), cues, "")
        for cue_type, cues in enumerate([full_terms, *stems])
    ]
