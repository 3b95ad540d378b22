"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A generative label model
estimates their accuracies and dependencies from the votes over the full corpus. Its posteriors are the
soft labels for a logistic regression on both the votes and all terms of a text, which lets the
classifier generalise to wording that no voter covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    count,
    get,
    greatest,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from daybars.llm.additive_model import logistic
from daybars.llm.label_model import PRIOR_BALANCE, LabelModel, fit_label_model
from daybars.llm.labelled import labelled_sample
from daybars.llm.shingles import to_list_array, build_shingle_sets
from daybars.llm.tasks import map_text
from daybars.llm.voters import VOTER_POLARITIES, Voters, mine_cues
from daybars.llm.words import lengths_to_offsets, sum_segments, split_terms
from daybars.sources.scratch import materialize, temporary_tables

MAX_LABELLED_ROWS = 20_000
MAX_SAMPLE_TERMS = 2**24
THRESHOLD = 0.5

# Two texts are near-duplicates if their bottom-k shingle sketches overlap by at least the threshold.
SKETCH_SHINGLES = 64
DUPLICATE_THRESHOLD = 0.7

TERM_BUCKETS = 2**18
VOTE_PENALTY = 0.1
TERM_PENALTY = 1.0
TRAINING_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier and its voters. The label model is retained for inspection."""

    voters: Voters
    label_model: LabelModel
    vote_weights: np.ndarray
    term_weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        votes, buckets, offsets = _extract_features(texts, self.voters)
        return logistic(
            _with_intercept(votes) @ self.vote_weights
            + _term_sums(self.term_weights, buckets, offsets)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_sample_terms: int = MAX_SAMPLE_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and any available ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    Votes are aggregated over all rows. ``max_labelled_rows`` caps two samples: the ground-truth sample used
    to mine cues and anchor the label model, and the soft-labelled sample used to train the classifier.
    The classifier is trained on the driver, so its sample is also limited to complete texts totalling
    at most ``max_sample_terms`` terms, counting each distinct term once per text.

    See ``labelled_sample`` for null and duplicate handling. With no labels, only the fixed voters are used.
    With no documents, the model classifies nothing as toxic. Other columns are not read.
    """
    with temporary_tables(docs.sparkSession, "toxicity") as store:
        texts = store(
            labelled_sample(docs, labels, max_labelled_rows).withColumn(
                "label", F.round("label")
            )
        )
        sample_weights = store(compute_duplicate_weights(texts))
        sample = texts.join(broadcast(sample_weights), ["doc_id", "label"])
        toxic_rate = (
            sample_weights.selectExpr("sum(weight * label) / sum(weight)").first()[0]
            or 0.0
        )
        cues = mine_cues(sample)
        voters = Voters.graded(cues, toxic_rate)
        votes = _compute_votes(
            docs.select("text", lit(1.0).alias("weight")), voters, np.nan
        )
        for label in (0.0, 1.0):
            leave_one_out_voters = Voters.graded(cues, toxic_rate, left_out=label)
            votes = votes.union(
                _compute_votes(
                    sample.filter(col("label") == label), leave_one_out_voters, label
                )
            )
        # Safe to collect: the number of distinct vote patterns has a bound set by the number of voters.
        patterns = votes.groupBy("votes", "label").sum("weight").toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    bitmasks, true_labels, counts = (column.to_numpy() for column in patterns.columns)
    label_model = fit_label_model(
        _unpack_votes(bitmasks),
        counts,
        true_labels,
        np.array([*VOTER_POLARITIES.values()]),
    )

    votes, buckets, offsets = collect_training_sample(
        docs, voters, max_labelled_rows, max_sample_terms
    )
    weights = _fit_logistic_regression(
        _with_intercept(votes), buckets, offsets, label_model.posterior(votes)
    )
    return ToxicityModel(voters, label_model, *weights)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, based only on its full content. Null is scored as empty text."""
    return map_text(text, model.probabilities, "double")


def compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``weight`` per labelled row: 1 if unique, or about 1/n for n near-duplicates.

    Without downweighting, every rare word in a heavily duplicated text would become a cue. Texts are grouped
    by label and minimum shingle, then verified as duplicates against the group's lowest ``doc_id``.
    """

    def build_sketches(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            [shingles[:SKETCH_SHINGLES] for shingles in build_shingle_sets(texts, 3)]
        )

    sketches = sample.select(
        "doc_id",
        "label",
        map_text("text", build_sketches, "array<long>").alias("sketch"),
    )
    sketches = materialize(sketches, "sketches").withColumn(
        "family", xxhash64("label", get("sketch", 0))
    )
    groups = sketches.groupBy("family").agg(
        min_by("sketch", "doc_id").alias("first"), count("*").alias("size")
    )
    is_duplicate = size(
        array_intersect("sketch", "first")
    ) >= DUPLICATE_THRESHOLD * greatest(size("sketch"), size("first"))
    dedup_key = xxhash64(
        "label", when(is_duplicate, col("first")).otherwise(col("sketch"))
    )
    # Both broadcast tables are bounded by the sample size.
    keyed_df = sketches.join(
        broadcast(groups.filter("size > 1")), "family", "left"
    ).withColumn("original", dedup_key)
    # Round weights up to multiples of 2**-20 so that floating-point sums are exact in any order.
    weights = keyed_df.groupBy("original").agg(
        (ceil(2**20 / count("*")) / 2**20).alias("weight")
    )
    return keyed_df.join(broadcast(weights), "original").select(
        "doc_id", "label", "weight"
    )


def collect_training_sample(
    docs: DataFrame, voters: Voters, max_rows: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect votes, term buckets and offsets for texts sampled by id hash, up to ``max_rows`` or ``max_terms``."""

    def featurise(texts: pa.Array) -> pa.StructArray:
        votes, buckets, offsets = _extract_features(texts, voters)
        bucket_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), buckets)
        return pa.StructArray.from_arrays(
            [_pack_votes(votes), bucket_lists], ["votes", "buckets"]
        )

    sample = labelled_sample(
        docs, docs.select("doc_id", lit(0).alias("label")), max_rows
    )
    features = map_text(
        "text", featurise, "struct<votes: long, buckets: array<int>>"
    ).alias("features")
    with temporary_tables(docs.sparkSession, "features") as store:
        features_df = store(
            sample.select(xxhash64("doc_id").alias("draw"), features).select(
                "draw", "features.*"
            )
        )
        features_df = features_df.filter(size("buckets") <= max_terms)
        sizes = (
            features_df.select("draw", size("buckets").alias("terms"))
            .toArrow()
            .sort_by("draw")
        )
        excluded_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["terms"].to_numpy(), dtype=np.int64) > max_terms
        ]
        capped_df = (
            features_df.filter(col("draw") < int(excluded_hashes[0]))
            if len(excluded_hashes)
            else features_df
        )
        rows = capped_df.toArrow().sort_by("draw")
    buckets = rows["buckets"].combine_chunks()
    return (
        _unpack_votes(rows["votes"].to_numpy()),
        buckets.flatten().to_numpy(),
        lengths_to_offsets(buckets.value_lengths()),
    )


def _compute_votes(docs: DataFrame, voters: Voters, label: float) -> DataFrame:
    bitmask = map_text(
        "text",
        lambda texts: _pack_votes(voters.vote(texts, split_terms(texts).distinct())),
        "long",
    )
    return docs.select(bitmask.alias("votes"), lit(label).alias("label"), "weight")


def _extract_features(
    texts: pa.Array, voters: Voters
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the votes, the hash buckets of each text's distinct terms, and per-text offsets into the buckets."""
    terms = split_terms(texts).distinct()
    return (
        voters.vote(texts, terms),
        (terms.hashes() % TERM_BUCKETS).astype(np.int32),
        terms.offsets,
    )


def _fit_logistic_regression(
    votes: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised logistic regression, alternating Newton steps for votes with diagonal steps for terms."""
    prior = np.zeros(votes.shape[1])
    prior[0] = np.log(PRIOR_BALANCE / (1 - PRIOR_BALANCE))
    vote_weights = prior.copy()
    term_weights = np.zeros(TERM_BUCKETS)
    term_counts = np.diff(offsets)

    def sum_by_bucket(text_values: np.ndarray) -> np.ndarray:
        return np.bincount(buckets, np.repeat(text_values, term_counts), TERM_BUCKETS)

    for _ in range(TRAINING_STEPS):
        term_logits = _term_sums(term_weights, buckets, offsets)
        probs = logistic(votes @ vote_weights + term_logits)
        # Lower-bound the curvature to avoid overshooting on confidently wrong predictions.
        curvature = np.maximum(probs * (1 - probs), np.abs(targets - probs) / 4)
        gradient = votes.T @ (targets - probs) - VOTE_PENALTY * (vote_weights - prior)
        vote_weights += np.linalg.solve(
            votes.T * curvature @ votes + VOTE_PENALTY * np.eye(len(prior)), gradient
        )

        residuals = targets - logistic(votes @ vote_weights + term_logits)
        gradient = (
            sum_by_bucket(residuals / np.sqrt(np.maximum(term_counts, 1)))
            - TERM_PENALTY * term_weights
        )
        term_weights += gradient / (sum_by_bucket(curvature) + TERM_PENALTY)
    return vote_weights, term_weights


def _term_sums(
    weights: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return sum_segments(weights[buckets], offsets) / np.sqrt(
        np.maximum(np.diff(offsets), 1)
    )


def _with_intercept(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes])


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(len(VOTER_POLARITIES)))


def _unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
    return bitmasks[:, None] >> np.arange(len(VOTER_POLARITIES)) & 1
