"""The insults in this file are synthetic test data and are not directed at anyone."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from daybars.llm.label_model import fit_label_model
from daybars.llm.toxicity import (
    TERM_BUCKETS,
    THRESHOLD,
    ToxicityModel,
    compute_duplicate_weights,
    fit_toxicity_model,
    toxicity_score,
    collect_training_sample,
)
from daybars.llm.voters import VOTER_POLARITIES, Voters
from daybars.llm.words import split_terms
from tests.llm.corpus import (
    make_edge_case_documents,
    table,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def generate_corpus(num_docs: int, languages: list[str]) -> list[tuple]:
    """Generate documents, adding insults to every eighth: known English ones, or a stem learnable only from labels."""
    rng, rows = random.Random(9), []
    for doc_id in range(num_docs):
        lang = rng.choice(languages)
        terms = words(rng, rng.randint(20, 150), lang)
        if doc_id % 8 == 0:
            synthetic_insults = [f"grumpf{suffix}" for suffix in words(rng, 3, lang)]
            terms += (
                rng.sample(["Idiot!", "moron", "stupid,", "scum", "bastard"], 3)
                if lang == "en"
                else synthetic_insults
            )
        rows.append((doc_id, " ".join(rng.sample(terms, len(terms)))))
    return rows


def test_label_model_learns_voter_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(2)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.05], [0.02, 0.05, 0.03, 0.2, 0.6]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    correlated_votes = votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)
    votes, polarities = np.column_stack([votes, correlated_votes]), np.array(
        [1, 1, 1, 1, 0, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    empirical_accuracies = [
        np.mean(y_true[votes[:, voter] == 1] == polarity)
        for voter, polarity in enumerate(polarities)
    ]
    assert model.accuracies == pytest.approx(
        empirical_accuracies, abs=0.05
    ) and model.balance == pytest.approx(0.2, abs=0.02)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert np.mean(model.posterior(votes).round() == y_true) > 0.95


def test_builtin_voters_detect_insults_attacks_and_courtesy():
    texts = pa.array(
        [
            "You IDIOT, you moron. Shut up!",
            "Thanks, and please come again.",
            "the idiom",
            "",
        ]
    )
    votes = Voters(pa.array([], pa.string()), np.zeros(0, int)).vote(
        texts, split_terms(texts).distinct()
    )
    triggered = [
        {name for name, vote in zip(VOTER_POLARITIES, row, strict=True) if vote}
        - {"no_cues"}
        for row in votes
    ]
    assert triggered == [
        {"some_insult", "more_insult", "attack"},
        {"some_courtesy", "more_courtesy"},
        set(),
        set(),
    ]


def test_classifies_unlabeled_documents_across_languages(spark):
    long_toxic_doc = (
        1600,
        make_edge_case_documents()[4][1] + " you stupid idiot, you moron",
    )
    docs = with_clashing_columns(
        table(
            spark,
            [
                *generate_corpus(1200, ["en", "de"]),
                *make_edge_case_documents(),
                long_toxic_doc,
            ],
        )
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
        + [(9001, None), (None, 1)],
        LABEL_SCHEMA,
    )
    scores = docs.select(
        "doc_id", toxicity_score("text", fit_toxicity_model(docs, labels, 1000))
    ).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= THRESHOLD} == {
        *range(0, 1200, 8),
        1600,
    }


def test_downweights_near_duplicates_but_not_shared_footers(spark):
    rng = random.Random(3)
    footer = " ".join(words(rng, 100))
    shared_body = " ".join(words(rng, 200))
    texts = (
        [f"{' '.join(words(rng, 120))} {footer}" for _ in range(50)]
        + [f"{shared_body} {suffix}" for suffix in "aabc"]
        + [""]
    )
    weighted_df = compute_duplicate_weights(
        table(spark, enumerate(texts)).selectExpr("*", "1d as label")
    ).orderBy("doc_id")
    assert [row.weight for row in weighted_df.collect()] == [1] * 50 + [0.25] * 4 + [1]


@pytest.mark.parametrize(
    ("max_terms", "sizes"), [(10**6, [10] * 20 + [5_000]), (75, [10] * 7)]
)
def test_training_sample_respects_max_terms_without_truncating_texts(
    spark, max_terms, sizes
):
    texts = [" ".join(f"term{i}" for i in range(size)) for size in [5_000] + [10] * 20]
    voters = Voters(pa.array([], pa.string()), np.zeros(0, int))
    votes, _, offsets = collect_training_sample(
        table(spark, enumerate(texts)), voters, 100, max_terms
    )
    assert sorted(np.diff(offsets)) == sizes and len(votes) == len(sizes)


def test_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    voters = Voters(pa.array(["1gru"]), np.array([3]))
    model = ToxicityModel(
        voters,
        None,
        rng.normal(size=len(VOTER_POLARITIES) + 1),
        rng.normal(size=TERM_BUCKETS),
    )
    docs = table(spark, [*generate_corpus(40, ["en", "de"]), (40, None)])
    for text, score in docs.select("text", toxicity_score("text", model)).collect():
        batch = pa.array([text or ""])
        terms = {*re.findall(r"\w+", (text or "").lower())}
        votes = [1, *voters.vote(batch, split_terms(batch).distinct())[0]]
        log_odds = sum(
            weight * vote
            for weight, vote in zip(model.vote_weights, votes, strict=True)
        )
        for term in terms:
            log_odds += (
                model.term_weights[
                    xxhash.xxh3_64_intdigest(term.encode()) % TERM_BUCKETS
                ]
                / len(terms) ** 0.5
            )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_builtin_voters_detect_toxicity_without_labels(spark):
    docs = table(spark, generate_corpus(400, ["en"]))
    toxic_df = docs.filter(
        toxicity_score("text", fit_toxicity_model(docs, table(spark, [], LABEL_SCHEMA)))
        >= THRESHOLD
    )
    assert {row.doc_id for row in toxic_df.collect()} == {*range(0, 400, 8)}


def test_model_fit_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (model.probabilities(pa.array(["", "any text"])) < THRESHOLD).all()
