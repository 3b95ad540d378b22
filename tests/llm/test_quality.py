import math
import random

import numpy as np
import pyarrow as pa
import pytest

from daybars.llm.additive_model import fit_additive_model
from daybars.llm.quality import (
    FEATURES,
    fit_quality_model,
    filter_by_quality,
    quality_score,
    extract_text_features,
)
from tests.llm.corpus import (
    junk,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, label int"


def test_features_match_hand_computed_values():
    blank_features, example_features = extract_text_features(
        pa.array([" ", "Go go go 12\nGo go go 12\nEND ###."])
    )
    expected = {
        "word_length": 2.3,
        "upper_case": 5 / 23,
        "digits": 4 / 23,
        "symbols": 3 / 23,
        "distinct_words": 0.5,
        "doubled_words": 0.2,
        "repeated_pairs": 0.3,
        "words_without_letters": 0.3,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {
        name: example_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not blank_features.any()


def test_features_are_independent_of_batching():
    texts = [
        "a b a b",
        "b a",
        "",
        "a",
        "a a a a a a a",
        *(text or "" for _, text in make_edge_case_documents()),
    ]
    assert (
        extract_text_features(pa.array(texts))
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:4000], labels[:4000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        np.mean(model.probabilities(features[4000:]).round() == labels[4000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.9
    assert interaction_model.terms[-1].features == (1, 3)


def test_main_effect_learns_feature_interval():
    features = np.random.default_rng(1).random((3000, 2))
    model = fit_additive_model(
        features, (np.abs(features[:, 0] - 0.5) < 0.2).astype(float)
    )
    assert model.probabilities(
        np.array([[-9, 0], [0.1, 0.5], [0.5, 0.5], [9, 1]])
    ).round().tolist() == [0, 0, 1, 0]


def test_quality_filter_drops_unseen_junk_and_keeps_prose(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(30, 200)))
        for doc_id in range(600)
    ]
    docs = with_clashing_columns(table(spark, rows + make_edge_case_documents()))
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
        + [(9001, None), (None, 1)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(docs, labels_df, max_labelled_rows=300)
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    retained_test_ids = {
        row.doc_id
        for row in filtered_df.filter("doc_id between 400 and 599")
        .select("doc_id")
        .collect()
    }
    assert (
        len(retained_test_ids ^ {doc_id for doc_id in range(400, 600) if doc_id % 4})
        <= 2
    )

    scores = docs.select("doc_id", quality_score("text", model)).collect()
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[9001] == dict(scores)[9002]
    )


def test_scores_match_reference_implementation(spark):
    rng = random.Random(7)
    texts = [(prose if i % 2 else junk)(rng, rng.randint(0, 60)) for i in range(200)]
    model = fit_additive_model(
        extract_text_features(pa.array(texts)),
        np.array([rng.random() < 0.5 for _ in texts], float),
    )
    assert any(len(term.features) == 2 and term.table.any() for term in model.terms)
    for text, score in (
        table(spark, enumerate(texts))
        .select("text", quality_score("text", model))
        .collect()
    ):
        [features], log_odds = extract_text_features(pa.array([text])), model.intercept
        for term in model.terms:
            bins = (
                sum(edge < features[feature_idx] for edge in edges)
                for feature_idx, edges in zip(term.features, term.edges)
            )
            log_odds += term.table[tuple(bins)]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_quality_filter_keeps_all_rows_without_labels(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert filter_by_quality(table(spark, [(1, None), (2, "text")]), model).count() == 2
