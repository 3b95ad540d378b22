import math
import random

import numpy as np
import pyarrow as pa
import pytest

from daybars.llm.language import (
    COUNTRY_TRUST,
    MARKUP_TRUST,
    PRIOR_PAGES,
    identify_languages,
)
from daybars.llm.language_text import (
    BOILERPLATE_WEIGHT,
    TextModel,
    fit_text_model,
    extract_visible_text,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rng = random.Random(10)
    rows = [(prose(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)]
    return fit_text_model(
        table(spark, [*rows, (None, "EN"), ("text", None), ("text", "")], TEXT_SCHEMA)
    )


def make_page(
    rng: random.Random, lang: str, declared: str | None = None, num_words: int = 30
) -> str:
    return f"<html{f' lang={declared}' if declared else ''}><body><p>{prose(rng, num_words, lang)}</p></body></html>"


def test_extracts_only_visible_text():
    html = '<style>p{}</style><SCRIPT>a="</p>"</script><nav>menu</nav><!-- <b>x --><p>caf&eacute; 1 < 2<br>&#252;'
    segments, weights, _ = extract_visible_text(
        pa.array([html, "<script>never closed", "<nav>never\x01closed"])
    )
    visible = [
        (" ".join(segment.split()), weight)
        for segment, weight in zip(segments.to_pylist(), weights)
        if segment.strip()
    ]
    assert visible == [
        ("menu", BOILERPLATE_WEIGHT),
        ("café 1 < 2 ü", 1),
        ("never closed", 1),
    ]


def test_boilerplate_is_downweighted_but_not_ignored(model):
    german = prose(random.Random(1), 40, "de")
    menu = prose(random.Random(2), 80)
    pages = [
        f"<div><nav><a>Home</a></div>{german}",
        f"<aside>{german}</aside>",
        f"<nav>{menu}</nav>{german}",
    ]
    assert [
        model.classes[class_idx]
        for class_idx in model.page_log_likelihoods(pa.array(pages)).argmax(axis=1)
    ] == ["de"] * 3


def test_unseen_language_is_not_misclassified_as_known_language(spark, model):
    russian = "Сегодня в городе была хорошая погода. " * 3
    chinese = "今天的天气很好，我们一起去公园散步。" * 3
    cases = [
        ("http://a.ru/", f"<html lang=ru>{russian}", "ru"),
        ("http://b.cn/", chinese, "zh"),
        ("http://c.de/", f"<html lang=en>{russian}", "und"),
        ("http://d.ru/", make_page(random.Random(3), "fr", declared="ru"), "fr"),
        ("http://e.test/", "<html lang=ja>", "ja"),
    ]
    result_df = identify_languages(
        table(
            spark,
            [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
            PAGE_SCHEMA,
        ),
        model,
    )
    assert_rows_equal(
        result_df.select("page_id", "language"),
        enumerate(language for *_, language in cases),
    )


def test_posteriors_match_reference_implementation(spark, model):
    rng, classes = random.Random(14), model.classes
    pages = [
        (
            rng.choice(["fr", "ru", "test"]),
            *rng.choices("ab", k=2),
            page_id,
            rng.choice([None, "de", "en", "zz"]),
            text,
        )
        for page_id, text in enumerate(
            prose(rng, rng.randrange(2), rng.choice([*SYLLABLES])) for _ in range(60)
        )
    ]

    def normalize(values):
        return [value / sum(values) for value in values]

    def smooth(counts, prior):
        return normalize(
            [count + PRIOR_PAGES * prob for count, prob in zip(counts, prior)]
        )

    def get_class(language):
        return language if language in (None, *classes) else "und"

    def sum_soft_counts(subset):
        return [
            sum(
                normalize(likelihoods[other])[class_idx] for other in subset if other[5]
            )
            for class_idx in range(4)
        ]

    likelihoods = {
        page: [*map(math.exp, model.log_likelihoods(pa.array([page[5]]))[0])]
        for page in pages
    }
    counts_by_declared = {
        name: sum_soft_counts([other for other in pages if get_class(other[4]) == name])
        for name in classes
    }
    expected = []
    for page in pages:
        prior = smooth(sum_soft_counts(pages), [1 / 4] * 4)
        if page[0] != "test":
            prior = [
                COUNTRY_TRUST * ((name == get_class(page[0])) - prob) + prob
                for name, prob in zip(classes, prior)
            ]
        for level in (1, 2, 3):
            sibling_pages = [
                other
                for other in pages
                if other[:level] == page[:level] and other[level] != page[level]
            ]
            prior = smooth(sum_soft_counts(sibling_pages), prior)
        for class_idx, true_class in enumerate(classes if page[4] else ()):
            markup_prior = [
                MARKUP_TRUST * (name == true_class) + (1 - MARKUP_TRUST) / 4
                for name in classes
            ]
            markup_likelihoods = smooth(
                [counts_by_declared[name][class_idx] for name in classes], markup_prior
            )
            prior[class_idx] *= markup_likelihoods[classes.index(get_class(page[4]))]
        expected.append(
            max(
                normalize(
                    [
                        prob * likelihood
                        for prob, likelihood in zip(prior, likelihoods[page])
                    ]
                )
            )
        )

    rows = [
        (
            page_id,
            f"//{host}.{domain}.{suffix}",
            f"<html lang='{declared or ''}'>{text}",
        )
        for suffix, domain, host, page_id, declared, text in pages
    ]
    predictions = (
        identify_languages(table(spark, rows, PAGE_SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    assert [row.confidence for row in predictions] == pytest.approx(expected, rel=1e-6)


def test_tie_resolves_to_first_language_without_evidence(spark, model):
    result_df = identify_languages(table(spark, [(1, None, None)], PAGE_SCHEMA), model)
    assert_rows_equal(
        result_df.select("text_language", "language", "confidence"),
        [(None, "de", 0.25)],
    )


def test_short_unseen_texts_are_classified_correctly_regardless_of_batching(model):
    rng = random.Random(11)
    labels = rng.choices(model.languages, k=200)
    texts = [prose(rng, 4, lang) for lang in labels] + ["", "12 ?!"]
    scores = model.log_likelihoods(pa.array(texts))
    assert model.languages == ("de", "en", "fr") and not scores[-2:].any()
    assert np.mean(np.array(model.classes)[scores[:-2].argmax(axis=1)] == labels) > 0.97
    assert np.allclose(
        scores, np.vstack([model.log_likelihoods(pa.array([text])) for text in texts])
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, like_a_cluster, model
):
    rng = random.Random(12)
    hosts = {
        "a.shop.example": "de",
        "b.shop.example": "fr",
        "www.news.co.xx": "de",
        "a.test": "en",
        "b.test": "en",
    }
    background = [
        (0, f"http://{host}/", make_page(rng, lang, lang))
        for host, lang in hosts.items()
        for _ in range(30)
    ]
    cases = [
        ("https://user@A.shop.example:8080/x", "<p>404</p>", "de"),
        ("http://b.shop.example./", None, "fr"),
        ("http://new.news.co.xx/", "", "de"),
        ("http://unseen.test/", "", "en"),
        ("http://unseen.fr/", "", "fr"),
        ("http://one.invalid/", '<HTML class="x" lang="FR-ca"></html>', "fr"),
        (
            "http://two.invalid/",
            '<meta http-equiv="Content-Language" content="fr">',
            "fr",
        ),
        ("http://a.shop.example/", make_page(rng, "fr", declared="de"), "fr"),
        (None, make_page(rng, "en", declared="zz"), "en"),
    ]
    rows = background + [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases, 1)
    ]
    predictions = (
        identify_languages(table(spark, rows, PAGE_SCHEMA), model)
        .filter("page_id > 0")
        .orderBy("page_id")
        .collect()
    )
    assert [row.language for row in predictions] == [lang for _, _, lang in cases]
    assert [row.text_language for row in predictions] == [None] * 7 + ["fr", "en"]
    assert (
        predictions[0].host == "a.shop.example"
        and predictions[0].confidence < predictions[7].confidence
    )


def test_assigns_language_to_every_edge_case_page(spark, model):
    rows = [
        (doc_id, text and text[:30], text)
        for doc_id, text in make_edge_case_documents()
    ] + [(1, "//", "&#" + "9" * 5000)]
    predictions = identify_languages(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        row.language and 1 / 3 <= row.confidence <= 1 for row in predictions
    )


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, [], PAGE_SCHEMA), model).isEmpty()
    untrained_result_df = identify_languages(
        table(spark, [(1, None, "text")], PAGE_SCHEMA),
        fit_text_model(table(spark, [], TEXT_SCHEMA)),
    )
    assert untrained_result_df.select("language", "confidence").collect() == [
        (None, None)
    ]
