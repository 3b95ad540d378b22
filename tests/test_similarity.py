"""Tests for similarity search against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from daybars.operators import lookalikes, themes, twins
from daybars.plans import history, history_sql
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.tables import make_df, member, make_quote


def make_limit_up_bars(spark, days_by_symbol):
    rows = [
        make_quote(symbol, day, limit_flag=1)
        for symbol, days in days_by_symbol.items()
        for day in days
    ]
    return make_df(spark, "quotes", rows)


def make_return_bars(spark, returns_by_symbol):
    rows = [
        make_quote(symbol, day, chg=value, close_price=1 + value)
        for symbol, returns in returns_by_symbol.items()
        for day, value in enumerate(returns)
    ]
    return make_df(spark, "quotes", rows)


def assert_precision_and_recall(actual, true_pairs):
    """Assert no false positives or duplicates, correct similarity scores, and at least 90% recall."""
    similarities = {
        (symbol_a, symbol_b): score for symbol_a, symbol_b, score in true_pairs
    }
    pairs = to_sorted_rows(actual)
    assert (
        len({pair[:2] for pair in pairs}) == len(pairs) >= int(0.9 * len(similarities))
    )
    assert [score for *_, score in pairs] == pytest.approx(
        [similarities[pair[:2]] for pair in pairs]
    )


@pytest.mark.parametrize(
    "rule",
    [
        themes.LinkRule(),
        themes.LinkRule(2, Fraction(1, 2)),
        themes.LinkRule(9, Fraction(9, 10)),
    ],
    ids=str,
)
def test_co_limit_up_pairs_match_brute_force_across_set_sizes(spark, monkeypatch, rule):
    monkeypatch.setattr(themes, "SETS_PER_TASK", 3)
    rng, day_sets = Random(0), {}
    for size in [*range(3, 34), 54, 57, 60, 110, 118]:
        base = rng.sample(range(200), size)
        for variant in range(8):
            subset = rng.sample(base, size - rng.randint(0, size * variant // 20))
            day_sets[f"{size}.{variant}"] = {
                *subset,
                *rng.sample(range(200), rng.randint(0, size * variant // 30)),
            }
    expected = [
        (symbol_a, symbol_b, intersection_size, intersection_size / union_size)
        for symbol_a, symbol_b in combinations(sorted(day_sets), 2)
        if (intersection_size := len(day_sets[symbol_a] & day_sets[symbol_b]))
        >= rule.min_shared
        and intersection_size
        >= rule.min_overlap
        * (union_size := len(day_sets[symbol_a] | day_sets[symbol_b]))
    ]
    assert len(expected) > 100
    industry = make_df(spark, "industry_members", map(member, day_sets))
    assert_rows_equal(
        themes.co_limit_up_pairs(make_limit_up_bars(spark, day_sets), industry, rule),
        expected,
    )


def test_blocking_identical_sets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(twins, "TWINS_PER_BLOCK", 4)
    day_sets = {f"{i:02d}": range(6 + i % 2) for i in range(30)}
    members = [
        member(symbol, sector) for symbol in day_sets for sector in ("metals", "fuels")
    ]
    pairs = themes.co_limit_up_pairs(
        make_limit_up_bars(spark, day_sets), make_df(spark, "industry_members", members)
    )
    assert_rows_equal(pairs.select("symbol_a", "symbol_b"), combinations(day_sets, 2))


def test_theme_with_large_clique_and_chain_is_counted_without_enumerating_pairs(spark):
    day_sets = {f"twin{i}": range(10) for i in range(3000)}
    day_sets |= {
        f"chain{offset}": range(offset, offset + 10) for offset in range(1, 6)
    } | {"alone": range(50, 60)}
    industry = make_df(spark, "industry_members", map(member, day_sets))
    degrees = {f"twin{i}": 3000 for i in range(3000)}
    degrees |= {"chain1": 3001, "chain2": 2, "chain3": 2, "chain4": 2, "chain5": 1}
    expected = [(symbol, "chain1", 3005, degree) for symbol, degree in degrees.items()]
    assert_rows_equal(
        themes.limit_up_theme_groups(make_limit_up_bars(spark, day_sets), industry),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_similar_symbols_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    true_pairs = to_sorted_rows(run_sql(data_dir, history_sql.ALL_SIMILAR_SYMBOLS))
    assert_precision_and_recall(
        history.approx_similar_symbols(spark, data_dir), true_pairs
    )


def test_includes_pairs_just_above_threshold_and_excludes_those_just_below(spark):
    rng, returns = np.random.default_rng(0), {}
    for i in range(200):
        direction, orthogonal = np.linalg.qr(rng.standard_normal((40, 2)))[0].T
        cosine = 0.901 if i % 4 else 0.899
        returns[f"{i}a"] = direction / 10
        returns[f"{i}b"] = (
            cosine * direction + np.sqrt(1 - cosine**2) * orthogonal
        ) / 20
    returns |= {"twin1": returns["1a"], "twin2": returns["1a"]}
    unit_vectors = {
        symbol: vector / np.linalg.norm(vector) for symbol, vector in returns.items()
    }
    cosines = [
        (a, b, unit_vectors[a] @ unit_vectors[b])
        for a, b in combinations(sorted(unit_vectors), 2)
    ]

    ineligible = {
        "still1": [0.0] * 40,
        "still2": [0.0] * 40,
        "short1": [0.01] * 19,
        "short2": [0.01] * 19,
    }
    actual = lookalikes.find_similar_symbols(
        make_return_bars(spark, returns | ineligible)
    )
    assert_precision_and_recall(actual, [pair for pair in cosines if pair[2] >= 0.9])
