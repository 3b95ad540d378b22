"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic boosting fits a very shallow tree to one feature at a time. Each feature's trees are summed
into a lookup table over its bins. The feature pairs that best explain the residuals are then
boosted in the same way, so a score is a sum of table entries, each of which can be inspected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
LEARNING_RATE = 0.1
# L2 regularisation added to each leaf's curvature (Hessian sum). Shrinks leaves with few rows towards zero.
LEAF_PENALTY = 1.0
# Minimum chi-square gain for a tree, and separately for its second split. Boosting stops when no tree qualifies.
MIN_GAIN = 1.0

# Maps gradient and curvature histograms to the tree's gain net of MIN_GAIN penalties and its value per bin.
TreeBuilder = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        return np.ravel_multi_index(
            [np.searchsorted(edges, samples[:, axis]) for axis, edges in axes],
            self.table.shape,
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        base_log_odds = np.full(len(samples), self.intercept)
        return logistic(
            sum(
                (term.table.ravel()[term.cells(samples)] for term in self.terms),
                base_log_odds,
            )
        )


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, max_pairs: int = 8, max_rounds: int = 100
) -> AdditiveModel:
    """Fit a model to labels between 0 and 1. With no training samples, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    feature_edges, pair_edges = (
        [_bin_edges(column, bins) for column in samples.T]
        for bins in (FEATURE_BINS, PAIR_BINS)
    )
    main_effects = [
        _init_term((feature,), feature_edges) for feature in range(samples.shape[1])
    ]
    _boost(main_effects, _grow_three_leaf_tree, samples, labels, log_odds, max_rounds)

    derivatives = _gradients_and_hessians(labels, log_odds)
    interactions = [
        _init_term(pair, pair_edges)
        for pair in combinations(range(samples.shape[1]), 2)
    ]
    interactions.sort(
        key=lambda term: -_grow_interaction_tree(
            *_build_histograms(term, term.cells(samples), derivatives)
        )[0]
    )
    _boost(
        interactions[:max_pairs],
        _grow_interaction_tree,
        samples,
        labels,
        log_odds,
        max_rounds,
    )
    return AdditiveModel(
        intercept,
        tuple(
            term for term in main_effects + interactions[:max_pairs] if term.table.any()
        ),
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boost(
    terms: list[Term],
    grow_tree: TreeBuilder,
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    max_rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    term_bins = [(term, term.cells(samples)) for term in terms]
    derivatives = _gradients_and_hessians(labels, log_odds)
    for _ in range(max_rounds):
        previous_derivatives = derivatives
        for term, bin_indices in term_bins:
            net_gain, values = grow_tree(
                *_build_histograms(term, bin_indices, derivatives)
            )
            if net_gain > 0:
                term.table[...] += LEARNING_RATE * values
                log_odds += LEARNING_RATE * values.ravel()[bin_indices]
                derivatives = _gradients_and_hessians(labels, log_odds)
        if derivatives is previous_derivatives:
            return


def _grow_three_leaf_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best split on one feature, plus a second split on either side if its gain exceeds ``MIN_GAIN``."""
    gain, split = _find_best_split(gradient, curvature, 0, len(gradient))
    second_gain, second_split = max(
        _find_best_split(gradient, curvature, 0, split),
        _find_best_split(gradient, curvature, split, len(gradient)),
    )
    leaf_ids = np.searchsorted(
        sorted([split, second_split]) if second_gain > MIN_GAIN else [split],
        np.arange(len(gradient)),
        "right",
    )
    return gain - MIN_GAIN + max(second_gain - MIN_GAIN, 0), _leaf_values(
        leaf_ids, gradient, curvature
    )


def _find_best_split(
    gradient: np.ndarray, curvature: np.ndarray, start: int, end: int
) -> tuple[float, int]:
    if end - start < 2:
        return 0.0, end
    left_sums = np.cumsum([gradient[start:end], curvature[start:end]], axis=1)
    totals = left_sums[:, -1:]
    gains = (
        _leaf_score(left_sums) + _leaf_score(totals - left_sums) - _leaf_score(totals)
    )
    return float(gains.max()), start + int(gains.argmax()) + 1


def _grow_interaction_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, scoring all split pairs from cumulative sums."""
    top_left = np.cumsum(np.cumsum([gradient, curvature], axis=1), axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    totals = top_left[:, -1:, -1:]
    gains = (
        _leaf_score(top_left)
        + _leaf_score(top - top_left)
        + _leaf_score(left - top_left)
        + _leaf_score(totals - top - left + top_left)
        - _leaf_score(totals)
    )
    row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return float(gains.max()) - MIN_GAIN, _leaf_values(
        2 * (rows > row_split) + (columns > column_split), gradient, curvature
    )


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _leaf_values(
    leaf_ids: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    gradient_sums, curvature_sums = (
        np.bincount(leaf_ids.ravel(), values.ravel())
        for values in (gradient, curvature)
    )
    return (gradient_sums / (curvature_sums + LEAF_PENALTY))[leaf_ids]


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    term: Term, bin_indices: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(bin_indices, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges midway between observed values: most at quantiles, some evenly spaced to capture gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, bins * 3 // 4))
    candidate_edges = np.concatenate(
        [quantiles, np.linspace(distinct[0], distinct[-1], bins // 4)]
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidate_edges, "right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2
