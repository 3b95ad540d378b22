"""Generative label model that combines weak supervision votes into the probability of label 1 (Ratner et al., 2017).

Each voter (labelling function) either votes for its fixed label or abstains. Given the true label, it may
depend on one other voter, so that correlated voters are not double-counted. These dependencies form the
maximum mutual information spanning tree (Chow and Liu, 1968). Expectation-maximisation estimates the tree
and all rates from vote pattern counts, with or without ground-truth labels.
"""

from dataclasses import dataclass

import numpy as np

from daybars.llm.additive_model import logistic

# Prior probability that a voter votes when its vote would be right, and when it would be wrong.
PRIOR_RATES = {"right": 0.3, "wrong": 0.01}
PRIOR_BALANCE = 0.1
MAX_STEPS = 500
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``rates[voter, label, parent]`` is the probability of a vote, given the label and whether the parent voted.
    The root of the tree has parent -1. ``accuracies`` holds the probability that each voter's vote is correct.
    """

    balance: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``votes`` (1 = voted, 0 = abstained)."""
        rates = self.rates[
            np.arange(votes.shape[1]), :, _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        return logistic(
            np.log(self.balance / (1 - self.balance))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit to patterns of ``votes`` that occur ``counts`` times. ``polarities`` holds the label each voter votes for.

    ``labels`` is NaN for unlabelled rows. Their total weight is capped at that of the labelled rows,
    if there are any, to keep the two latent classes aligned with the labels.
    """
    labelled = ~np.isnan(labels)
    unlabelled_weight = (
        min(counts[labelled].sum() / max(counts[~labelled].sum(), 1), 1)
        if labelled.any()
        else 1
    )
    weights = counts * np.where(labelled, 1, unlabelled_weight)
    priors = np.where(
        polarities[:, None] == [0, 1], PRIOR_RATES["right"], PRIOR_RATES["wrong"]
    )
    model = _estimate_parameters(
        votes[labelled], weights[labelled], labels[labelled], priors, polarities
    )
    probs = model.posterior(votes)
    for _ in range(MAX_STEPS):
        model = _estimate_parameters(
            votes, weights, np.where(labelled, labels, probs), priors, polarities
        )
        prev_probs, probs = probs, model.posterior(votes)
        if np.allclose(probs, prev_probs, rtol=0, atol=TOLERANCE):
            break
    return model


def _estimate_parameters(
    votes: np.ndarray,
    weights: np.ndarray,
    probs: np.ndarray,
    priors: np.ndarray,
    polarities: np.ndarray,
) -> LabelModel:
    """Run the M-step with hierarchical smoothing, given each row's probability of label 1 in ``probs``."""
    mass = weights[:, None] * np.column_stack([1 - probs, probs])
    totals = mass.sum(axis=0)
    vote_counts = votes.T @ mass + priors
    parents = _build_dependency_tree(votes, mass)
    parent_states = np.eye(2)[_parent_votes(votes, parents)]
    parent_counts = np.einsum("rl,rvp->vlp", mass, parent_states)
    rates = (
        np.einsum("rl,rv,rvp->vlp", mass, votes, parent_states)
        + (vote_counts / (totals + 1))[:, :, None]
    ) / (parent_counts + 1)
    accuracies = vote_counts[np.arange(len(polarities)), polarities] / vote_counts.sum(
        axis=1
    )
    return LabelModel(
        (totals[1] + PRIOR_BALANCE) / (totals.sum() + 1),
        parents,
        rates.clip(1e-6, 1 - 1e-6),
        accuracies,
    )


def _build_dependency_tree(votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the spanning tree that maximises mutual information given the label."""
    states = np.eye(2)[votes]
    joint = np.einsum("rl,rai,rbj->labij", mass, states, states, optimize=True) + 1e-9
    independent = (
        joint.sum(3, keepdims=True)
        * joint.sum(4, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum((0, 3, 4))
    parents = np.full(votes.shape[1], -1)
    in_tree = np.arange(votes.shape[1]) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
