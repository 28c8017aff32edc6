"""Weak supervision: a generative label model and a linear classifier trained on its posteriors.

Each labeling function (LF) either votes for one fixed label or abstains. The model (based on Ratner et al., "Data
programming", 2016) conditions every LF on a latent label. LFs that agree more than the label explains are also linked
in a forest of the strongest dependencies (Chow and Liu, 1968), so correlated evidence is not double-counted.
The model is fitted by expectation-maximization (EM) on the corpus counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_STEPS = 60
NEWTON_STEPS = 30
PENALTY = 1.0

# Two LFs can be linked if their mutual information given the label exceeds this fraction of the smaller entropy.
# Weaker dependencies are added only after the fit converges; otherwise they would absorb the label's signal.
SHARED_ENTROPY_LEVELS = (0.5, 0.2, 0.05)

# Additive smoothing pseudocount, which prevents zero probabilities.
SMOOTHING = 0.05

NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """Generative model of LF votes. `polarity[j]` is the label LF j votes for, and `prior` is P(label = 1).

    `firing[y, j, p]` is the probability that LF j votes given label y and whether its `parent` voted (p = 1) or not.
    `accuracy[j]` is the probability that its vote is correct. `correlation` holds the LF correlations given the label.
    """

    polarity: np.ndarray
    prior: float
    parent: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarity: np.ndarray,
    ) -> LabelModel:
        """Fit the model on distinct vote patterns, given their `counts` and `labels` (NaN if unlabeled).

        Labeled rows get at least as much total weight as unlabeled rows, so a large corpus can't dominate them.
        """
        is_labeled = ~np.isnan(labels)
        votes = votes.astype(float)
        weights = counts * np.where(
            is_labeled,
            max(counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1), 1),
            1,
        )
        probs = np.where(is_labeled, labels, votes @ (2 * polarity - 1) > 0)
        for threshold in SHARED_ENTROPY_LEVELS:
            for _ in range(EM_STEPS):
                model = cls._estimate(
                    votes,
                    np.stack([(1 - probs) * weights, probs * weights]),
                    polarity,
                    threshold,
                )
                probs, prev_probs = (
                    np.where(is_labeled, labels, model.posterior(votes)),
                    probs,
                )
                if np.allclose(probs, prev_probs, atol=1e-4):
                    break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_probs = self.firing[
            :,
            np.arange(len(self.parent)),
            _parent_votes(votes, self.parent).astype(int),
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        polarity: np.ndarray,
        threshold: float,
    ) -> LabelModel:
        """Estimate the model parameters (M-step), where `weights[y, i]` is the weight of row i under label y."""
        totals = weights.sum(axis=1)
        vote_counts = weights @ votes
        n_ij = np.stack([(votes.T * weight) @ votes for weight in weights])
        n_i = vote_counts[:, :, None]
        n_j = vote_counts[:, None, :]
        total = totals[:, None, None]
        observed = (
            np.array([[total - n_i - n_j + n_ij, n_j - n_ij], [n_i - n_ij, n_ij]]).clip(
                0
            )
            + 1e-9
        )
        expected = (
            observed.sum(axis=0)
            * observed.sum(axis=1)[:, None]
            / observed.sum(axis=(0, 1))
        )
        parent = _build_dependency_forest(
            (observed * np.log(observed / expected)).sum(axis=(0, 1, 2)), threshold
        )

        # Smooth toward each LF's overall coverage, so an LF that never votes contributes no evidence.
        coverage = (vote_counts.sum(axis=0) + SMOOTHING) / (
            totals.sum() + 2 * SMOOTHING
        )
        masks = (1 - _parent_votes(votes, parent), _parent_votes(votes, parent))
        firing = [
            (weights @ (votes * mask) + SMOOTHING * coverage)
            / (weights @ mask + SMOOTHING)
            for mask in masks
        ]
        covariance = (observed - expected)[1, 1].sum(axis=0)
        std_dev = np.sqrt(np.diag(covariance).clip(1e-6))
        return cls(
            polarity,
            (totals[1] + SMOOTHING) / (totals.sum() + 2 * SMOOTHING),
            parent,
            np.stack(firing, axis=2).clip(1e-12, 1 - 1e-12),
            (vote_counts[polarity, np.arange(len(polarity))] + SMOOTHING)
            / (vote_counts.sum(axis=0) + 2 * SMOOTHING),
            covariance / np.outer(std_dev, std_dev),
        )


def fit_logistic(
    features: np.ndarray, counts: np.ndarray, targets: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit a count-weighted logistic regression on soft targets by Newton's method, L2-regularized toward `start`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + PENALTY / 2 * ((weights - start) ** 2).sum()
        )

    weights = start
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + PENALTY * (
            weights - start
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + PENALTY * np.eye(len(start))
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _parent_votes(votes: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return votes[:, parent] * (parent != NO_PARENT)


def _build_dependency_forest(mutual_info: np.ndarray, threshold: float) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest weighted by mutual information given the label."""
    entropy = np.diag(mutual_info)
    edge_weights = np.where(
        mutual_info > threshold * np.minimum.outer(entropy, entropy) + 1, mutual_info, 0
    )
    parent = np.full(len(entropy), NO_PARENT)
    max_weight = np.zeros(len(entropy))
    visited = np.zeros(len(entropy), bool)
    for _ in entropy:
        node = np.where(visited, -1, max_weight).argmax()
        visited[node] = True
        improved = ~visited & (edge_weights[node] > max_weight)
        parent[improved], max_weight[improved] = node, edge_weights[node, improved]
    return parent
