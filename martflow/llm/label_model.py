"""Generative label model that estimates labeling function (LF) accuracies without ground truth."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Additive smoothing pseudo-count, which keeps probability estimates away from exactly 0 or 1.
_SMOOTHING = 0.1
_PRIOR_UNCERTAINTY = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Model whether each LF fires or abstains, given the latent class and at most one other LF.

    Dependencies form a Chow-Liu forest over the LFs' class-conditional mutual information, so that
    correlated LFs are not counted as independent evidence.
    """

    prior: float
    # Index of each LF's parent in the dependency forest. A root is its own parent.
    parents: np.ndarray
    # Expected row counts, indexed by (class, LF i, vote of i, LF j, vote of j).
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        row_counts: np.ndarray,
        guess: np.ndarray,
        known: np.ndarray,
        iterations: int = 100,
    ) -> LabelModel:
        """Fit by expectation-maximisation on the patterns in ``votes``, weighted by ``row_counts``.

        ``guess`` is the initial probability of class 1, and is held fixed where ``known`` is true.
        """
        one_hot_votes = np.stack([1 - votes, votes], axis=2).reshape(
            len(votes), 2 * votes.shape[1]
        )
        shape = (2, *(votes.shape[1], 2) * 2)
        # Clip the initial probabilities, because EM cannot move them away from exactly 0 or 1.
        probs = np.where(
            known, guess, np.clip(guess, _PRIOR_UNCERTAINTY, 1 - _PRIOR_UNCERTAINTY)
        )
        # Until the classes separate, any two accurate LFs look dependent. Anneal the minimum gain
        # for a dependency from a high value down to the BIC penalty for its two parameters.
        for min_gain in np.geomspace(
            row_counts.sum() + 2, np.log(row_counts.sum() + 2), iterations
        ):
            weights = np.stack([1 - probs, probs]) * row_counts
            counts = np.array(
                [(one_hot_votes.T * weight) @ one_hot_votes for weight in weights]
            )
            counts = counts.reshape(shape) + _SMOOTHING
            prior = (weights[1].sum() + _SMOOTHING) / (
                row_counts.sum() + 2 * _SMOOTHING
            )
            model = cls(prior, _build_dependency_forest(counts, min_gain), counts)
            probs = np.where(known, guess, model.posterior(votes))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            table = self.counts[:, lf, :, parent, :]
            if parent == lf:
                table = table.sum(axis=2, keepdims=True).repeat(2, axis=2)
            table = table / table.sum(axis=1, keepdims=True)
            likelihood = table[:, votes[:, lf], votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the fraction of class 1 among the rows on which it fires."""
        fire_counts = np.einsum("cvv->cv", self.counts[:, :, 1, :, 1])
        return fire_counts[1] / fire_counts.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the class."""
        totals = self.counts.sum(axis=(2, 4))
        fired_i = self.counts[:, :, 1].sum(axis=3)
        fired_j = self.counts[..., 1].sum(axis=2)
        covariance = (self.counts[:, :, 1, :, 1] - fired_i * fired_j / totals).sum(
            axis=0
        )
        std_product = np.sqrt(
            (fired_i - fired_i**2 / totals).sum(axis=0)
            * (fired_j - fired_j**2 / totals).sum(axis=0)
        )
        return covariance / std_product


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_dependency_forest(counts: np.ndarray, min_gain: float) -> np.ndarray:
    """Run Prim's algorithm on the dependencies whose log-likelihood gain exceeds ``min_gain``."""
    expected = counts.sum(axis=2, keepdims=True) * counts.sum(axis=4, keepdims=True)
    expected /= counts.sum(axis=(2, 4), keepdims=True)
    gain = (counts * np.log(counts / expected)).sum(axis=(0, 2, 4))
    parents = np.arange(len(gain))
    best_gain = np.full(len(gain), min_gain)
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[lf] = False
        improved = unvisited & (gain[lf] > best_gain)
        parents[improved], best_gain[improved] = lf, gain[lf, improved]
    return parents
