"""Estimate labeller reliability from agreement alone (Dawid and Skene, 1979).

Each document has a latent class, good or bad. Labellers are conditionally independent given the
class, each with its own probabilities of voting bad, abstaining or voting good. These
probabilities are fitted by expectation-maximisation.
"""

from typing import NamedTuple

import numpy as np

from pactmill.llm.labellers import ABSTAIN, BAD, GOOD

_VOTES = np.array([BAD, ABSTAIN, GOOD])

# Pseudocounts for votes on bad and good documents. This prior assumes every labeller is better
# than chance, which prevents label switching when there is little data.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.5], [0.1, 1.0, 1.4]])

_MAX_STEPS = 500
_TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """Bad/good class priors (``shares``) and likelihoods (``chances[class, labeller, vote]``)."""

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct vote patterns and their document counts."""
        one_hot = (patterns[:, :, None] == _VOTES).astype(float)
        # A single defect makes an otherwise clean text bad, so initialise from the bad votes.
        p_good = 0.25 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            weights = counts * np.stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("cp,plv->clv", weights, one_hot) + _PRIOR_VOTES[:, None, :]
            )
            sizes = weights.sum(axis=1) + 1
            model = cls(
                sizes / sizes.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes.

        Documents with no bad votes get probability 1. Without this constraint, the model would
        split a clean corpus by abstention pattern and classify its short documents as bad.
        """
        likelihoods = self.chances[:, np.arange(votes.shape[1]), votes - BAD]
        log_bad, log_good = np.log(self.shares)[:, None] + np.log(likelihoods).sum(
            axis=2
        )
        return np.where(
            (votes == BAD).any(axis=1),
            np.exp(log_good - np.logaddexp(log_bad, log_good)),
            1.0,
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad, joint_good = self.shares[:, None, None] * self.chances
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)
