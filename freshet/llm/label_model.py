"""Estimate the reliability of weak labelers from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

import numpy as np

from freshet.llm.logistic import sigmoid

# Prior pseudo-counts: 16 correct votes out of 20. Reliability is clipped so that no labeler is worse than chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 200


def fit_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes using expectation-maximisation.

    ``votes`` has one column per labeler with values 1, -1 or 0 (abstain). ``counts`` gives the candidates per row.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        positive_prob = posterior(votes, reliability)[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.allclose(updated, reliability, rtol=0, atol=1e-7):
            break
        reliability = updated
    return reliability


def posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, or 0 if all labelers abstain."""
    return sigmoid(votes @ np.log(reliability / (1 - reliability))) * votes.any(axis=1)
