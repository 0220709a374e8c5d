"""Weak supervision from the votes of noisy labelers (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on counts of distinct vote and feature combinations. Spark aggregates these counts over
the full corpus, and the number of combinations is bounded by the labelers and features, not the corpus size.
"""

import numpy as np

# Weight of a labeler's prior reliability, as a pseudocount of votes.
_PRIOR_VOTES = 20

# Probability assigned to a candidate when every labeler abstains.
_UNSUPPORTED = 0.05

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, given votes of 1 (positive), -1 (negative) or 0 (abstain)."""
    return np.where(
        votes.any(axis=1),
        _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities))),
        _UNSUPPORTED,
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, using expectation-maximisation.

    Only rows with multiple votes are informative. Estimates are floored at chance level (0.5).
    """
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = priors
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = overlap_counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        updated = np.maximum(
            (expected_correct + _PRIOR_VOTES * priors)
            / (overlap_counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            break
        reliabilities = updated
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method, and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2 * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
