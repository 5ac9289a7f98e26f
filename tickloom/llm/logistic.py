"""Logistic regression on a bounded sample that fits in memory."""

import numpy as np

_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_strength: float,
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss, regularised towards ``prior``.

    The L2 penalty is ``l2_strength / 2`` times the squared distance from ``prior``, so the minimum
    is unique and equals ``prior`` if there are no rows. Uses Newton's method with a backtracking
    line search that halves each step until the loss decreases.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        penalty = l2_strength / 2 * np.sum((coefficients - prior) ** 2)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds) + penalty
        )

    coefficients = np.array(prior, float)
    while True:
        p = sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (p - targets)) + l2_strength * (
            coefficients - prior
        )
        hessian = (
            features.T * (sample_weights * p * (1 - p))
        ) @ features + l2_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while not compute_loss(coefficients - step) < current_loss:
            step /= 2
            if not np.abs(step).max() > _TOLERANCE:
                return coefficients
        coefficients -= step
