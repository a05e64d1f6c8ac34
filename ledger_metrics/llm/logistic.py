"""Logistic regression for the small, dense problems in the final stage of the corpus models."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    prior: np.ndarray | float = 0.0,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit coefficients to target probabilities using Newton's method with step halving.

    Each row represents `sample_weight` examples. `ridge` is the L2 penalty that shrinks the
    coefficients toward `prior`, which is also the result when there are no rows.
    """
    coefficients = np.zeros(features.shape[1]) + prior

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = np.sum(
            sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds)
        )
        return log_loss + ridge / 2 * np.sum((candidate - prior) ** 2)

    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weight * (probs - targets)) + ridge * (
            coefficients - prior
        )
        hessian = (features.T * (sample_weight * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(coefficients)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
