"""Logistic regression for small, dense feature matrices built from bounded training samples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the total negative log-likelihood of 0/1 labels."""
    return float(np.logaddexp(0, np.where(labels == 1, -logits, logits)).sum())


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise the log loss plus ``penalty / 2`` times their squared L2 distance from ``prior``.

    Uses Newton's method with step halving. With no training rows, returns the prior, which defaults to zero.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        return (
            log_loss(features @ weights, labels)
            + penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while np.abs(step).max() > 1e-7 and compute_loss(weights - step) > current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        weights -= step
    return weights
