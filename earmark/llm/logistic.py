"""Logistic regression on a few features, regularised toward prior weights when training data is scarce."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    pull: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit the MAP weights under a Gaussian prior with precision ``pull``, using damped Newton steps."""
    prior_mean = np.array(prior, float)
    features = np.reshape(features, (-1, len(prior_mean)))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            counts * (np.logaddexp(0, logits) - labels * logits)
        ) + pull / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + pull * (
            weights - prior_mean
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + pull * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
