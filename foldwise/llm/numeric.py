"""Small dense numerical routines shared by the classifiers."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 30


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_calibration(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit a small L2-regularized logistic regression and return its coefficients and log loss."""
    weights = weights / weights.mean()
    coefficients = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    margins = features @ coefficients
    return coefficients, float(
        np.mean(weights * (np.logaddexp(0, margins) - labels * margins))
    )
