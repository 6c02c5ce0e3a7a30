"""Regularised logistic regression on a sample that fits in memory."""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of class 1, smoothed to stay finite for single-class or empty ``labels``."""
    positives = float(np.sum(labels))
    return float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
    lowest: float = -np.inf,
    n_iter: int = 1500,
) -> tuple[float, np.ndarray]:
    """Fit by accelerated proximal gradient descent (FISTA); return the intercept and weights of at least ``lowest``."""
    if not features.size or np.all(labels == labels[0]):
        return log_odds(labels), np.zeros(features.shape[1])
    unique_rows, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    sample_weights = counts / len(features)
    targets = unique_rows[:, -1]
    means = sample_weights @ unique_rows[:, :-1]
    design = np.column_stack([np.ones(len(unique_rows)), unique_rows[:, :-1] - means])
    step_size = 1 / (
        np.linalg.eigvalsh(design.T * sample_weights @ design)[-1] / 4 + l2
    )

    coefs = extrapolated = np.concatenate(
        [[log_odds(labels)], np.zeros(features.shape[1])]
    )
    for iteration in range(n_iter):
        updated = extrapolated - step_size * (
            sample_weights * (sigmoid(design @ extrapolated) - targets) @ design
        )
        thresholded = (
            np.sign(updated[1:])
            * np.maximum(np.abs(updated[1:]) - step_size * l1, 0)
            / (1 + step_size * l2)
        )
        updated[1:] = np.maximum(thresholded, lowest)
        coefs, extrapolated = updated, updated + iteration / (iteration + 3) * (
            updated - coefs
        )
    return float(coefs[0] - means @ coefs[1:]), coefs[1:]
