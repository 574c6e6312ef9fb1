"""Logistic regression on a bounded sample of labelled rows, used as the final stage of both classifiers."""

from collections.abc import Sequence

import numpy as np

# A sparse feature column: the indices of its nonzero rows and the corresponding values.
Feature = tuple[np.ndarray | slice, np.ndarray]

_FULL_SWEEP_EVERY = 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def base_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the log odds of label 1, with pseudocounts (0.5 for label 1, 1 for label 0) so empty input favours 0."""
    return float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 1)))


def fit(
    features: Sequence[Feature],
    labels: np.ndarray,
    weights: np.ndarray,
    l1: float,
    l2: float,
    least: float = -np.inf,
    sweeps: int = 100,
    tolerance: float = 1e-3,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise the weighted log loss plus an elastic-net penalty.

    ``least`` is a lower bound on the coefficients. Uses coordinate descent with Newton steps, clipped to change a row's
    log odds by at most 1 so that each step reduces the loss. Stops after ``sweeps`` iterations, or once every step of a
    full sweep changes the log odds by less than ``tolerance``. If either label is missing, only the base rate is fitted.
    """
    if len(np.unique(labels)) < 2:
        return base_log_odds(labels, weights), np.zeros(len(features))
    features = [(slice(None), np.ones(len(labels))), *features]
    max_abs = [np.abs(values).max(initial=1e-9) for _, values in features]
    coefficients = np.zeros(len(features))
    coefficients[0] = base_log_odds(labels, weights)
    margins = np.full(len(labels), coefficients[0])

    def update_coordinate(idx: int) -> float:
        (rows, values), current = features[idx], coefficients[idx]
        lasso, ridge, lower_bound = (l1, l2, least) if idx else (0.0, 1e-9, -np.inf)
        probabilities = sigmoid(margins[rows])
        weighted_values = weights[rows] * values
        hessian = (weighted_values * values) @ (probabilities * (1 - probabilities))
        linear_term = hessian * current - weighted_values @ (
            probabilities - labels[rows]
        )
        target = max(
            np.sign(linear_term) * max(abs(linear_term) - lasso, 0) / (hessian + ridge),
            lower_bound,
        )
        step = min(max(target - current, -1 / max_abs[idx]), 1 / max_abs[idx])
        coefficients[idx] += step
        margins[rows] += step * values
        return abs(step) * max_abs[idx]

    for sweep in range(sweeps):
        if sweep % _FULL_SWEEP_EVERY:
            for idx in np.flatnonzero(coefficients):
                update_coordinate(idx)
        elif max(map(update_coordinate, range(len(features)))) < tolerance:
            break
    return float(coefficients[0]), coefficients[1:]
