"""Logistic regression and score calibration on a bounded in-memory sample."""

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the log odds for each row of ``features``. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit the weights by Newton's method, with an L2 ``penalty`` centred on ``prior``.

    If there are no examples, returns the prior, which defaults to all zeros.
    """
    design = np.hstack([features, np.ones((len(features), 1))])
    prior = np.zeros(design.shape[1]) if prior is None else np.asarray(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + penalty * (weights - prior)
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(prior)), gradient
        )
        if step @ gradient < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def calibrate_weights(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Calibrate the weights on held-out examples using Platt scaling (Platt, 1999)."""
    scale, shift = fit(log_odds(weights, features)[:, None], labels, 4.0, prior=[1, 0])
    return np.append(scale * weights[:-1], scale * weights[-1] + shift)
