"""L1-regularized (lasso) logistic regression on a small table of aggregated examples."""

import numpy as np

_TOLERANCE = 1e-6


def fit_lasso_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing mean log loss plus ``penalty`` times the L1 norm.

    Feature row ``i`` represents ``totals[i]`` examples, of which ``positives[i]`` are positive. Each
    step solves a quadratic approximation by coordinate descent, following Friedman, Hastie and
    Tibshirani (2010), and is halved until the loss does not increase. Fitting stops when the loss
    no longer improves. If feature columns are identical, only the first gets a weight.
    """
    first_indices = {
        column.tobytes(): i for i, column in reversed(list(enumerate(features.T)))
    }
    unique_cols = sorted(first_indices.values())
    weights = np.zeros(features.shape[1])
    intercept, weights[unique_cols] = _fit(
        features[:, unique_cols], positives, totals, penalty
    )
    return intercept, weights


def _fit(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    features = np.column_stack([np.ones(len(features)), features])
    penalties = np.append(0.0, np.full(features.shape[1] - 1, penalty))
    positives, totals = positives / totals.sum(), totals / totals.sum()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (totals * probs - positives)
        hessian = (
            features.T * totals * np.maximum(probs * (1 - probs), _TOLERANCE)
        ) @ features
        step = _minimize_quadratic(weights, gradient, hessian, penalties) - weights
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < _TOLERANCE:
            return float(weights[0]), weights[1:]
        weights = weights + step


def _minimize_quadratic(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run greedy coordinate descent, always updating the weight with the largest improvement."""
    weights = initial_weights.copy()
    diagonal = np.diag(hessian) + np.finfo(float).eps
    while True:
        rho = diagonal * weights - gradient
        deltas = (
            np.sign(rho) * np.maximum(np.abs(rho) - penalties, 0) / diagonal - weights
        )
        best = np.argmax(diagonal * deltas**2)
        if diagonal[best] * deltas[best] ** 2 < _TOLERANCE**2:
            return weights
        weights[best] += deltas[best]
        gradient = gradient + deltas[best] * hessian[best]
