"""Small linear models, fitted with numpy on rows that fit in memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

STEPS = 150


def _descend(
    x: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], bend: float, decay: float, tilt: float | np.ndarray = 0.0
) -> np.ndarray:
    """Accelerated gradient descent on mean loss + tilt . w + decay * |w|^2 / 2.

    ``slope`` gives the loss's derivative at the scores of all rows, ``bend``
    bounds its second derivative.
    """
    x = x.astype(np.float64, copy=False)
    step = 1 / (bend * float(np.mean(np.einsum("ij,ij->i", x, x))) + decay)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(STEPS):
        gradient = x.T @ slope(x @ ahead) / len(x) + decay * ahead + tilt
        moved = ahead - step * gradient
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights


def fit_svm(x: np.ndarray, positive: np.ndarray, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss."""
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    return _descend(x, lambda scores: -2 * share * sign * np.maximum(1 - sign * scores, 0), 2 * float(share.max()), decay)


def logistic_excess(scores: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """How far predicted chances lie above the labels: the slope of the logistic loss."""
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - likelihood


def fit_logistic(x: np.ndarray, likelihood: np.ndarray, decay: float = 1e-4, tilt: float | np.ndarray = 0.0) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1.

    ``tilt`` is added to the gradient everywhere. If it is the gradient over all
    rows less that over ``x``, both at weights fitted on ``x`` alone, the result
    is close to a fit on all rows.
    """
    return _descend(x, lambda scores: logistic_excess(scores, likelihood), 0.25, decay, tilt)


def class_chances(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the classes from their scores, row by row."""
    chances = np.exp(scores - scores.max(1, keepdims=True))
    return chances / chances.sum(1, keepdims=True)


def _spread(x: np.ndarray) -> float:
    """The largest eigenvalue of x'x / rows, by power iteration."""
    direction = np.abs(x).sum(0)
    for _ in range(20):
        direction = x.T @ (x @ (direction / np.linalg.norm(direction)))
    return float(np.linalg.norm(direction)) / len(x)


def fit_classes(x: np.ndarray, labels: np.ndarray, count: int, decay: float = 1e-6, steps: int = STEPS) -> np.ndarray:
    """Weights (features, classes) of a logistic regression with ``count`` classes."""
    wanted = np.eye(count, dtype=x.dtype)[labels]
    step = 1 / (0.6 * _spread(x) + decay)
    weights = ahead = np.zeros((x.shape[1], count), x.dtype)
    for k in range(steps):
        moved = ahead - x.dtype.type(step) * (x.T @ (class_chances(x @ ahead) - wanted) / len(x) + x.dtype.type(decay) * ahead)
        ahead = moved + x.dtype.type(k / (k + 3)) * (moved - weights)
        weights = moved
    return weights
