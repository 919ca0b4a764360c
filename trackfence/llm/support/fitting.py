"""Newton's method for fitting small linear SVM and logistic regression models on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps each example's signed margin (label times score) to its loss and the loss's first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights, with the bias last."""

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        violation = np.maximum(0, 1 - margins)
        return violation**2, -2 * violation, 2.0 * (violation > 0)

    return _minimise_loss(features, signed_labels, squared_hinge, 1 / penalty)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.3
) -> np.ndarray:
    """Fit a logistic regression and return its weights, with the bias last."""

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.logaddexp(0, -margins),
            -sigmoid(-margins),
            sigmoid(margins) * sigmoid(-margins),
        )

    return _minimise_loss(features, np.where(labels, 1.0, -1.0), log_loss, ridge)


def _minimise_loss(
    features: np.ndarray, signed_labels: np.ndarray, loss_fn: Loss, ridge: float
) -> np.ndarray:
    """Run damped Newton steps until the improvement is negligible. Strong convexity guarantees convergence."""

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, slopes, curvatures = loss_fn(
            signed_labels
            * (features @ weights[:-1].astype(features.dtype) + weights[-1])
        )
        return (
            losses.sum() + ridge / 2 * weights @ weights,
            signed_labels * slopes,
            curvatures,
        )

    weights = np.zeros(features.shape[1] + 1)
    while True:
        objective, slopes, curvatures = evaluate(weights)
        hessian = ridge * np.eye(len(weights))
        active_rows = np.flatnonzero(curvatures)
        for rows in np.array_split(active_rows, len(active_rows) // 2048 + 1):
            scale = np.sqrt(curvatures[rows, None]).astype(features.dtype)
            scaled = np.hstack([features[rows] * scale, scale])
            hessian += scaled.T @ scaled
        gradient = (
            np.append(slopes.astype(features.dtype) @ features, slopes.sum())
            + ridge * weights
        )
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step > 1e-6 * objective
            and evaluate(weights - step)[0] > objective - gradient @ step / 4
        ):
            step /= 2
        if gradient @ step <= 1e-6 * objective:
            return weights
        weights -= step
