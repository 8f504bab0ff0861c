"""Logistic regression on a bounded sample, and probability calibration of model scores."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic function that maps model margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit the calibration on the margins of held-out rows.

        Targets use add-one smoothing to keep the slope finite. If either class is missing, the
        probability is constant at the smoothed positive rate, or 0.5 for empty input.
        """
        pos_weight = weights[labels == 1].sum()
        neg_weight = weights[labels == 0].sum()
        if not (pos_weight and neg_weight and margins.std()):
            return cls(0.0, float(np.log((pos_weight + 1) / (neg_weight + 1))))
        targets = np.where(
            labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
        )
        standardized = (margins - margins.mean()) / margins.std()
        rows = np.arange(len(margins))
        (slope,), intercept = fit_logistic(
            rows, 0 * rows, standardized, 1, targets, weights, 0.0
        )
        slope /= margins.std()
        return cls(float(slope), float(intercept - slope * margins.mean()))

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_features: int,
    targets: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized model on a sparse COO matrix and return (coefficients, intercept)."""
    normalized_weights = weights / weights.sum()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[:-1]
        margins = (
            np.bincount(rows, values * coefficients[columns], len(targets)) + params[-1]
        )
        errors = normalized_weights * (sigmoid(margins) - targets)
        loss = (
            normalized_weights * (np.logaddexp(0, margins) - targets * margins)
        ).sum()
        gradient = (
            np.bincount(columns, values * errors[rows], num_features)
            + l2_penalty * coefficients
        )
        l2_loss = l2_penalty * _dot(coefficients, coefficients) / 2
        return loss + l2_loss, np.append(gradient, errors.sum())

    params = _minimize(loss_and_gradient, np.zeros(num_features + 1))
    return params[:-1], float(params[-1])


def _minimize(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS until the gradient norm is within tolerance."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while _dot(gradient, gradient) > _TOLERANCE**2:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if _dot(step, grad_delta) <= 0:
            raise ArithmeticError("the logistic regression stalled before it converged")
        history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left, right))
