"""Logistic and ordinal regression on sparse features, fitted to a bounded sample."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 500
_MIN_GAP = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)


@dataclass(frozen=True)
class CumulativeLinkModel:
    """An ordinal regression model: ``P(label > k) = sigmoid(weights . x - thresholds[k])``.

    Thresholds are ascending and share one weight vector. With one threshold this is logistic regression; with
    none, every row has label 0.
    """

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(label > k)`` for each row and threshold ``k``."""
        return sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    lower_bounds: np.ndarray,
    l1: float,
    l2: float,
) -> CumulativeLinkModel:
    """Fit a cumulative link model by penalized maximum likelihood. ``labels`` must be consecutive integers from 0.

    ``sample_weight`` weights each row's loss, and ``lower_bounds`` gives each coefficient's minimum: 0 or negative
    infinity. The ``l2`` penalty applies to all coefficients, ``l1`` only to those constrained to be non-negative.
    """
    n_weights = len(lower_bounds)
    n_thresholds = int(labels.max(initial=0))
    if not n_thresholds:
        return CumulativeLinkModel(np.zeros(n_weights), np.zeros(0))
    l1_penalty = l1 * (lower_bounds >= 0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        cutpoints = np.concatenate([[-np.inf], np.cumsum(params[n_weights:]), [np.inf]])
        score = features.dot(weights)
        lower = cutpoints[labels] - score
        upper = cutpoints[labels + 1] - score
        width = -np.expm1(lower - upper)
        loss = sample_weight @ (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width)
        )
        grad_lower = sample_weight * (sigmoid(lower) + 1 / width - 1)
        grad_upper = -sample_weight * (sigmoid(-upper) + 1 / width - 1)
        grad_weights = np.bincount(
            features.columns,
            -(grad_lower + grad_upper)[features.rows] * features.values,
            n_weights,
        )
        grad_cutpoints = (
            np.bincount(labels, grad_lower, len(cutpoints))
            + np.bincount(labels + 1, grad_upper, len(cutpoints))
        )[1:-1]
        gradient = np.concatenate(
            [
                grad_weights + l1_penalty + l2 * weights,
                np.cumsum(grad_cutpoints[::-1])[::-1],
            ]
        )
        return loss + l1_penalty @ weights + l2 / 2 * weights @ weights, gradient

    # Parameterize thresholds as the first value plus gaps. A positive lower bound on the gaps keeps them ordered.
    initial_params = np.concatenate(
        [np.zeros(n_weights + 1), np.ones(n_thresholds - 1)]
    )
    solution = minimize(
        objective,
        initial_params,
        np.concatenate([lower_bounds, [-np.inf], np.full(n_thresholds - 1, _MIN_GAP)]),
    )
    return CumulativeLinkModel(solution[:n_weights], np.cumsum(solution[n_weights:]))


def minimize(
    objective: Callable[[np.ndarray], tuple], x: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimize a convex function with projected L-BFGS. ``objective`` must return its value and gradient."""
    value, gradient = objective(x)
    history: deque = deque(maxlen=10)
    for _ in range(MAX_STEPS):
        free_mask = (x > lower_bounds) | (gradient < 0)
        direction = -_apply_inverse_hessian(gradient * free_mask, history) * free_mask
        for step_size in 0.5 ** np.arange(40):
            new_x = np.maximum(x + step_size * direction, lower_bounds)
            new_value, new_gradient = objective(new_x)
            if new_value <= value + min(1e-4 * gradient @ (new_x - x), 0):
                break
        if value - new_value <= _TOLERANCE * abs(value):
            if not history:
                break
            history.clear()
            continue
        delta_x = new_x - x
        delta_grad = (new_gradient - gradient) * free_mask
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        x = new_x
        value = new_value
        gradient = new_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ gradient / (delta_x @ delta_grad))
        gradient = gradient - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    gradient = gradient * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        gradient = gradient + delta_x * (
            alphas.pop() - delta_grad @ gradient / (delta_x @ delta_grad)
        )
    return gradient
