"""Numerical utilities for fitting a linear model on a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from boardtape.llm.words import sum_segments

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return sum_segments(
            vector.take(self.columns) * self.values, self.bounds, np.float64
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.bounds)) * self.values,
            self.width,
        )

    def without_empty_columns(self) -> tuple["SparseRows", np.ndarray]:
        """Return the matrix with empty columns dropped, and the original indices of the remaining columns."""
        is_used = np.zeros(self.width, bool)
        is_used[self.columns] = True
        reindexed_columns = (np.cumsum(is_used) - 1)[self.columns]
        return SparseRows(
            self.bounds, reindexed_columns, self.values, int(is_used.sum())
        ), np.flatnonzero(is_used)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a positive objective that returns ``(loss, gradient)``, using L-BFGS.

    Stops when the total relative improvement over three iterations falls below ``tolerance``.
    """
    params = initial_params
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf, loss], maxlen=4)
    while gradient.any() and recent_losses[0] - loss > tolerance * loss:
        step = -_compute_lbfgs_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + 1e-4 * _deterministic_dot(gradient, step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        gradient_delta = next_gradient - gradient
        if (curvature := _deterministic_dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        params = params + step
        loss = next_loss
        gradient = next_gradient
        recent_losses.append(loss)
    return params


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_deterministic_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_deterministic_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _deterministic_dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - _deterministic_dot(gradient_delta, direction) / curvature
        ) * step
    return direction


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product that, unlike ``@``, gives the same result regardless of thread count."""
    return float(np.einsum("i,i", left, right))
