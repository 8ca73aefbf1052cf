"""Numerical optimization helpers for fitting the small models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, given its value and gradient."""
    x, history = x0, deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        if -np.vdot(gradient, step) <= 1e-9 * max(1.0, abs(value)):
            break
        while not (trial := objective(x + step))[0] <= value + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        grad_diff = trial[1] - gradient
        if np.vdot(step, grad_diff) > 0:
            history.append((step, grad_diff))
        x, (value, gradient) = x + step, trial
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def sum_rows_by(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by group id, equivalent to multiplying a sparse 0/1 matrix by a dense one."""
    sums = [np.bincount(group_ids, column, n_groups) for column in rows.T]
    return np.stack(sums, axis=1, dtype=np.float64)
