"""Optimization utilities for fitting this package's small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Find the minimizer of a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(np.vdot(delta_x, direction) / curvature)
            direction = direction - alphas[-1] * delta_grad
        if history:
            _, delta_grad, curvature = history[-1]
            direction = direction * curvature / np.vdot(delta_grad, delta_grad)
        for delta_x, delta_grad, curvature in history:
            direction = (
                direction
                + (alphas.pop() - np.vdot(delta_grad, direction) / curvature) * delta_x
            )

        for n_backtracks in range(50):
            step = direction / 2**n_backtracks
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * np.vdot(gradient, step):
                break
        curvature = np.vdot(step, next_gradient - gradient)
        if curvature <= 0 or value - next_value <= 1e-7 * abs(value):
            break
        history.append((step, next_gradient - gradient, curvature))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x
