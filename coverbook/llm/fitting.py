"""L-BFGS optimiser used to fit the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Find a local minimum with L-BFGS; ``objective`` returns the value and gradient at a point."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -(gradient @ step)) > _TOLERANCE * max(
            1.0, abs(value)
        ):
            next_value, next_gradient = objective(x + step)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if step @ (gradient_delta := next_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
