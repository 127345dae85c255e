"""L-BFGS minimization for smooth objectives with a few dozen parameters."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
