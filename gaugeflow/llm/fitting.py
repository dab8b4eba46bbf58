"""Shared model training utilities: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 40


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` rows by row hash, so the result is independent of partitioning."""
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    # Without the filter, every partition would send `size` rows to the task applying the final limit.
    return (
        df.filter(sample_key * df.count() <= 2 * size).orderBy(sample_key).limit(size)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-values))


def softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS. The objective must return its value and gradient."""
    params, (value, gradient), history = (
        initial_params,
        objective(initial_params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
