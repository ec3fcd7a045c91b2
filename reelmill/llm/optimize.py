"""L-BFGS optimiser for the smooth, convex training losses of the small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, dim: int, steps: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Run L-BFGS from the zero vector on an objective that returns its loss and gradient."""
    params = np.zeros(dim)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    for _ in range(steps):
        direction = -_lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        grad_delta = new_gradient - gradient
        improvement = loss - new_loss
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(loss, 1):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / curvature) * step
    return direction
