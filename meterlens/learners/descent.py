"""L-BFGS optimiser for smooth loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

_HISTORY = 10
_STEP_LENGTHS = [0.5**halvings for halvings in range(25)]
_SUFFICIENT_DECREASE = 1e-4
_MIN_CURVATURE = 1e-12


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search (Nocedal and Wright, algorithms 7.4 and 3.1)."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY)
    scale = 1.0
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step.dot(direction) / curvature)
            direction -= grad_diff * alphas[-1]
        direction *= scale
        for step, grad_diff, curvature in history:
            direction += step * (alphas.pop() - grad_diff.dot(direction) / curvature)
        for step_length in _STEP_LENGTHS:
            step = direction * step_length
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * gradient.dot(step):
                break
        else:
            break
        grad_diff = new_gradient - gradient
        if (curvature := step.dot(grad_diff)) > _MIN_CURVATURE:
            history.append((step, grad_diff, curvature))
            scale = curvature / grad_diff.dot(grad_diff)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if gradient.dot(gradient) < TOLERANCE**2:
            break
    return params
