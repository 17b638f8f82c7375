"""L-BFGS with MLlib's step sizes and convergence criteria, so that a fit follows the same iterates as in MLlib."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY, _RECENT_LOSSES, _TRIALS = 10, 20, 10
_SUFFICIENT_DECREASE = 1e-4
_SUFFICIENT_FLATTENING = 0.9
_MIN_GRADIENT, _MIN_STEP = 1e-8, 1e-10


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, x: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimise `objective` with L-BFGS, starting from `x`.

    A failed line search is retried once with steepest descent. If that also fails, the current point is returned.
    """
    loss, gradient = objective(x)
    history = deque(maxlen=_HISTORY)
    recent_losses = deque([np.inf], maxlen=_RECENT_LOSSES)
    min_progress = tolerance * loss
    with np.errstate(all="ignore"):
        for iteration in range(max_iterations):
            if max(recent_losses) - loss <= min_progress or np.linalg.norm(
                gradient
            ) <= max(tolerance * loss, _MIN_GRADIENT):
                break
            direction = _lbfgs_direction(gradient, history)
            step_size = 1.0 if iteration else 1.0 / np.linalg.norm(direction)
            step = _line_search(objective, x, direction, loss, gradient, step_size)
            if step is None and history:
                history.clear()
                direction = -gradient
                step = _line_search(objective, x, direction, loss, gradient, step_size)
            if step is None:
                break
            next_x = x + step.length * direction
            history.append((next_x - x, step.gradient - gradient))
            x, loss, gradient = next_x, step.loss, step.gradient
            recent_losses.append(loss)
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion (Nocedal and Wright, algorithm 7.4)."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x.dot(direction) / delta_x.dot(delta_grad))
        direction -= delta_grad * alphas[-1]
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x.dot(delta_grad) / delta_grad.dot(delta_grad)
    for delta_x, delta_grad in history:
        direction += delta_x * (
            alphas.pop() - delta_grad.dot(direction) / delta_x.dot(delta_grad)
        )
    return direction


def _line_search(
    objective: Objective,
    x: np.ndarray,
    direction: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    step_size: float,
) -> _LineSearchTrial | None:
    """Return a step that meets the strong Wolfe conditions, or None (Nocedal and Wright, algorithms 3.5 and 3.6)."""
    start = _LineSearchTrial(0.0, loss, gradient.dot(direction), gradient)
    low, high, trials_left = start, None, _TRIALS
    while trials_left and start.slope < 0 and np.isfinite(step_size):
        trials_left -= 1
        loss, gradient = objective(x + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient.dot(direction), gradient)
        was_unbracketed = high is None
        if was_unbracketed and not np.isfinite(loss):
            step_size /= 2
            continue
        if (
            not loss <= start.loss + _SUFFICIENT_DECREASE * step_size * start.slope
            or loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _SUFFICIENT_FLATTENING * abs(start.slope):
            return (
                trial
                if step_size * np.linalg.norm(start.gradient) >= _MIN_STEP
                else None
            )
        elif trial.slope * (1.0 if was_unbracketed else high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
        if high is None:
            step_size *= 1.5
        else:
            step_size = _cubic_interpolate(low, high)
            trials_left = _TRIALS if was_unbracketed else trials_left
    return None


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clipped to the middle 80% of their interval."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, width)
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step_size = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step_size, left.length + 0.1 * width, left.length + 0.9 * width)
