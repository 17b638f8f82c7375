"""Model fitting through aggregation passes, so that the same code runs in a single task or across a cluster.

A fit is a generator. It yields an `AggregationPass`, receives the aggregate over all rows, and finally returns its model.
"""

from collections.abc import Callable, Generator
from typing import NamedTuple, TypeVar

import numpy as np

# Sums of squares cannot overflow for values below 2**_SAFE_EXPONENT.
_SAFE_EXPONENT = 480


class Points(NamedTuple):
    """A batch of rows from one group, with a 64-bit hash per row as a deterministic source of randomness."""

    x: np.ndarray
    draws: np.ndarray | None = None


class AggregationPass(NamedTuple):
    """An aggregation that computes a partial result matrix from any batch of rows.

    Partial results are summed by default. With `keeps_least`, each output row is instead taken from the
    partial result with the smallest first value in that row.
    """

    summarise: Callable[[Points], np.ndarray]
    keeps_least: bool = False


# Unlike a `type` statement, a plain alias can be pickled with the task code.
T = TypeVar("T")
Fit = Generator[AggregationPass, np.ndarray, T]


def fit_locally(fit: Fit[T], points: Points) -> T:
    summary = None
    try:
        while True:
            summary = fit.send(summary).summarise(points)
    except StopIteration as stop:
        return stop.value


def safe_scale_factor(
    max_abs: float | np.ndarray, safe_exponent: int = _SAFE_EXPONENT
) -> np.ndarray:
    """Return a divisor that keeps squared values finite. It is 1 or a power of two, so scaling loses no precision."""
    return np.ldexp(1.0, np.maximum(np.frexp(max_abs)[1] - safe_exponent, 0))


def max_abs_value() -> Fit[float]:
    negated_max = yield AggregationPass(
        lambda points: -np.abs(points.x).max(keepdims=True), keeps_least=True
    )
    return -negated_max.item()
