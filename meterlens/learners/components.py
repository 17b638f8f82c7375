"""Principal component analysis (PCA)."""

from typing import NamedTuple

import numpy as np

from meterlens.learners.passes import (
    Fit,
    AggregationPass,
    Points,
    fit_locally,
    max_abs_value,
    safe_scale_factor,
)

N_COMPONENTS = 10


class PrincipalComponents(NamedTuple):
    """A fitted PCA model: all explained variances (descending), their ratios, and the leading axes as columns."""

    n_rows: int
    variances: np.ndarray
    shares: np.ndarray
    axes: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Project without centring, as in MLlib. Unlike `matmul`, `einsum` gives identical results for equal rows."""
        return np.einsum("ij,jk->ik", x, self.axes)


def fit() -> Fit[PrincipalComponents]:
    """Fit PCA from the sample covariance of all rows."""
    unit = safe_scale_factor((yield from max_abs_value()))

    def build_moments_pass(origin: np.ndarray | float) -> AggregationPass:
        def compute_gram_matrix(points: Points) -> np.ndarray:
            shifted = np.column_stack(
                [np.ones(len(points.x)), points.x / unit - origin]
            )
            return shifted.T @ shifted

        return AggregationPass(compute_gram_matrix)

    # Shift by the smallest-magnitude row to keep the sums small and avoid cancellation when subtracting the mean.
    (min_row,) = yield AggregationPass(_min_magnitude_row, keeps_least=True)
    gram = yield build_moments_pass(min_row[1:] / unit)
    n_rows = int(gram[0, 0])
    sums = gram[0, 1:]
    products = gram[1:, 1:]
    variances, axes = np.linalg.eigh(
        (products - np.outer(sums / n_rows, sums)) / max(n_rows - 1, 1)
    )
    variances = variances[::-1].clip(min=0)
    top_axes = axes[:, ::-1][:, :N_COMPONENTS]
    # Eigenvector signs are arbitrary. Make the largest loading positive so that results are reproducible.
    signs = np.where(top_axes.max(axis=0) >= -top_axes.min(axis=0), 1.0, -1.0)
    with np.errstate(over="ignore", invalid="ignore"):
        return PrincipalComponents(
            n_rows,
            variances * unit * unit,
            variances / variances.sum(),
            top_axes * signs,
        )


def project(x: np.ndarray) -> np.ndarray:
    """Fit PCA on `x` and project it onto the leading components."""
    return fit_locally(fit(), Points(x)).project(x)


def _min_magnitude_row(points: Points) -> np.ndarray:
    magnitudes = np.abs(points.x).max(axis=1)
    return np.append(magnitudes.min(), points.x[magnitudes.argmin()])[None]
