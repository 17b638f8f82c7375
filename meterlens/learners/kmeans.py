"""Euclidean k-means and silhouette scoring. Every step uses all rows and is independent of row order."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from meterlens.learners.passes import (
    Fit,
    AggregationPass,
    Points,
    max_abs_value,
    safe_scale_factor,
)

MAX_K = 7
MAX_ITERATIONS = 100
# A fit has converged when moving its centres to the cluster means would reduce the cost by less than this fraction.
TOLERANCE = 1e-6

_SEEDING_TRIALS = 4
_ROWS_PER_CHUNK = 512
# Floating-point sums depend on summation order, so costs within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


class Clustering(NamedTuple):
    """A fitted k-means model: centres, per-cluster row counts and sums of squared distances, and silhouette score."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    silhouette: float


class ClusterMoments(NamedTuple):
    """Per-cluster row count, mean, and mean squared distance from that mean."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


class _Assignment(NamedTuple):
    """The result of assigning each row to its nearest centre. `shifts` are the offsets from centres to cluster means."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    shifts: np.ndarray

    def savings(self) -> np.ndarray:
        return self.sizes * np.einsum("ij,ij->i", self.shifts, self.shifts)

    def moments(self) -> ClusterMoments:
        return ClusterMoments(
            self.sizes,
            self.centres + self.shifts,
            (self.costs - self.savings()).clip(min=0) / self.sizes,
        )


def sweep_k(seed: int, max_k: int = MAX_K) -> Fit[list[Clustering]]:
    """Fit one clustering for each k from 1 to `max_k`, capped at the number of distinct rows.

    All fits share each pass over the data. No cluster is empty: a fit stops before any step that would empty one.
    """
    unit = safe_scale_factor((yield from max_abs_value()))
    initial_centres = yield from _init_kmeans_plus_plus(max_k, seed, unit)
    fits = yield from _assign_clusters(
        [initial_centres[:k] for k in range(1, len(initial_centres) + 1)], unit
    )
    active_fits = fits
    for _ in range(MAX_ITERATIONS):
        if not (
            active_fits := [
                fit
                for fit in active_fits
                if fit.savings().sum() > TOLERANCE * fit.costs.sum()
            ]
        ):
            break
        updated_fits = yield from _assign_clusters(
            [fit.centres + fit.shifts for fit in active_fits], unit
        )
        active_fits = [fit for fit in updated_fits if fit.sizes.all()]
        for fit in active_fits:
            fits[len(fit.centres) - 1] = fit

    (silhouette_totals,) = yield AggregationPass(partial(_silhouette_sums, fits, unit))
    with np.errstate(over="ignore"):
        return [
            Clustering(
                fit.centres * unit,
                fit.sizes,
                fit.costs * unit * unit,
                float(total / fit.sizes.sum()),
            )
            for fit, total in zip(fits, silhouette_totals)
        ]


def select_best_clustering(clusterings: Iterable[Clustering]) -> Clustering | None:
    """Return the clustering with the highest silhouette score, or the first on ties. A single cluster scores 0."""
    return max(clusterings, key=lambda clustering: clustering.silhouette, default=None)


def fit_best_clustering(seed: int, max_k: int = MAX_K) -> Fit[Clustering]:
    return select_best_clustering((yield from sweep_k(seed, max_k)))


def run_lloyd(
    centres: np.ndarray, iterations: int
) -> Fit[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm and return the centres and last iteration's cluster sizes. Empty clusters keep their centre."""
    unit = safe_scale_factor(max((yield from max_abs_value()), np.abs(centres).max()))
    centres, sizes = centres / unit, np.zeros(len(centres), np.int64)
    for _ in range(iterations):
        (assignment,) = yield from _assign_clusters([centres], unit)
        centres = centres + assignment.shifts
        sizes = assignment.sizes
        # Use a tolerance because rounding error keeps the shifts from reaching exactly zero.
        if (np.abs(assignment.shifts) <= 1e-13 * np.abs(centres)).all():
            break
    return centres * unit, sizes


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centre. Chunking keeps the differences in the CPU cache."""
    chunks = (
        x[start : start + _ROWS_PER_CHUNK, None] - centres
        for start in range(0, len(x), _ROWS_PER_CHUNK)
    )
    return np.concatenate(
        [np.einsum("ijk,ijk->ij", offsets, offsets) for offsets in chunks]
    )


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    unit = safe_scale_factor(np.abs(centres).max())
    return squared_distances(x / unit, centres / unit).argmin(axis=1)


def silhouette_sum(
    x: np.ndarray, labels: np.ndarray, clusters: ClusterMoments
) -> float:
    """Sum the silhouette coefficients of a subset of rows. Singleton clusters and single-cluster models score 0.

    The mean squared distance to a cluster's members equals the squared distance to their mean plus their
    total variance, so no pairwise distances are needed.
    """
    if np.count_nonzero(clusters.sizes) < 2:
        return 0.0
    mean_sq_distances = squared_distances(x, clusters.means) + clusters.spreads
    is_member = labels[:, None] == np.arange(len(clusters.sizes))
    cluster_size = clusters.sizes[labels]
    intra_dist = (
        mean_sq_distances[is_member] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    inter_dist = np.where(
        is_member | (clusters.sizes == 0), np.inf, mean_sq_distances
    ).min(axis=1)
    mask = (cluster_size > 1) & (intra_dist != inter_dist)
    return float(
        (
            (inter_dist - intra_dist)[mask] / np.maximum(intra_dist, inter_dist)[mask]
        ).sum()
    )


def _silhouette_sums(
    fits: Sequence[_Assignment], unit: float, points: Points
) -> np.ndarray:
    x = points.x / unit
    return np.array(
        [
            [
                silhouette_sum(x, nearest_centre(x, fit.centres), fit.moments())
                for fit in fits
            ]
        ]
    )


def _assign_clusters(
    models: Sequence[np.ndarray], unit: float
) -> Fit[list[_Assignment]]:
    centres = np.concatenate(models)
    model_slices = [
        slice(end - len(model), end)
        for model, end in zip(models, accumulate(map(len, models)))
    ]

    def compute_cluster_totals(points: Points) -> np.ndarray:
        x = points.x / unit
        totals = np.empty((len(centres), centres.shape[1] + 2))
        distances = squared_distances(x, centres).T
        for sl in model_slices:
            labels = distances[sl].argmin(axis=0)
            is_member = labels == np.arange(sl.stop - sl.start)[:, None]
            totals[sl, 0], totals[sl, 1] = is_member.sum(axis=1), is_member @ distances[
                sl
            ].min(axis=0)
            totals[sl, 2:] = is_member @ (x - centres[sl][labels])
        return totals

    totals = yield AggregationPass(compute_cluster_totals)
    sizes = totals[:, 0].astype(np.int64)
    costs = totals[:, 1]
    shifts = totals[:, 2:] / np.maximum(sizes, 1)[:, None]
    return [
        _Assignment(centres[sl], sizes[sl], costs[sl], shifts[sl])
        for sl in model_slices
    ]


def _init_kmeans_plus_plus(n_centres: int, seed: int, unit: float) -> Fit[np.ndarray]:
    """Select up to `n_centres` distinct rows by greedy k-means++. Any prefix is also a good initialisation."""
    centres = []

    def min_squared_distances(x: np.ndarray) -> np.ndarray:
        return (
            squared_distances(x, np.array(centres)).min(axis=1)
            if centres
            else np.ones(len(x))
        )

    def sample_candidates(salts: np.ndarray, points: Points) -> np.ndarray:
        """Sample rows weighted by squared distance to the nearest centre, via the smallest exponential key at that rate."""
        x = points.x / unit
        with np.errstate(divide="ignore"):
            log_keys = np.log(-np.log(_hash_to_uniform(points.draws, salts))) - np.log(
                min_squared_distances(x)
            )
        return np.column_stack([log_keys.min(axis=1), x[log_keys.argmin(axis=1)]])

    def compute_candidate_costs(candidates: np.ndarray, points: Points) -> np.ndarray:
        x = points.x / unit
        return np.minimum(
            min_squared_distances(x)[:, None], squared_distances(x, candidates)
        ).sum(axis=0, keepdims=True)

    for salts in np.random.default_rng(seed).integers(
        2**64, size=(n_centres, _SEEDING_TRIALS, 1), dtype=np.uint64
    ):
        samples = yield AggregationPass(
            partial(sample_candidates, salts), keeps_least=True
        )
        if samples[0, 0] == np.inf:
            break
        candidates = samples[:, 1:]
        costs = (
            (yield AggregationPass(partial(compute_candidate_costs, candidates)))
            if centres
            else np.zeros(1)
        )
        centres.append(
            candidates[(costs <= costs.min() * (1 + _TIE_TOLERANCE)).argmax()]
        )
    return np.array(centres)


def _hash_to_uniform(row_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Map each salt and row hash to a uniform value in the open interval (0, 1), using the SplitMix64 multipliers."""
    bits = (row_hashes.view(np.uint64) ^ salts) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return ((bits >> np.uint64(12)) + 0.5) / 2**52
