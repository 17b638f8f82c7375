"""Decision tree, random forest and gradient-boosted tree learners that share one split search.

Labels are 0 (honest) or 1 (tampered). As in MLlib, candidate split thresholds are quantiles of each feature.

A single small tree is too little work to vectorise efficiently, so trees are grown in batches: either the
trees of one forest, or one tree for each of several training sets. Training sets are fitted independently.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

TREE_DEPTH = 5
MAX_BINS = 32
ENSEMBLE_SIZE = 20
BOOSTING_LEARNING_RATE = 0.1

N_LEAVES = 2**TREE_DEPTH
N_SPLITS = N_LEAVES - 1
_MIN_GAIN = 1e-12
# Limit on the total bootstrap rows in one batch of forest trees, which bounds task memory.
_MAX_BATCH_ROWS = 200_000


class Trees(NamedTuple):
    """Complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes to the right child when its `feature` exceeds `threshold`, so a node that does not split
    has an infinite threshold. Leaf values are scaled so that the ensemble's output is their sum.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int) -> "Trees":
        return cls(
            np.zeros((n_trees, N_SPLITS), dtype=np.int32),
            np.full((n_trees, N_SPLITS), np.inf),
            np.zeros((n_trees, N_LEAVES)),
        )

    def numbers(self) -> np.ndarray:
        """Flatten all parameters into one array, from which `from_numbers` can rebuild the trees."""
        return np.hstack(self).ravel()

    @classmethod
    def from_numbers(cls, params: np.ndarray) -> "Trees":
        feature, threshold, leaf = np.hsplit(
            params.reshape(-1, 2 * N_SPLITS + N_LEAVES), [N_SPLITS, 2 * N_SPLITS]
        )
        return cls(feature.astype(np.int32), threshold, leaf)

    def output(self, x: np.ndarray) -> np.ndarray:
        tree = np.arange(len(self.leaf))
        row = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), dtype=np.intp)
        for _ in range(TREE_DEPTH):
            node = (
                2 * node
                + 1
                + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return self.leaf[tree, node - N_SPLITS].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        # Round off floating-point summation error so that ties stay exact, including at the alarm threshold.
        return self.output(x).round(12)


class BoostedTrees(Trees):
    """Gradient-boosted trees whose output is half the log-odds of tampering."""

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.output(x))


def fit_decision_trees(
    xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]
) -> list[Trees]:
    """Fit one decision tree per training set."""
    bins, edges, set_ids = _bin_training_sets(xs)
    trees, _ = _grow_trees(bins, np.concatenate(ys), set_ids)
    return _stages_to_models(Trees, [trees], edges)


def fit_random_forest(x: np.ndarray, y: np.ndarray, seed: int) -> Trees:
    """Fit a random forest, with a bootstrap sample per tree and sqrt(n_features) candidate features per node."""
    rng = np.random.default_rng(seed)
    bins, edges = _bin_features(x)
    batches = []
    batch_size = max(_MAX_BATCH_ROWS // len(x), 1)
    for start in range(0, ENSEMBLE_SIZE, batch_size):
        n_trees = min(batch_size, ENSEMBLE_SIZE - start)
        sample_idx = rng.integers(len(x), size=n_trees * len(x))
        batches.append(
            _grow_trees(
                bins[sample_idx], y[sample_idx], np.arange(n_trees).repeat(len(x)), rng
            )[0]
        )
    forest = Trees(*map(np.concatenate, zip(*batches)))
    return _bins_to_thresholds(forest._replace(leaf=forest.leaf / ENSEMBLE_SIZE), edges)


def fit_boosted_trees(
    xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]
) -> list[BoostedTrees]:
    """Fit one gradient-boosted model per training set.

    The first tree fits the labels, and each later tree fits the negative gradient of the logistic loss.
    """
    bins, edges, set_ids = _bin_training_sets(xs)
    signed_labels = 2.0 * np.concatenate(ys) - 1.0
    first_stage, margin = _grow_trees(bins, signed_labels, set_ids)
    stages = [first_stage]
    while len(stages) < ENSEMBLE_SIZE:
        stage, fitted = _grow_trees(
            bins, 2.0 * (signed_labels - np.tanh(margin)), set_ids
        )
        stages.append(stage._replace(leaf=BOOSTING_LEARNING_RATE * stage.leaf))
        margin += BOOSTING_LEARNING_RATE * fitted
    return _stages_to_models(BoostedTrees, stages, edges)


def _bin_training_sets(
    xs: Sequence[np.ndarray],
) -> tuple[np.ndarray, Sequence[np.ndarray], np.ndarray]:
    """Bin each training set separately. Return the stacked bins, each set's bin edges and each row's set index."""
    bins, edges = zip(*map(_bin_features, xs))
    return np.concatenate(bins), edges, np.arange(len(xs)).repeat([len(x) for x in xs])


def _stages_to_models[T: Trees](
    model_cls: type[T], stages: Sequence[Trees], edges: Sequence[np.ndarray]
) -> list[T]:
    """Regroup stages, each with one tree per training set, into one model per set with one tree per stage."""
    features, thresholds, leaves = (np.stack(arrays, axis=1) for arrays in zip(*stages))
    return list(
        map(_bins_to_thresholds, map(model_cls, features, thresholds, leaves), edges)
    )


def _bin_features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantile bin of each value, and the upper bin edges of each feature."""
    sorted_x = np.sort(x, axis=0)
    ranks = np.unique(np.arange(MAX_BINS) * len(x) // MAX_BINS)[1:]
    edges = np.vstack(
        [sorted_x[ranks - 1] / 2 + sorted_x[ranks] / 2, np.full(x.shape[1], np.inf)]
    )
    return (x > edges[:, None]).sum(axis=0, dtype=np.uint8), edges


def _bins_to_thresholds[T: Trees](trees: T, edges: np.ndarray) -> T:
    """Convert split thresholds from bin indices to feature values."""
    last_left_bin = np.minimum(trees.threshold, len(edges) - 1).astype(np.intp)
    return trees._replace(threshold=edges[last_left_bin, trees.feature])


def _grow_trees(
    bins: np.ndarray,
    target: np.ndarray,
    tree_ids: np.ndarray,
    rng: np.random.Generator | None = None,
) -> tuple[Trees, np.ndarray]:
    """Grow regression trees level by level on binned features. Return the trees and each row's fitted value.

    `node` holds each row's node index within the current level, across all trees. `rows` lists the rows in
    active nodes (those that may still split), and `slot` maps each such row to a dense index of its node.
    """
    trees = Trees.unsplit(tree_ids[-1] + 1)
    node, rows = tree_ids.copy(), np.arange(len(bins))
    for level in range(TREE_DEPTH):
        # Splitting a pure node (all targets equal) gains nothing, so drop it and its rows from the search.
        residual = target[rows] - _group_means(node[rows], target[rows])[node[rows]]
        has_rows = np.bincount(node[rows]) > 0
        is_active = np.bincount(node[rows], residual * residual) > _MIN_GAIN
        rows, residual = rows[is_active[node[rows]]], residual[is_active[node[rows]]]
        slot = (is_active.cumsum() - 1)[node[rows]]

        # Send every row to the left child by default; the splits below move some to the right.
        node *= 2
        if not len(rows):
            continue
        if rng is None:
            splits = _find_best_splits(bins.take(rows, axis=0), residual, slot)
        else:
            random_keys = rng.random((has_rows.sum(), bins.shape[1]))[
                is_active[has_rows]
            ]
            splits = _find_best_splits_on_sampled_features(
                bins, rows, residual, slot, random_keys
            )

        tree, level_offset = np.divmod(is_active.nonzero()[0][splits.gains], 2**level)
        split_idx = tree, level_offset + 2**level - 1
        trees.feature[split_idx] = splits.feature[splits.gains]
        trees.threshold[split_idx] = splits.last_left_bin[splits.gains]
        rows = rows[splits.gains[slot]]
        slot = slot[splits.gains[slot]]
        node[rows] += bins[rows, splits.feature[slot]] > splits.last_left_bin[slot]
    leaf = _group_means(node, target, trees.leaf.size)
    return trees._replace(leaf=leaf.reshape(trees.leaf.shape)), leaf[node]


class _Splits(NamedTuple):
    """The best split of each active node. `gains` is a mask of the splits that exceed the minimum gain."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    gains: np.ndarray


def _find_best_splits(
    bins: np.ndarray, residual: np.ndarray, slot: np.ndarray
) -> _Splits:
    """Find each node's best split by variance reduction, which is equivalent to Gini impurity for 0/1 targets."""
    left_count, left_sum = _cumulative_histograms(bins, residual, slot)
    count_product = left_count * (left_count[-1] - left_count)
    gain = left_sum * left_sum * (count_product > 0) / np.maximum(count_product, 1)
    feature = gain.max(axis=0).argmax(axis=1)
    gain_by_bin = gain[:, np.arange(len(feature)), feature]
    return _Splits(
        feature, gain_by_bin.argmax(axis=0), gain_by_bin.max(axis=0) > _MIN_GAIN
    )


def _find_best_splits_on_sampled_features(
    bins: np.ndarray,
    rows: np.ndarray,
    residual: np.ndarray,
    slot: np.ndarray,
    random_keys: np.ndarray,
) -> _Splits:
    """Find each node's best split among the sqrt(n_features) features with the lowest random keys."""
    n_features = bins.shape[1]
    candidates = random_keys.argsort()[:, : int(np.ceil(n_features**0.5))]
    splits = _find_best_splits(
        bins.take(rows[:, None] * n_features + candidates[slot]), residual, slot
    )
    return splits._replace(
        feature=candidates[np.arange(len(candidates)), splits.feature]
    )


def _cumulative_histograms(
    bins: np.ndarray, residual: np.ndarray, slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and residual sums, cumulative over bins and indexed by (bin, node, feature)."""
    n_nodes = slot.max() + 1
    n_features = bins.shape[1]
    flat_idx = np.multiply(bins, n_nodes * n_features, dtype=np.intp)
    flat_idx += (
        np.arange(n_nodes * n_features).reshape(n_nodes, n_features).take(slot, axis=0)
    )
    histograms = np.empty((MAX_BINS, 2, n_nodes, n_features), dtype=np.float32)
    counts, sums = histograms[:, 0], histograms[:, 1]
    counts[:] = np.bincount(flat_idx.ravel(), None, counts.size).reshape(counts.shape)
    sums[:] = np.bincount(
        flat_idx.ravel(), residual.repeat(n_features), sums.size
    ).reshape(sums.shape)
    # This is several times faster than `cumsum` along the first axis.
    for previous, current in pairwise(histograms):
        current += previous
    return counts, sums


def _group_means(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups) / np.maximum(
        np.bincount(group_ids, None, n_groups), 1
    )
