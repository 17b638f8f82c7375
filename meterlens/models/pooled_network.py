"""Train MLlib's multilayer perceptron on all input samples, computing the loss and gradient with NumPy.

The initial weights, loss function and optimiser steps match MLlib's. Training time is dominated by roughly
a hundred passes over the data, which NumPy runs faster on the executors than MLlib's own trainer does.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlens.learners import descent, wolfe
from meterlens.learners.network import Network
from meterlens.scaling.arrays import to_matrix
from meterlens.scaling.limits import choose_core_aligned_partition_count
from meterlens.storage import materialize

# MLlib averages its loss over stacks of this many rows (`blockSize`). A partition's last stack may be shorter.
_STACK_ROWS = 128
# Sized so that a block's activations fit in a core's CPU cache.
_BLOCK_ROWS = 8 * _STACK_ROWS

# Feature matrix and label vector for one block of rows.
_FeatureLabelBlock = tuple[np.ndarray, np.ndarray]


def fit_pooled_network(
    train_df: DataFrame, n_rows: int, hidden: Sequence[int], seed: int
) -> MultilayerPerceptronClassificationModel:
    """Minimise the cross-entropy of `true_label` given `features`. Each pass collects one gradient per partition."""
    spark = train_df.sparkSession
    blocks_df = train_df.select("features", "true_label").mapInArrow(
        _serialize_blocks, "x binary, y binary"
    )
    # Rebalance because every pass waits for its slowest task. Sort to fix the summation order for reproducibility.
    balanced_df = materialize(
        blocks_df.repartition(
            choose_core_aligned_partition_count(spark, n_rows)
        ).sortWithinPartitions("x", "y")
    )
    blocks_rdd = balanced_df.rdd.map(_deserialize_block)
    n_inputs = _deserialize_block(balanced_df.first())[0].shape[1]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        network = Network.from_numbers(weights, n_inputs, hidden)
        sums = sum(
            blocks_rdd.mapPartitions(
                lambda partition: [_sum_loss_and_gradient(network, partition)]
            ).collect()
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    # With maxIter=0, MLlib only initialises the weights or wraps the given ones, so a dummy row is enough.
    layers = [n_inputs, *hidden, 2]
    estimator = MultilayerPerceptronClassifier(
        featuresCol="vector", layers=layers, maxIter=0, seed=seed
    )
    dummy_df = (
        spark.range(0, 1, 1, 1)
        .toDF("label")
        .withColumn("vector", array_to_vector(lit([0.0] * n_inputs)))
    )
    initial_weights = estimator.fit(dummy_df).weights.toArray()
    try:
        blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        weights = wolfe.minimise(
            compute_loss_and_gradient,
            initial_weights,
            descent.MAX_ITERATIONS,
            descent.TOLERANCE,
        )
    finally:
        blocks_rdd.unpersist()
    return estimator.setInitialWeights(weights).fit(dummy_df)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield pa.record_batch(
            {"x": [block[:, :-1].tobytes()], "y": [block[:, -1].tobytes()]}
        )


def _deserialize_block(row: Sequence[bytes]) -> _FeatureLabelBlock:
    x, y = map(np.frombuffer, row)
    return x.reshape(len(y), -1), y


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's features and labels in blocks of full stacks, followed by the partial stack, if any."""
    remainder = []
    for batch in batches:
        rows = np.vstack(
            [
                *remainder,
                np.column_stack([to_matrix(batch["features"]), batch["true_label"]]),
            ],
            dtype=float,
        )
        *full_blocks, last_block = np.split(
            rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS)
        )
        remainder = np.split(
            last_block, [len(last_block) - len(last_block) % _STACK_ROWS]
        )
        yield from full_blocks
    yield from filter(len, remainder)


def _sum_loss_and_gradient(
    network: Network, blocks: Iterable[_FeatureLabelBlock]
) -> np.ndarray:
    """Return a flat array of the stack count, the sum of the per-stack mean losses and the gradient of that sum."""
    gradients = Network(
        [
            (np.zeros_like(weights), np.zeros_like(biases))
            for weights, biases in network.layers
        ]
    )
    *negated_hidden_layers, _ = (
        (-weights, -biases) for weights, biases in network.layers
    )
    out_weights, out_biases = network.layers[-1]
    n_stacks = loss = 0.0
    with np.errstate(over="ignore", invalid="ignore"):
        for x, y in blocks:
            activations = [x]
            for weights, biases in negated_hidden_layers:
                values = activations[-1].dot(weights)
                values += biases
                np.exp(values, out=values)
                values += 1.0
                activations.append(np.divide(1.0, values, out=values))
            logits = activations[-1].dot(out_weights) + out_biases
            log_odds, n_block_stacks = logits[:, 1] - logits[:, 0], math.ceil(
                len(y) / _STACK_ROWS
            )
            n_stacks += n_block_stacks
            loss += (
                n_block_stacks * np.logaddexp(0.0, log_odds * (1.0 - 2.0 * y)).mean()
            )
            residuals = (1.0 / (1.0 + np.exp(-log_odds)) - y) * (
                n_block_stacks / len(y)
            )
            delta, ones = np.column_stack([-residuals, residuals]), np.ones(len(y))
            for index in reversed(range(len(activations))):
                layer_input, (weight_grads, bias_grads) = (
                    activations[index],
                    gradients.layers[index],
                )
                weight_grads += layer_input.T.dot(delta)
                bias_grads += ones.dot(delta)
                if index:
                    delta = delta.dot(network.layers[index][0].T)
                    delta *= layer_input
                    delta *= np.subtract(1.0, layer_input, out=layer_input)
    return np.concatenate([[n_stacks, loss], gradients.numbers()])
