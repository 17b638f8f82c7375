"""A feed-forward network with sigmoid hidden layers and a softmax output, trained by L-BFGS."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from meterlens.learners.descent import minimise
from meterlens.learners.passes import safe_scale_factor

# Training uses float32, where squaring values much larger than 2**_SAFE_EXPONENT overflows.
_SAFE_EXPONENT = 50


class Network(NamedTuple):
    """The weights and biases of each layer."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    def forward(self, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Run a forward pass and return each layer's input and the log-odds of tampering."""
        *hidden_layers, (out_weights, out_biases) = self.layers
        activations = [x]
        for weights, biases in hidden_layers:
            activations.append(_sigmoid(activations[-1].dot(weights) + biases))
        logits = activations[-1].dot(out_weights) + out_biases
        return activations, logits[:, 1] - logits[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(_rescale_large_rows(x))[1])

    def numbers(self) -> np.ndarray:
        """Flatten all parameters into one array, from which `from_numbers` can rebuild the network."""
        return np.concatenate(
            [np.vstack(layer).ravel() for layer in self.layers], dtype=float
        )

    @classmethod
    def from_numbers(
        cls, params: np.ndarray, n_inputs: int, hidden_sizes: Sequence[int]
    ) -> "Network":
        return _unflatten_parameters(params, _layer_shapes(n_inputs, hidden_sizes))


def fit_network(
    x: np.ndarray, y: np.ndarray, hidden_sizes: Sequence[int], seed: int
) -> Network:
    """Train a network by minimising cross-entropy loss from randomly initialised weights."""
    x, y = _rescale_large_rows(x).astype(np.float32), y.astype(np.float32)
    shapes = _layer_shapes(x.shape[1], hidden_sizes)
    rng = np.random.default_rng(seed)
    initial_weights = [
        rng.uniform(-2.4, 2.4, rows * columns) / (rows - 1) ** 0.5
        for rows, columns in shapes
    ]
    params = np.concatenate(initial_weights, dtype=np.float32)
    gradient = np.empty_like(params)
    network = _unflatten_parameters(params, shapes)
    grad_views = _unflatten_parameters(gradient, shapes)
    logit_grad_scale = np.array([-1, 1], dtype=np.float32) / len(x)

    def compute_loss_and_gradient(new_params: np.ndarray) -> tuple[float, np.ndarray]:
        params[:] = new_params
        activations, log_odds = network.forward(x)
        delta = (_sigmoid(log_odds) - y)[:, None] * logit_grad_scale
        for index in reversed(range(len(activations))):
            layer_input, (weight_grads, bias_grads) = (
                activations[index],
                grad_views.layers[index],
            )
            layer_input.T.dot(delta, out=weight_grads)
            delta.sum(axis=0, out=bias_grads)
            if index:
                delta = (
                    delta.dot(network.layers[index][0].T)
                    * layer_input
                    * (1.0 - layer_input)
                )
        return (
            float((np.logaddexp(0.0, log_odds) - y * log_odds).sum()) / len(x),
            gradient.copy(),
        )

    return _unflatten_parameters(
        minimise(compute_loss_and_gradient, params.copy()), shapes
    )


def _layer_shapes(n_inputs: int, hidden_sizes: Sequence[int]) -> list[tuple[int, int]]:
    return [(n_in + 1, n_out) for n_in, n_out in pairwise([n_inputs, *hidden_sizes, 2])]


def _rescale_large_rows(x: np.ndarray) -> np.ndarray:
    """Scale down rows that could overflow. Direction is preserved, so they saturate the first layer the same way."""
    return x / safe_scale_factor(np.abs(x).max(axis=1, keepdims=True), _SAFE_EXPONENT)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _unflatten_parameters(
    params: np.ndarray, shapes: Sequence[tuple[int, int]]
) -> Network:
    """Split a flat parameter array into per-layer views without copying. The last row of each layer holds the biases."""
    flat_layers = np.split(
        params, np.cumsum([rows * columns for rows, columns in shapes])
    )
    return Network(
        [(layer[:-1], layer[-1]) for layer in map(np.reshape, flat_layers, shapes)]
    )
