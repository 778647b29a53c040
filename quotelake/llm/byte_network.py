"""A small convolutional network that classifies fixed-length windows of bytes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter to be applied once at every byte offset.
STRIDE = 64
WINDOW_BYTES = STRIDE + MAX_FILTER_WIDTH - 1
PADDING = b" "

_BATCH_SIZE = 128
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """A byte-level CNN: embedding, filters of several widths, max pooling, ReLU and softmax.

    Filters are zero-padded to the maximum width, so one matrix multiplication applies them all.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``WINDOW_BYTES`` bytes."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        batch_idx = np.arange(len(windows))
        grad_logits[batch_idx, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        max_idx = feature_maps.argmax(axis=0)
        grad_filters = np.einsum(
            "bfk,bf->kf", patches[max_idx, batch_idx[:, None]], grad_pooled
        )
        argmax_bytes = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
            batch_idx[:, None], max_idx
        ].ravel()
        grad_per_byte = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(argmax_bytes, grad, 256) for grad in grad_per_byte.T], axis=1
        )
        grad_filters *= _width_mask(len(self.filter_bias))
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(data: bytes) -> np.ndarray:
    """Split ``data`` into overlapping rows of ``WINDOW_BYTES`` bytes, padding the last one."""
    num_windows = max(1, -(-len(data) // STRIDE))
    padded = data.ljust((num_windows - 1) * STRIDE + WINDOW_BYTES, PADDING)
    return np.ndarray(
        (num_windows, WINDOW_BYTES), np.uint8, padded, strides=(STRIDE, 1)
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = _init_network(
        rng, filters_per_width * len(FILTER_WIDTHS), int(labels.max()) + 1
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        sample_idx = rng.integers(len(windows), size=_BATCH_SIZE)
        # Truncate about a third of the windows to mimic the padded last window of each text.
        lengths = rng.integers(4, 3 * WINDOW_BYTES, size=(_BATCH_SIZE, 1))
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[sample_idx], PADDING[0]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        gradients = network.gradients(batch, labels[sample_idx])
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(
    rng: np.random.Generator, num_filters: int, num_classes: int
) -> ByteNetwork:
    mask = _width_mask(num_filters)
    weights = (
        rng.normal(size=(256, EMBEDDING_SIZE)) / 2,
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(size=(num_filters, num_classes)) / num_filters,
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def _width_mask(num_filters: int) -> np.ndarray:
    """Return a boolean mask of the weights that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
