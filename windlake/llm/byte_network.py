"""A small convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, 1D convolutions of several widths, global max pooling and a
softmax output. See Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014).
"""

from collections.abc import Sequence

import numpy as np

WINDOW_BYTES = 64
PADDING = b" "

_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.02

# All filters share one weight matrix; the trailing taps of narrower filters are masked to zero.
_ROW_TAP_INDEX = np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)
_TAP_MASK = _ROW_TAP_INDEX[:, None] < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)


class ByteNetwork:
    """A byte-level CNN classifier with its weights and forward and backward passes."""

    def __init__(self, num_classes: int, rng: np.random.Generator):
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = init_normal(0.5, 256, _EMBEDDING_SIZE)
        self.filters = init_normal(0.2, *_TAP_MASK.shape) * _TAP_MASK
        self.filter_bias = np.zeros(_TAP_MASK.shape[1], np.float32)
        self.output = init_normal(0.1, _TAP_MASK.shape[1], num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for a batch with one byte window per row."""
        feature_maps = self._convolve(_unfold_windows(windows))
        return self._classify(
            np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each array in `weights`."""
        patches = _unfold_windows(windows)
        batch_indices = np.arange(len(windows))
        feature_maps = self._convolve(patches)
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = self._classify(pooled)
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)

        # Max pooling backpropagates the gradient only to the bytes at each filter's argmax.
        max_patches = patches[feature_maps.argmax(axis=0), batch_indices[:, None]]
        embedded = self.embedding[max_patches].reshape(*pooled.shape, -1)
        grad_filters = np.einsum("wft,wf->tf", embedded, grad_pooled) * _TAP_MASK
        grad_per_byte = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_per_byte.T]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            pooled.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    passages_by_class: Sequence[Sequence[bytes]], steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random crops of each class's passages.

    Classes are sampled uniformly. Half of the crops are shorter than a window, so that the
    network also learns to classify inputs of only a word or two.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(passages_by_class), rng)
    first_moments = [np.zeros_like(weights) for weights in network.weights]
    second_moments = [np.zeros_like(weights) for weights in network.weights]
    for step in range(1, steps + 1):
        labels = rng.integers(len(passages_by_class), size=_TRAINING_BATCH_SIZE)
        draws = rng.random((_TRAINING_BATCH_SIZE, 3)).tolist()
        crops = b"".join(
            _crop_passage(passages_by_class[c], *draw)
            for c, draw in zip(labels, draws, strict=True)
        )
        gradients = network.gradients(to_byte_windows(crops), labels)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network.weights, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def to_byte_windows(text: bytes) -> np.ndarray:
    """Split text into rows of `WINDOW_BYTES` bytes, padding the last row."""
    padded = text + PADDING * (-len(text) % WINDOW_BYTES)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def _crop_passage(
    passages: Sequence[bytes], index_frac: float, length_frac: float, offset_frac: float
) -> bytes:
    passage = passages[int(index_frac * len(passages))]
    length = min(
        8 + int(length_frac * 2 * (WINDOW_BYTES - 8)), WINDOW_BYTES, len(passage)
    )
    start = int(offset_frac * (len(passage) - length + 1))
    return passage[start : start + length].ljust(WINDOW_BYTES, PADDING)


def _unfold_windows(windows: np.ndarray) -> np.ndarray:
    """Extract sliding byte patches of the maximum filter width, shaped (position, window, tap)."""
    padded = np.full(
        (len(windows), WINDOW_BYTES + _MAX_FILTER_WIDTH - 1), PADDING[0], np.intp
    )
    padded[:, :WINDOW_BYTES] = windows
    return np.lib.stride_tricks.sliding_window_view(
        padded, _MAX_FILTER_WIDTH, axis=1
    ).transpose(1, 0, 2)
