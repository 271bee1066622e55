"""A byte-level CNN text classifier with multiple filter widths, max pooling and softmax (based on Kim, 2014)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from siltline.llm.kernels.arrays import flatten_bytes, ranges

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
PADDING = ord(" ")
# Small enough for a batch's feature maps to fit in the CPU cache.
BATCH_WINDOWS = 128


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level convolutional text classifier.

    Each filter bank has shape (width, 256, filters). With one-hot encoded bytes, convolution
    reduces to table lookups.
    """

    labels: tuple[str, ...]
    banks: tuple[np.ndarray, ...]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: Sequence[str],
        *,
        steps: int,
        filters: int,
        seed: int,
        learning_rate: float = 0.02,
    ) -> ByteConvNet:
        """Train on labelled windows with Adam. About a quarter of each batch is truncated so the model handles short texts."""
        rng = np.random.default_rng(seed)
        class_names, targets = np.unique(np.array(labels, object), return_inverse=True)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = tuple(init_weights(width, 256, filters) for width in FILTER_WIDTHS)
        model = cls(
            tuple(class_names),
            banks,
            init_weights(filters * len(banks), len(class_names)),
            init_weights(len(class_names)),
        )
        weights = [*model.banks, model.dense, model.bias]
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=BATCH_WINDOWS)
            lengths = rng.integers(4, 4 * WINDOW_BYTES, size=(BATCH_WINDOWS, 1))
            batch = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], PADDING
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, (first_moment, second_moment), grad in zip(
                weights, moments, model.gradients(batch, targets[batch_indices])
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def _feature_maps(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the feature map of each filter bank, with shape (position, window, filter)."""
        bytes_by_position = windows.T.astype(np.intp, order="C")
        for bank in self.banks:
            num_positions = WINDOW_BYTES - len(bank) + 1
            feature_map = bank[0].take(bytes_by_position[:num_positions], axis=0)
            for tap in range(1, len(bank)):
                feature_map += bank[tap].take(
                    bytes_by_position[tap : tap + num_positions], axis=0
                )
            yield feature_map

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.hstack(
            [feature_map.max(axis=0) for feature_map in self._feature_maps(windows)]
        )
        return _softmax(np.maximum(pooled, 0) @ self.dense + self.bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each filter bank, the dense layer and the bias."""
        feature_maps = list(self._feature_maps(windows))
        row_indices = np.arange(len(windows))
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits_grad = _softmax(hidden @ self.dense + self.bias)
        logits_grad[row_indices, targets] -= 1
        logits_grad /= len(windows)
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        pooled_grads = np.hsplit(
            logits_grad @ self.dense.T * (hidden > 0), len(feature_maps)
        )
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for tap, tap_grad in enumerate(bank_grad):
                np.add.at(
                    tap_grad,
                    (
                        windows[row_indices[:, None], max_positions + tap],
                        np.arange(max_positions.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*bank_grads, hidden.T @ logits_grad, logits_grad.sum(axis=0)]

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted ``label`` and its ``score`` for each text.

        The score is the label's length-weighted mean probability over windows covering the whole text.
        """
        data, offsets = flatten_bytes(texts)
        data = np.append(data, np.uint8(PADDING))
        # Windows overlap so that every filter is applied at every position. The first window starts with a padding byte.
        stride = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
        window_counts = np.diff(offsets) // stride + 1
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices]
            - 1
            + stride * ranges(np.zeros_like(window_counts), window_counts)
        )
        scores = np.zeros((len(texts), len(self.labels)))
        for batch_start in range(0, len(starts), BATCH_WINDOWS):
            batch_text_indices = text_indices[batch_start : batch_start + BATCH_WINDOWS]
            positions = starts[
                batch_start : batch_start + BATCH_WINDOWS, None
            ] + np.arange(WINDOW_BYTES)
            within_text = (positions >= offsets[batch_text_indices, None]) & (
                positions < offsets[batch_text_indices + 1, None]
            )
            window_weights = np.maximum(within_text.sum(axis=1, keepdims=True), 1)
            np.add.at(
                scores,
                batch_text_indices,
                window_weights
                * self.probabilities(data[np.where(within_text, positions, -1)]),
            )
        labels = pa.array(self.labels, pa.string()).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1) / scores.sum(axis=1)], ["label", "score"]
        )
