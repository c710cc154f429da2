"""A small convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_ID = 256  # pads a window past the end of its text; its embedding stays zero


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class ByteCnn:
    """Byte embeddings, filters of several widths, max pooling, ReLU and a softmax layer.

    All filters are columns of one kernel matrix, so a single matrix multiplication applies them
    all. Narrower filters are zero-padded, and ``taps`` is the mask of their trainable weights.
    """

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    taps: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> ByteCnn:
        """Create a randomly initialized network with ``num_filters`` filters of each width."""
        fan_in = np.repeat(widths, num_filters) * embedding_dim
        taps = np.arange(fan_in.max())[:, None] < fan_in
        embedding = np.vstack(
            [rng.normal(size=(PADDING_ID, embedding_dim)), np.zeros(embedding_dim)]
        )
        weights = (
            embedding,
            rng.normal(size=taps.shape) * taps / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            np.zeros((len(fan_in), num_classes)),
            np.zeros(num_classes),
        )
        return cls(*[values.astype(np.float32) for values in weights], taps)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and filter activations, indexed by position and window."""
        width = len(self.kernel) // self.embedding.shape[1]
        padded = np.pad(windows.T, ((0, width - 1), (0, 0)), constant_values=PADDING_ID)
        ngrams = sliding_window_view(padded, width, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.kernel))
        return ngrams, (patches @ self.kernel).reshape(*ngrams.shape[:2], -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``windows``."""
        _, activations = self._convolve(windows)
        features = np.maximum(activations.max(axis=0) + self.kernel_bias, 0)
        return _softmax(features @ self.output + self.output_bias)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        ngrams, activations = self._convolve(windows)
        row_indices = np.arange(len(windows))
        features = np.maximum(activations.max(axis=0) + self.kernel_bias, 0)
        logits_grad = _softmax(features @ self.output + self.output_bias)
        logits_grad[row_indices, labels] -= 1
        logits_grad /= len(windows)

        # Max pooling routes the gradient to only one position per window and filter.
        pooled_grad = (logits_grad @ self.output.T) * (features > 0)
        argmax_ngrams = ngrams[activations.argmax(axis=0), row_indices[:, None]]
        patches = self.embedding[argmax_ngrams].reshape(*pooled_grad.shape, -1)
        embedding_grad = np.zeros_like(self.embedding)
        np.add.at(
            embedding_grad,
            argmax_ngrams,
            (pooled_grad[..., None] * self.kernel.T).reshape(*argmax_ngrams.shape, -1),
        )
        embedding_grad[PADDING_ID] = 0
        return {
            "embedding": embedding_grad,
            "kernel": np.einsum("wf,wfi->if", pooled_grad, patches) * self.taps,
            "kernel_bias": pooled_grad.sum(axis=0),
            "output": features.T @ logits_grad,
            "output_bias": logits_grad.sum(axis=0),
        }

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step per learning rate, each on the next batch of windows and labels."""
        moments: dict[str, tuple] = {}
        for step, (lr, (windows, labels)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for name, gradient in self.gradients(windows, labels).items():
                exp_avg, exp_avg_sq = moments.get(name, (0, 0))
                exp_avg = 0.9 * exp_avg + 0.1 * gradient
                exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
                moments[name] = exp_avg, exp_avg_sq
                scale = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
                getattr(self, name)[...] -= lr * exp_avg / (1 - 0.9**step) / scale
