"""A convolutional classifier for fixed-length byte windows.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014), using bytes instead of words: an
embedding layer, filters of several widths, max pooling over the window, and a softmax.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.parameters import Parameters, sum_gradients_by_row
from ledgerloom.llm.ragged import Ragged, ranges

# This byte never appears in valid UTF-8.
PADDING = 0xFF
_EMBEDDING_SIZE = 8
_MICRO_BATCH_SIZE = 32
_MAX_BATCH_WINDOWS = 8192


class ByteCnn:
    """Classifies each text into one of ``num_classes`` zero-indexed classes."""

    def __init__(
        self,
        num_classes: int,
        window: int = 128,
        widths: Sequence[int] = (2, 3, 4),
        filters_per_width: int = 16,
    ):
        self.classes = num_classes
        self.window = window
        self._reach = max(widths)
        # All filters share one matrix. Weights beyond a narrower filter's width are masked to zero.
        byte_offsets = np.arange(self._reach).repeat(_EMBEDDING_SIZE)
        self._within_width = byte_offsets[:, None] < np.repeat(
            widths, filters_per_width
        )
        fan_in, num_filters = self._within_width.shape
        rng = np.random.default_rng(0)
        self.parameters = Parameters(
            learning_rate=0.08,
            embedding=rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            filters=rng.normal(0, fan_in**-0.5, (fan_in, num_filters))
            * self._within_width,
            filter_bias=np.zeros(num_filters),
            output=rng.normal(0, 0.05, (num_filters, num_classes)),
            output_bias=np.zeros(num_classes),
        )

    def fit(
        self, texts: Ragged, labels: np.ndarray, steps: int, batch_size: int = 64
    ) -> None:
        """Train on random windows of non-empty ``texts``, truncating every other window to mimic the end of a text."""
        rng = np.random.default_rng(1)
        lengths = texts.lengths
        padded = self._padded(texts)
        for _ in range(steps):
            rows = rng.integers(len(texts), size=batch_size)
            crop_offsets = rng.integers(np.maximum(lengths[rows] - self.window, 0) + 1)
            valid_lengths = lengths[rows] - crop_offsets
            valid_lengths[::2] = np.minimum(
                valid_lengths[::2],
                rng.integers(4, self.window, len(valid_lengths[::2])),
            )
            self.learn(
                self._windows(
                    padded, texts.offsets[rows] + crop_offsets, valid_lengths
                ),
                labels[rows],
            )

    def predict(self, texts: Ragged) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted mean over all of its windows."""
        window_counts = -(-texts.lengths // self.window)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_indices] + ranges(0, window_counts) * self.window
        valid_lengths = texts.offsets[text_indices + 1] - starts
        totals = np.zeros((len(texts), self.classes))
        padded = self._padded(texts)
        for batch_start in range(0, len(starts), _MAX_BATCH_WINDOWS):
            batch_slice = slice(batch_start, batch_start + _MAX_BATCH_WINDOWS)
            windows = self._windows(
                padded, starts[batch_slice], valid_lengths[batch_slice]
            )
            micro_batches = np.split(
                windows, range(_MICRO_BATCH_SIZE, len(windows), _MICRO_BATCH_SIZE)
            )
            pooled = np.concatenate(
                [
                    self._convolve(self._ngrams(batch)).max(axis=0)
                    for batch in micro_batches
                ]
            )
            weights = np.minimum(valid_lengths[batch_slice], self.window)[:, None]
            np.add.at(
                totals, text_indices[batch_slice], self._classify(pooled)[1] * weights
            )
        return totals / np.maximum(texts.lengths, 1)[:, None]

    def learn(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Take one gradient descent step on mean cross-entropy. Only each filter's argmax n-gram gets a gradient."""
        parameters = self.parameters
        ngrams = self._ngrams(windows)
        rows = np.arange(len(windows))
        activations = self._convolve(ngrams)
        max_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        d_pooled = (d_logits @ parameters["output"].T) * (features > 0)
        embedded = parameters["embedding"][max_ngrams].reshape(*d_pooled.shape, -1)
        d_embedded = d_pooled[:, :, None] * parameters["filters"].T
        parameters.descend("output", features.T @ d_logits)
        parameters.descend("output_bias", d_logits.sum(axis=0))
        parameters.descend("filter_bias", d_pooled.sum(axis=0))
        parameters.descend(
            "filters", np.einsum("wfi,wf->if", embedded, d_pooled) * self._within_width
        )
        parameters.descend(
            "embedding",
            *sum_gradients_by_row(
                d_embedded.reshape(-1, _EMBEDDING_SIZE), max_ngrams.ravel()
            )
        )

    def _padded(self, texts: Ragged) -> np.ndarray:
        return np.concatenate(
            [texts.values, np.full(self.window + self._reach, PADDING, np.uint8)]
        )

    def _windows(
        self, padded: np.ndarray, starts: np.ndarray, valid_lengths: np.ndarray
    ) -> np.ndarray:
        """Extract padded windows, each overlapping the next by a few bytes so no n-gram is lost at the boundary."""
        size = self.window + self._reach - 1
        return np.where(
            np.arange(size) < valid_lengths[:, None],
            sliding_window_view(padded, size)[starts],
            PADDING,
        )

    def _ngrams(self, windows: np.ndarray) -> np.ndarray:
        """Return byte n-grams indexed by position and then by window, so that pooling reduces over whole rows."""
        return sliding_window_view(windows.T, self._reach, axis=0)

    def _convolve(self, ngrams: np.ndarray) -> np.ndarray:
        filters = self.parameters["filters"]
        embedded = (
            self.parameters["embedding"].take(ngrams, axis=0).reshape(-1, len(filters))
        )
        return (embedded @ filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.parameters["filter_bias"], 0)
        logits = features @ self.parameters["output"] + self.parameters["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
