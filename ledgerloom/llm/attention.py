"""A small causal self-attention language model in NumPy.

Each position attends to itself and earlier positions in its window, using content scores and a learned relative
position bias. The attention output is added to the input embedding, and a `TreeSoftmax` predicts the next token.
With a single head, the query and key projections only appear as a product, so they are fused into one matrix.
"""

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.parameters import Parameters, sum_gradients_by_row
from ledgerloom.llm.ragged import Ragged, ranges
from ledgerloom.llm.tree_softmax import SMALL_MATMUL_THRESHOLD, TreeSoftmax, to_odds

WIDTH = 16
CONTEXT = 16
_BATCH_TOKENS = 16_384
_SCORING_BATCH_TOKENS = 65_536
_FIRST_BATCH_WINDOWS = 8


class WindowBatch(NamedTuple):
    """A batch of context windows: right-shifted input tokens, flat indices of scored positions, and their targets."""

    inputs: np.ndarray
    counted: np.ndarray
    targets: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward activations for the positions in ``span``, cached for the backward pass."""

    span: slice
    embedded: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray


class WindowPlan:
    """Sliding windows of ``size`` tokens over documents, with each token scored in exactly one window.

    Except in a document's first window, the first ``overlap`` positions are context only. Documents must end with
    the EOS id, which also serves as BOS for the next one. A document's last window may extend past its end. This is
    safe because the extra positions are not scored, and the causal mask hides them from those that are.
    """

    def __init__(self, documents: Ragged, size: int, overlap: int):
        stride = size - overlap
        window_counts = -(-(documents.lengths - overlap).clip(min=1) // stride)
        window_indices = ranges(0, window_counts)
        self._starts = (
            documents.offsets[:-1].repeat(window_counts) + window_indices * stride
        )
        self._counted_from = np.where(window_indices > 0, overlap, 0)
        self._counted_to = (
            documents.offsets[1:].repeat(window_counts) - self._starts
        ).clip(max=size)
        stream = np.concatenate(
            [
                documents.values[-1:],
                documents.values,
                np.zeros(size, documents.values.dtype),
            ]
        )
        self._size = size
        self._views = sliding_window_view(stream, size)

    def __len__(self) -> int:
        return len(self._starts)

    def batch(self, indices: np.ndarray | slice) -> WindowBatch:
        starts = self._starts[indices]
        scored_from = self._counted_from[indices]
        scored = ranges(
            np.arange(len(starts)) * self._size + scored_from,
            self._counted_to[indices] - scored_from,
        )
        return WindowBatch(
            self._views[starts], scored, self._views[starts + 1].take(scored)
        )


class AttentionModel:
    """Predicts each token from up to ``context`` preceding tokens. Initialised to the unigram model of ``counts``."""

    def __init__(
        self,
        counts: np.ndarray,
        width: int = WIDTH,
        context: int = CONTEXT,
        dtype: np.dtype = np.float32,
    ):
        self.width, self.context = width, context
        self._softmax = TreeSoftmax(counts)
        self._distances = np.subtract.outer(np.arange(context), np.arange(context))
        # The last feature is constant, so the last weight of each branch acts as its bias.
        num_nodes, num_branches = self._softmax.log_priors.shape
        output_weights = np.zeros((num_nodes, width, num_branches))
        output_weights[:, -1] = self._softmax.log_priors
        rng = np.random.default_rng(0)
        self.parameters = Parameters(
            learning_rate=0.2,
            dtype=dtype,
            embedding=rng.normal(0, 0.1, (len(counts), width)),
            query=rng.normal(0, 0.1, (width, width)),
            distance_bias=-1.5 * np.abs(np.arange(context) - 1.0) ** 0.5,
            value=rng.normal(0, 0.1, (width, width)),
            output=output_weights,
        )

    def token_log_probabilities(self, documents: Ragged) -> np.ndarray:
        """Return the log2 probability of each token, overlapping windows by a quarter to provide context."""
        return np.concatenate(
            list(
                self._scored_batches(
                    WindowPlan(documents, self.context, self.context // 4)
                )
            )
        )

    def fit(self, documents: Ragged, warm_up: bool) -> None:
        """Train for one epoch on shuffled windows. With ``warm_up``, the batch size starts small and ramps up."""
        plan = WindowPlan(documents, self.context, overlap=0)
        remaining = np.random.default_rng(0).permutation(len(plan))
        max_batch_size = max(_BATCH_TOKENS // self.context, 1)
        batch_size = _FIRST_BATCH_WINDOWS if warm_up else max_batch_size
        while len(remaining):
            self.learn(plan.batch(remaining[:batch_size]))
            remaining = remaining[batch_size:]
            batch_size = min(batch_size + 1, max_batch_size)

    def learn(self, windows: WindowBatch) -> None:
        """Take one gradient descent step on the mean cross-entropy of ``windows``."""
        for name, gradient, rows in self.gradients(windows):
            self.parameters.descend(name, gradient / len(windows.targets), rows)

    def gradients(
        self, windows: WindowBatch
    ) -> list[tuple[str, np.ndarray, np.ndarray | None]]:
        """Return each parameter's name, summed cross-entropy gradient and affected rows (None for all rows)."""
        parameters, flatten = self.parameters, self._flat
        features = np.empty((windows.inputs.size, self.width), parameters.state.dtype)
        caches = list(self._forward(windows.inputs, features))
        d_inputs, *d_output = self._softmax.gradients(
            parameters["output"], features, windows.counted, windows.targets
        )
        value_transposed = parameters["value"].T.copy()
        query_transposed = self._scaled_query().T.copy()
        d_value = d_query = d_position_bias = 0
        for span, embedded, queries, keys, attention, attention_output in reversed(
            caches
        ):
            d_embedded = d_inputs[span]
            d_embedded *= 1 - np.square(features[span])
            d_value += flatten(attention_output).T @ d_embedded
            d_attention_output = (d_embedded @ value_transposed).reshape(embedded.shape)
            d_embedded += flatten(attention.mT @ d_attention_output)

            d_attention_output *= math.log(2)
            d_logits = d_attention_output @ keys
            d_logits *= attention
            d_logits -= attention * self._spread_sums(d_logits)
            d_queries = flatten(d_logits @ embedded)
            d_position_bias += d_logits.sum(axis=0)
            d_query += flatten(embedded).T @ d_queries
            d_embedded += flatten(d_logits.mT @ queries)
            d_embedded += d_queries @ query_transposed
        return [
            ("output", *d_output),
            ("value", d_value, None),
            (
                "distance_bias",
                np.bincount(
                    self._distances.clip(min=0).ravel(), d_position_bias.ravel()
                ),
                None,
            ),
            ("query", d_query * self.width**-0.5, None),
            ("embedding", *sum_gradients_by_row(d_inputs, windows.inputs.ravel())),
        ]

    def _scored_batches(self, plan: WindowPlan) -> Iterator[np.ndarray]:
        batch_size = max(_SCORING_BATCH_TOKENS // self.context, 1)
        output_weights = self.parameters["output"]
        for start in range(0, len(plan), batch_size):
            inputs, scored, targets = plan.batch(slice(start, start + batch_size))
            features = np.empty((inputs.size, self.width), output_weights.dtype)
            deque(self._forward(inputs, features), maxlen=0)
            yield self._softmax.log_probabilities(
                output_weights, features, scored, targets
            )

    def _forward(
        self, inputs: np.ndarray, features: np.ndarray
    ) -> Iterator[_ForwardCache]:
        """Fill ``features`` in place, yielding the activations of each micro-batch of a few hundred windows."""
        embedding = self.parameters["embedding"]
        query = self._scaled_query()
        value = self.parameters["value"]
        causal_weights = np.tril(
            np.exp2(self.parameters["distance_bias"])[self._distances]
        )
        flatten = self._flat
        batch_size = max(SMALL_MATMUL_THRESHOLD // (self.context * value.size), 1)
        for start in range(0, len(inputs), batch_size):
            span = slice(start * self.context, (start + batch_size) * self.context)
            embedded = embedding.take(inputs[start : start + batch_size], axis=0)
            queries = (flatten(embedded) @ query).reshape(embedded.shape)
            # Matmul is three times as fast with a transposed copy as with a view.
            keys = embedded.mT.copy()
            attention = to_odds(queries @ keys)
            attention *= causal_weights
            attention /= self._spread_sums(attention)
            attention_output = attention @ embedded
            hidden = flatten(attention_output) @ value
            hidden += flatten(embedded)
            np.tanh(hidden, out=features[span])[:, -1] = 1
            yield _ForwardCache(
                span, embedded, queries, keys, attention, attention_output
            )

    def _spread_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over the last axis and repeat the result along it. Broadcasting is slower for such a short axis."""
        return (values.reshape(-1, self.context) @ np.ones_like(values[0])).reshape(
            values.shape
        )

    def _scaled_query(self) -> np.ndarray:
        return self.parameters["query"] * self.width**-0.5

    def _flat(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, self.width)
