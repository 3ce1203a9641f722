"""Trainable parameters and optimiser for small NumPy models."""

import numpy as np

from ledgerloom.llm.ragged import lengths_to_offsets, run_offsets


class Parameters:
    """Named parameter arrays trained with Adagrad.

    ``state`` stores all parameter values in its first row and their accumulated squared gradients in its second,
    so independently trained replicas can be merged by averaging this single array.
    """

    def __init__(
        self, learning_rate: float, dtype: np.dtype = np.float32, **initial: np.ndarray
    ):
        self._learning_rate = learning_rate
        bounds = lengths_to_offsets([array.size for array in initial.values()]).tolist()
        self._layout = {
            name: (slice(*span), initial[name].shape)
            for name, *span in zip(initial, bounds, bounds[1:])
        }
        self.state = np.zeros((2, bounds[-1]), dtype)
        self.state[0] = np.concatenate([array.ravel() for array in initial.values()])

    def __getitem__(self, name: str) -> np.ndarray:
        span, shape = self._layout[name]
        return self.state[0, span].reshape(shape)

    def descend(
        self, name: str, gradient: np.ndarray, rows: np.ndarray | None = None
    ) -> None:
        """Apply one Adagrad step to the whole array, or only to the given ``rows``, which must be distinct."""
        span, shape = self._layout[name]
        values = self.state[0, span].reshape(shape)
        accumulator = self.state[1, span].reshape(shape)
        index = slice(None) if rows is None else rows
        accumulator[index] = sum_squares = accumulator[index] + gradient * gradient
        values[index] -= self._learning_rate * gradient / np.sqrt(sum_squares + 1e-10)


def sum_gradients_by_row(
    gradient: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum an embedding's ``gradient`` by row index. Return the sums and the corresponding distinct row indices."""
    order = np.argsort(rows, kind="stable")
    group_starts = run_offsets(rows.take(order))[:-1]
    return np.add.reduceat(gradient.take(order, axis=0), group_starts), rows[
        order[group_starts]
    ].astype(np.int64)
