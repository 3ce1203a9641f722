"""Hierarchical softmax: replaces a softmax over a large vocabulary with a few small ones per token.

Based on Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005). Tokens are the leaves
of an n-ary Huffman tree, and a token's probability is the product of the branch probabilities on its path. Token
probabilities sum to exactly one, and frequent tokens are only one or two levels deep.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.ragged import run_offsets

_ODDS_LIMIT = 2.0**60
# Up to this many multiplications, BLAS skips operand packing, which would dominate the cost for such narrow matrices.
SMALL_MATMUL_THRESHOLD = 1_000_000


def to_odds(logits: np.ndarray) -> np.ndarray:
    """Convert base-2 ``logits`` to odds in place, clipping extreme values to keep them finite and positive."""
    try:
        with np.errstate(over="raise", under="raise"):
            return np.exp2(logits, out=logits)
    except FloatingPointError:
        return logits.clip(1 / _ODDS_LIMIT, _ODDS_LIMIT, out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis with a matrix product, which is several times faster than ``sum`` on a short axis."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


class _Level(NamedTuple):
    """Branch odds and targets at one depth, for sorted tokens from index ``first``. Runs are (node, start, stop)."""

    first: int
    runs: list[tuple[int, int, int]]
    odds: np.ndarray
    chosen: np.ndarray


class TreeSoftmax:
    """Hierarchical softmax built from token ``counts``. Callers own the weights, shaped (nodes, features, branches)."""

    def __init__(self, counts: np.ndarray, branches: int = 32):
        vocab_size = len(counts)
        num_nodes = max(-(-(vocab_size - 1) // (branches - 1)), 1)
        mass = np.concatenate([counts + 0.5, np.zeros(num_nodes)])
        parents = np.full(len(mass), -1)
        branch_ids = np.zeros(len(mass), np.int64)
        self.log_priors = np.zeros((num_nodes, branches))
        # Only the first node, which holds the rarest tokens, can have unused branches.
        self._first_node_size = vocab_size - (num_nodes - 1) * (branches - 1)
        min_heap = sorted(zip(mass[:vocab_size].tolist(), range(vocab_size)))
        for node in range(num_nodes):
            children = [
                heapq.heappop(min_heap)[1]
                for _ in range(branches if node else self._first_node_size)
            ]
            parents[children], branch_ids[children] = vocab_size + node, range(
                len(children)
            )
            mass[vocab_size + node] = mass[children].sum()
            self.log_priors[node, : len(children)] = np.log2(
                mass[children] / mass[vocab_size + node]
            )
            heapq.heappush(min_heap, (mass[vocab_size + node], vocab_size + node))

        ancestor_levels = [np.arange(vocab_size)]
        while (ancestor_levels[-1] >= 0).any():
            ancestor_levels.append(parents[ancestor_levels[-1]])
        ancestors = np.array(ancestor_levels)
        depths = (ancestors >= 0).sum(axis=0) - 1
        # Row ``level`` holds the child on each token's path at that depth. Shorter paths are padded with their leaf.
        paths = np.take_along_axis(
            ancestors,
            (depths - 1 - np.arange(depths.max())[:, None]).clip(min=0),
            axis=0,
        )
        # Sort by depth and path so the tokens that reach a level form a suffix, grouped by node.
        order = np.lexsort([*paths[::-1], depths])
        self._sort_keys = np.argsort(order).astype(np.min_scalar_type(vocab_size))
        self._level_starts = np.searchsorted(
            depths[order], np.arange(depths.max()), side="right"
        )
        self._nodes = (parents[paths] - vocab_size)[:, order].copy()
        self._branches = branch_ids[paths][:, order].copy()

    def log_probabilities(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        rows: np.ndarray,
        tokens: np.ndarray,
    ) -> np.ndarray:
        """Return the base-2 log probability of each token. Token ``i`` is predicted from ``features[rows[i]]``."""
        order, keys = self._sorted(tokens)
        log_probs = np.zeros(len(tokens), features.dtype)
        for level in self._levels(
            weights, features.take(rows.take(order), axis=0), keys
        ):
            log_probs[level.first :] += np.log2(
                level.odds.take(level.chosen)
            ) - np.log2(_row_sums(level.odds))
        result = np.empty(len(tokens))
        result[order] = log_probs
        return result

    def gradients(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        rows: np.ndarray,
        tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (feature gradients, weight gradients of visited nodes, their ids) for the summed cross-entropy."""
        order, keys = self._sorted(tokens)
        rows = rows.take(order)
        inputs = features.take(rows, axis=0)
        # The extra row stays zero and serves as the gradient for feature rows that predict no token.
        d_inputs = np.zeros((len(inputs) + 1, inputs.shape[1]), inputs.dtype)
        d_level = np.empty_like(inputs)
        d_weights = {}
        for first, runs, errors, targets in self._levels(weights, inputs, keys):
            errors *= (1 / _row_sums(errors))[:, None]
            errors.reshape(-1)[targets] -= 1
            weights_t = weights[[node for node, _, _ in runs]].mT.copy()
            inputs_t = inputs[first:].T
            for (node, start, stop), node_weights_t in zip(runs, weights_t):
                error = errors[start:stop]
                error.dot(node_weights_t, d_level[start:stop])
                gradient = inputs_t[:, start:stop].dot(error)
                d_weights[node] = (
                    d_weights[node] + gradient if node in d_weights else gradient
                )
            d_inputs[first:-1] += d_level[: len(errors)]
        positions = np.full(len(features), len(inputs))
        positions[rows] = np.arange(len(inputs))
        return (
            d_inputs.take(positions, axis=0),
            np.array(list(d_weights.values())),
            np.array(list(d_weights)),
        )

    def _sorted(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._sort_keys.take(tokens)
        order = np.argsort(keys, kind="stable")
        return order, keys.take(order)

    def _levels(
        self, weights: np.ndarray, features: np.ndarray, keys: np.ndarray
    ) -> Iterator[_Level]:
        offsets = run_offsets(keys)
        branches = weights.shape[2]
        max_run_size = SMALL_MATMUL_THRESHOLD // weights[0].size
        unique_keys = keys[offsets[:-1]]
        key_counts = np.diff(offsets)
        row_starts = np.arange(len(keys)) * branches
        for level, key_start in enumerate(
            np.searchsorted(unique_keys, self._level_starts).tolist()
        ):
            first = int(offsets[key_start])
            inputs = features[first:]
            if not len(inputs):
                return
            nodes = self._nodes[level].take(unique_keys[key_start:])
            node_offsets = run_offsets(nodes)
            bounds = (offsets[key_start + node_offsets] - first).tolist()
            runs = [
                (node, start, min(start + max_run_size, end))
                for node, begin, end in zip(
                    nodes[node_offsets[:-1]].tolist(), bounds, bounds[1:]
                )
                for start in range(begin, end, max_run_size)
            ]
            odds = np.empty((len(inputs), branches), inputs.dtype)
            for node, start, stop in runs:
                inputs[start:stop].dot(weights[node], odds[start:stop])
                if node == 0:
                    odds[start:stop, self._first_node_size :] = -np.inf
            targets = (
                self._branches[level]
                .take(unique_keys[key_start:])
                .repeat(key_counts[key_start:])
            )
            yield _Level(
                first, runs, to_odds(odds), targets + row_starts[: len(inputs)]
            )
