"""Byte-level BPE with batched merges.

A conventional encoder repeatedly scans each word for its lowest-rank pair. Here, each task concatenates the
distinct words in a chunk of the corpus and applies the merges once, in rank order. An inverted index tracks the
positions of each pair, so the cost of a merge is proportional to its number of occurrences.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgerloom.llm.ragged import (
    TOKEN_ID,
    Ragged,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from ledgerloom.llm.tasks import text_or_empty, with_computed_columns

# Pre-tokenisation pattern that splits text into words for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token ids."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _MergePairIndex:
    """Maps each token to the tokens it can merge with on one side, and to the ranks of those merges."""

    def __init__(
        self,
        tokens: np.ndarray,
        partners: np.ndarray,
        ranks: np.ndarray,
        sentinel_id: int,
    ):
        order = np.argsort(tokens, kind="stable")
        offsets = lengths_to_offsets(np.bincount(tokens, minlength=sentinel_id))
        self._partners = Ragged(partners[order], offsets)
        self._ranks = Ragged(ranks[order], offsets)
        self._no_token = sentinel_id
        self._by_partner = np.full(sentinel_id + 1, sentinel_id, np.int32)

    def ranks(self, token: int, neighbours: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of ``token`` with each of ``neighbours``, or the sentinel id if there is no merge."""
        partners = self._partners[token]
        self._by_partner[partners] = self._ranks[token]
        merge_ranks = self._by_partner[neighbours]
        self._by_partner[partners] = self._no_token
        return merge_ranks


class ByteBpe:
    """A byte-level BPE vocabulary. Two tokens merge if their concatenation is also a token, at that token's rank."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._pattern = regex.compile(split_pattern)
        self.no_token = max(ranks.values()) + 1
        token_bytes = {rank: token for token, rank in ranks.items()}
        self._spellings = Ragged.from_lists(
            [token_bytes.get(rank, b"") for rank in range(self.no_token)], np.uint8
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.with_next = _MergePairIndex(left, right, merged, self.no_token)
        self.with_previous = _MergePairIndex(right, left, merged, self.no_token)
        self.byte_pair_ranks = np.array(
            [self.with_next.ranks(token, self.byte_ids) for token in self.byte_ids]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. ``texts`` must not contain nulls."""
        word_ids = defaultdict(count().__next__)
        doc_words = [
            np.fromiter(
                map(word_ids.__getitem__, self._pattern.findall(t.as_py())), np.int32
            )
            for t in texts
        ]
        ids = self._encode_words(
            pa.array(list(word_ids), pa.large_string()).cast(pa.large_binary())
        )
        return ids.take(np.concatenate(doc_words)).joined(
            lengths_to_offsets([len(words) for words in doc_words])
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ``ids`` to bytes, skipping out-of-vocabulary ids."""
        is_known = ids.values < self.no_token
        offsets = ids.offsets - np.searchsorted(np.flatnonzero(~is_known), ids.offsets)
        return self._spellings.take(ids.values[is_known]).joined(offsets)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode ``words``. A word in the vocabulary maps directly to its id, even if no merges would produce it."""
        rows = (
            pc.index_in(words, self._spellings.to_arrow())
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        merged_ids = _MergeState(self, Ragged.from_arrow(words.filter(rows < 0))).run()
        rows[rows < 0] = self.no_token + np.arange(len(merged_ids))
        single_token_ids = Ragged(
            np.arange(self.no_token, dtype=np.int32), np.arange(self.no_token + 1)
        )
        return Ragged.concatenate(single_token_ids, merged_ids).take(rows)


class _MergeState:
    """Stores words as a single linked list of tokens, with an index from each pair's rank to its start positions."""

    def __init__(self, vocabulary: ByteBpe, words: Ragged):
        self._vocabulary = vocabulary
        self._none = vocabulary.no_token
        self._fences = words.offsets + np.arange(len(words.offsets))
        byte_values = np.insert(words.values, words.offsets, 0)
        self._tokens = vocabulary.byte_ids[byte_values]
        self._tokens[self._fences] = self._none
        positions = np.arange(len(byte_values), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._pair_ranks = np.full(len(byte_values), self._none, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        pair_starts = positions[:-1][
            (self._tokens[:-1] != self._none) & (self._tokens[1:] != self._none)
        ]
        self._post(
            pair_starts,
            vocabulary.byte_pair_ranks[
                byte_values[pair_starts], byte_values[pair_starts + 1]
            ],
        )

    def run(self) -> Ragged:
        """Apply all merges, lowest rank first, and return the token ids of each word."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            candidates = np.concatenate(self._index.pop(rank))
            occurrences = candidates[self._pair_ranks[candidates] == rank]
            if len(occurrences):
                self._merge(rank, np.sort(occurrences))
        remaining = np.flatnonzero(self._tokens != self._none)
        return Ragged(self._tokens[remaining], np.searchsorted(remaining, self._fences))

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs that now start at ``positions``. Previous entries become stale and are skipped later."""
        self._pair_ranks[positions] = ranks
        mergeable = np.flatnonzero(ranks != self._none)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, stop in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._waiting, rank)
            self._index[rank].append(positions[start:stop])

    def _merge(self, rank: int, occurrences: np.ndarray) -> None:
        pair_starts = self._without_overlaps(occurrences)
        left_ranks, right_ranks = self._new_pair_ranks(rank, pair_starts)
        self_merge_rank = self._vocabulary.with_next.ranks(rank, rank)
        if min(left_ranks.min(), right_ranks.min(), self_merge_rank) < rank:
            # This merge enables a lower-rank merge, which must run before this pair's next occurrence in the word.
            self._post(occurrences, np.full(len(occurrences), rank))
            pair_starts = pair_starts[
                run_offsets(np.searchsorted(self._fences, pair_starts))[:-1]
            ]
            left_ranks, right_ranks = self._new_pair_ranks(rank, pair_starts)

        pair_ends = self._next[pair_starts]
        prev_positions = self._previous[pair_starts]
        next_positions = self._next[pair_ends]
        follows_merged_pair = np.concatenate(
            [[False], next_positions[:-1] == pair_starts[1:]]
        )
        right_ranks[:-1][follows_merged_pair[1:]] = self_merge_rank
        self._tokens[pair_starts] = rank
        self._tokens[pair_ends] = self._pair_ranks[pair_ends] = self._none
        self._next[pair_starts], self._previous[next_positions] = (
            next_positions,
            pair_starts,
        )
        updated_positions = np.concatenate(
            [prev_positions[~follows_merged_pair], pair_starts]
        )
        self._post(
            updated_positions,
            np.concatenate([left_ranks[~follows_merged_pair], right_ranks]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as ``aaaaa``, keep every other occurrence, starting from the left."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        runs = np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
        return positions[ranges(0, np.diff(runs)) % 2 == 0]

    def _new_pair_ranks(
        self, token: int, pair_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left = self._tokens[self._previous[pair_starts]]
        right = self._tokens[self._next[self._next[pair_starts]]]
        return self._vocabulary.with_previous.ranks(
            token, left
        ), self._vocabulary.with_next.ranks(token, right)


def encode(documents_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``token_ids`` (see `TOKEN_ID`) and ``n_tokens`` for the full ``text`` of each row, without a shuffle.

    Null or empty text produces no ids, and no string is treated as a special token. Each input row, including
    duplicates, produces one output row. Other columns pass through unchanged unless an added column overwrites them.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array):
        ids = broadcast_vocab.value.encode(texts)
        return ids.to_arrow(TOKEN_ID), ids.lengths

    return with_computed_columns(
        documents_df, text_or_empty(), encode_batch, "token_ids binary, n_tokens long"
    )


def decode(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``decoded``, the bytes for ``token_ids`` (empty if null). Truncated sequences may not be valid UTF-8."""
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array):
        return [
            broadcast_vocab.value.decode(Ragged.from_arrow(ids, TOKEN_ID)).to_arrow()
        ]

    return with_computed_columns(
        encoded_df, coalesce("token_ids", lit(b"")), decode_batch, "decoded binary"
    )


def round_trip(documents_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python worker."""
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array):
        ids = broadcast_vocab.value.encode(texts)
        return (
            ids.to_arrow(TOKEN_ID),
            ids.lengths,
            broadcast_vocab.value.decode(ids).to_arrow(),
        )

    return with_computed_columns(
        documents_df,
        text_or_empty(),
        round_trip_batch,
        "token_ids binary, n_tokens long, decoded binary",
    )
