"""A hash table of words with vectorised lookups and inserts.

A task looks up every word in its partition, and sequential lookups are bound by memory latency. Array operations
overlap many memory accesses, and unlike Arrow's dictionaries this table persists across chunks.
"""

import numpy as np
import pyarrow as pa

from ledgerloom.llm.ragged import Ragged

_KEY_BYTES = 15
_WORDS_PER_BATCH = 1 << 15
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordTable:
    """An open-addressing hash table that assigns sequential ids to distinct words, starting at 1.

    A word of up to 15 bytes is keyed by its bytes and length, so distinct words never share a key. A longer
    word is keyed by a serial number assigned through a dictionary.
    """

    def __init__(self):
        self._slots = np.zeros(8 * _WORDS_PER_BATCH, np.int32)
        self._keys = np.zeros((len(self._slots) // 4, 2), np.uint64)
        self._long_words: dict[bytes, int] = {}
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word, or 0 if it is not in the table. Each word must be non-empty."""
        return self._numbers(words, added=None)

    def add(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Insert ``words`` and return their ids, plus the new words in id order. Each word must be non-empty."""
        added = [np.empty(0, np.int64)]
        return self._numbers(words, added), words.take(np.concatenate(added))

    def _numbers(self, words: pa.Array, added: list[np.ndarray] | None) -> np.ndarray:
        word_ids = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            if self._count + _WORDS_PER_BATCH >= len(self._keys):
                self._grow()
            low, high = self._keys_of(
                words[start : start + _WORDS_PER_BATCH], is_adding=added is not None
            )
            rows = np.arange(start, start + len(low))
            slots = self._home_slots(low, high)
            while len(rows):
                found_ids = self._slots.take(slots)
                if added is not None and len(free := np.flatnonzero(found_ids == 0)):
                    # If several words probe the same free slot, insert only the first.
                    new = free[np.unique(slots[free], return_index=True)[1]]
                    ids = self._count + 1 + np.arange(len(new))
                    self._slots[slots[new]], self._keys[ids, 0], self._keys[ids, 1] = (
                        ids,
                        low[new],
                        high[new],
                    )
                    self._count += len(new)
                    found_ids[free] = self._slots.take(slots[free])
                    added.append(rows[new])
                word_ids[rows], keys = found_ids, self._keys.take(found_ids, axis=0)
                collided = np.flatnonzero(
                    ((keys[:, 0] != low) | (keys[:, 1] != high)) & (found_ids != 0)
                )
                rows = rows[collided]
                low = low[collided]
                high = high[collided]
                slots = self._next(slots[collided])
        return word_ids

    def _keys_of(
        self, words: pa.Array, is_adding: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = Ragged.from_arrow(words)
        starts = word_bytes.offsets[:-1]
        lengths = word_bytes.lengths
        buffer = word_bytes.values.tobytes() + bytes(16)
        uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        low = uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        high = lengths.view(np.uint64) << 56
        wide = np.flatnonzero(lengths > 8)
        high[wide] |= uint64_view[starts[wide] + 8] & _PREFIX_MASKS.take(
            lengths[wide] - 8, mode="clip"
        )

        oversized = wide[lengths[wide] > _KEY_BYTES]
        serials = self._long_words
        get_serial = serials.setdefault if is_adding else serials.get
        spans = zip(
            starts[oversized].tolist(), word_bytes.offsets[oversized + 1].tolist()
        )
        low[oversized], high[oversized] = [
            get_serial(buffer[start:end], len(serials) + 1) for start, end in spans
        ], 0
        return low, high

    def _home_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = low * _HASH_MULTIPLIER + high
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & len(self._slots) - 1

    def _grow(self) -> None:
        self._slots = np.zeros(2 * len(self._slots), np.int32)
        self._keys = np.concatenate([self._keys, np.zeros_like(self._keys)])
        pending_ids = np.arange(1, self._count + 1)
        slots = self._home_slots(*self._keys[pending_ids].T)
        while len(pending_ids):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = pending_ids[is_free]
            collided = self._slots[slots] != pending_ids
            pending_ids = pending_ids[collided]
            slots = self._next(slots[collided])
