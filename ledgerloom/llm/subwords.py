"""Subword tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerloom.llm.ragged import Ragged, split_words
from ledgerloom.llm.tasks import (
    map_partitions,
    sum_by_index,
    text_or_empty,
    with_computed_columns,
)
from ledgerloom.llm.word_table import WordTable

MEMO_BYTES = 30 << 20
_SPACING_PROBE = " One  word,\tanother\n\nand 12 3 it 's. "
# Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?"


def get_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _PlainWordFastPath:
    """Passes alphabetic words, with at most one trailing punctuation mark, directly to the tokenizer's model.

    The library spends most of its time on normalisation and pre-tokenization, so these steps are probed once for
    each letter and mark. Only letters that normalise independently and marks that are split off use the fast path.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        normalised = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}
        letters = [
            old
            for old, new in normalised.items()
            if self._pieces(f"a{old}{old}a") == [f"a{new}{new}a"]
        ]
        punctuation = [
            mark for mark in _PUNCTUATION if self._pieces(f"a{mark}") == ["a", mark]
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= {*letters, *punctuation} for token in added_tokens
        ):
            letters = []
        self._letters = frozenset(letters)
        self._respelling = {ord(letter): normalised[letter] for letter in letters}
        self._mark_ids = {
            mark: _encode_full_text(tokenizer, mark) for mark in punctuation
        }

    def ids(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids, falling back to the full tokenizer if needed. Words must be non-empty."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            suffix_ids = self._mark_ids.get(word[-1], [])
            stem = word[:-1] if suffix_ids else word
            if stem and self._letters.issuperset(stem):
                yield [
                    token.id for token in tokenize(stem.translate(self._respelling))
                ] + suffix_ids
            else:
                yield _encode_full_text(self._tokenizer, word)

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _encode_full_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class SubwordEncoder:
    """Encodes texts without truncation or special tokens and appends ``end_id`` to each.

    If the tokenizer discards whitespace and never merges across it, texts are encoded word by word. Each distinct
    word is then tokenized once, and up to `MEMO_BYTES` of results are cached for later chunks.
    The tokenizer file is loaded when the encoder is constructed, so executors do not need a copy.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.min_scalar_type(self.vocabulary_size - 1).newbyteorder("<")
        text_ids, *word_ids = (
            _encode_full_text(self._tokenizer, text)
            for text in (_SPACING_PROBE, *_SPACING_PROBE.split())
        )
        self._plain_words = (
            _PlainWordFastPath(self._tokenizer)
            if text_ids == sum(word_ids, [])
            else None
        )
        self._memo: tuple[WordTable, Ragged] | None = None

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self._plain_words is None:
            ids = Ragged.from_lists(
                (_encode_full_text(self._tokenizer, text.as_py()) for text in texts),
                self.dtype,
            )
        else:
            words, offsets = split_words(texts)
            ids = self._spell(words).joined(offsets)
        return ids.ending_with(self.end_id)

    def _spell(self, words: pa.Array) -> Ragged:
        (table, ids), self._memo = (
            self._memo or (WordTable(), Ragged.from_lists([[]], self.dtype)),
            None,
        )
        word_indices, new_words = table.add(words)
        new_ids = self._plain_words.ids(new_words.to_numpy(zero_copy_only=False))
        ids = Ragged.concatenate(ids, Ragged.from_lists(new_ids, self.dtype))
        if ids.values.nbytes + ids.offsets.nbytes <= MEMO_BYTES:
            self._memo = table, ids
        return ids.take(word_indices)


def with_subwords(documents: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Tokenize ``text`` and add ``subwords`` (token ids as binary of ``encoder.dtype``) and ``n_subwords``.

    Null text is treated as empty.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_chunk(texts: pa.Array):
        ids = broadcast_encoder.value.encode(texts)
        return ids.to_arrow(), ids.lengths

    return with_computed_columns(
        documents, text_or_empty(), encode_chunk, "subwords binary, n_subwords long"
    )


def count_token_ids(
    encoded_df: DataFrame,
    encoder: SubwordEncoder,
    counted: Callable[[Ragged], tuple[np.ndarray, np.ndarray | None]],
) -> np.ndarray:
    """Return the weighted count of each vocabulary id across the output of `with_subwords`.

    ``counted`` maps a chunk's rows to the ids to count and their weights (None for unit weights).
    """
    size = encoder.vocabulary_size
    dtype = encoder.dtype

    def count_partition(chunks: Iterator[pa.RecordBatch]):
        totals = np.zeros(size)
        for chunk in chunks:
            totals += np.bincount(
                *counted(Ragged.from_arrow(chunk["subwords"], dtype)), minlength=size
            )
        yield np.flatnonzero(totals), totals[totals != 0]

    return sum_by_index(
        map_partitions(
            encoded_df.select("subwords"),
            count_partition,
            "index long, value double",
            2 << 20,
        ),
        size,
    )
