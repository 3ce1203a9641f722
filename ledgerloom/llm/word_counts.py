"""A unigram language model with additive smoothing, built from corpus-wide word counts.

Text is split on ASCII whitespace and ASCII letters are lowercased. Each text is terminated by an end token. A token
that occurs ``c`` times in a corpus of ``N`` tokens with vocabulary size ``V`` has the probability
``(c + 0.5) / (N + 0.5 * (V + 1))``.

The vocabulary grows with the corpus, so the counts stay in a table. Only the most frequent words, which would be
hot keys in a join, are broadcast, up to a fixed size in bytes. All other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    octet_length,
    size,
    zeroifnull,
)

from ledgerloom.execution import materialise
from ledgerloom.llm.ragged import split_words
from ledgerloom.llm.tasks import Columns, map_partitions, text_or_empty
from ledgerloom.llm.word_table import WordTable
from ledgerloom.operators.joins import skew_aware_join

SMOOTHING = 0.5
FREQUENT_BYTES = 16 << 20
WORD_STATS_SCHEMA = "n_words long, frequent_lift double, rare_words array<string>"
_BYTES_PER_ENTRY = 12
_CHUNKS_PER_BATCH = 4


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count``, its ``frequent`` subset, and corpus totals that include end tokens."""

    table: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def of(
        cls, documents: DataFrame, max_broadcast_bytes: int = FREQUENT_BYTES
    ) -> WordCounts:
        """Count the words in the ``text`` column of ``documents``, treating null as empty."""

        def count_words(chunks: Iterator[pa.RecordBatch]):
            for first_chunk in chunks:
                vocab = WordTable()
                word_arrays = []
                counts = np.zeros(1, np.int64)
                for chunk in chain(
                    [first_chunk], islice(chunks, _CHUNKS_PER_BATCH - 1)
                ):
                    word_ids, new_words = vocab.add(
                        split_words(pc.ascii_lower(chunk["text"]))[0]
                    )
                    counts = np.pad(counts, (0, len(new_words))) + np.bincount(
                        word_ids, minlength=len(vocab) + 1
                    )
                    word_arrays.append(new_words)
                yield pa.concat_arrays(word_arrays), counts[1:]

        partial_counts = map_partitions(
            documents.select(text_or_empty()), count_words, "word string, count long"
        )
        # Counts are already pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
        total_counts = (
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        table = materialise(total_counts, "word-counts")

        band = floor(4 * log2("count"))
        size_bytes = F.sum(octet_length("word") + _BYTES_PER_ENTRY).alias("size")
        aggregates = (
            size_bytes,
            F.sum("count").alias("tokens"),
            count("*").alias("words"),
        )
        bands = sorted(
            table.groupBy(band.alias("band")).agg(*aggregates).collect(), reverse=True
        )
        top_bands = bands[
            : np.searchsorted(
                np.cumsum([row.size for row in bands]),
                max_broadcast_bytes,
                side="right",
            )
        ]
        frequent = table.filter(band.isin([row.band for row in top_bands])).toArrow()
        n_docs = documents.count()
        n_tokens = sum(row.tokens for row in bands) + n_docs
        vocab_size = sum(row.words for row in bands) + (n_docs > 0)
        return cls(table, frequent, n_docs, n_tokens, vocab_size)

    def tallier(self) -> Callable[[pa.Array], Columns]:
        """Return the first scoring stage: an executor-side function that maps texts to `WORD_STATS_SCHEMA` columns."""
        vocab = WordTable()
        lifts = np.zeros(len(self.frequent) + 1)
        word_ids, _ = vocab.add(self.frequent["word"].combine_chunks())
        lifts[word_ids] = np.log10(self.frequent["count"].to_numpy() / SMOOTHING + 1)
        broadcast_lookup = self.table.sparkSession.sparkContext.broadcast(
            (vocab, lifts)
        )

        def compute_word_stats(texts: pa.Array):
            words, offsets = split_words(pc.ascii_lower(texts))
            frequent_vocab, lift_by_id = broadcast_lookup.value
            lifts = lift_by_id[frequent_vocab.find(words)]
            rare_indices = np.flatnonzero(lifts == 0)
            lengths = np.diff(offsets)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), words.take(rare_indices)
            )
            return (
                lengths,
                np.bincount(np.arange(len(texts)).repeat(lengths), lifts, len(texts)),
                rare_words,
            )

        return compute_word_stats

    def scores(self, word_stats: DataFrame, key: str) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` (log10) for each ``key``.

        ``word_stats`` must be materialised, with the `WORD_STATS_SCHEMA` columns and one row per ``key``.
        A token's score is the log probability of an unseen token plus its lift, the increase due to its count.
        """
        occurrences = word_stats.select(key, explode("rare_words").alias("word"))
        matched = skew_aware_join(
            occurrences, {"word": self.table}, "inner", row_id=key
        )
        rare_lift = F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_lift")
        rare_stats = matched.groupBy(key).agg(rare_lift, count("*").alias("rare_known"))

        oov_score = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        end_lift = math.log10(self.texts / SMOOTHING + 1)
        frequent_stats = word_stats.select(
            key, "n_words", "frequent_lift", size("rare_words").alias("n_rare")
        )
        n_tokens = col("n_words") + 1
        return frequent_stats.join(rare_stats, key, "left").select(
            key,
            n_tokens.alias("n_tokens"),
            (
                col("n_words")
                - col("n_rare")
                + zeroifnull("rare_known")
                + int(self.texts > 0)
            ).alias("n_known"),
            (
                n_tokens * oov_score
                + col("frequent_lift")
                + zeroifnull("rare_lift")
                + end_lift
            ).alias("base_score"),
        )
