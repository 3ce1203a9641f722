"""BM25 over token ids, using corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerloom.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from ledgerloom.llm.subwords import SubwordEncoder, count_token_ids

# Standard BM25 constants for term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75
_POSTING = np.dtype([("document", "<u4"), ("weight", "<f4")])


def term_frequencies(ids: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct terms of each row and their frequencies within that row."""
    pairs = ids.owners() << 32
    pairs |= ids.values
    pairs.sort()
    runs = run_offsets(pairs)
    return Ragged(
        pairs[runs[:-1]].astype(ids.values.dtype), np.searchsorted(runs, ids.offsets)
    ), np.diff(runs)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide IDF and mean document length for BM25. Memory use is proportional to the vocabulary size."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, encoded_df: DataFrame, encoder: SubwordEncoder) -> CorpusStatistics:
        """Compute statistics from `with_subwords` output. Terms in at least half of the documents get zero IDF."""
        num_docs, num_tokens = encoded_df.agg(count("*"), F.sum("n_subwords")).first()
        doc_freqs = count_token_ids(
            encoded_df, encoder, lambda ids: (term_frequencies(ids)[0].values, None)
        )
        idf = np.log((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).clip(min=0)
        return cls(idf, num_tokens / num_docs if num_docs else 1.0)


class InvertedIndex:
    """Maps each term to a posting list of the shard's documents that contain it, with their BM25 weights."""

    def __init__(self, documents: Ragged, statistics: CorpusStatistics):
        terms, term_freqs = term_frequencies(documents)
        nonzero_idf = np.flatnonzero(statistics.idf[terms.values])
        term_ids = terms.values[nonzero_idf]
        doc_ids = terms.owners()[nonzero_idf]
        term_freqs = term_freqs[nonzero_idf]
        self._queries = Ragged(term_ids, np.searchsorted(nonzero_idf, terms.offsets))
        length_norm = K1 * (1 - B + B * documents.lengths / statistics.mean_length)
        postings = np.empty(len(nonzero_idf), _POSTING)
        postings["document"] = doc_ids
        postings["weight"] = (
            statistics.idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[doc_ids])
        )
        list_lengths = np.bincount(term_ids, minlength=len(statistics.idf))
        self._lists = Ragged(
            postings[np.argsort(term_ids, kind="stable")],
            lengths_to_offsets(list_lengths),
        ).to_arrow()

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using all terms of document ``seed`` as the query."""
        hits = np.frombuffer(
            self._lists.take(self._queries[seed]).buffers()[2], _POSTING
        )
        return np.bincount(
            hits["document"], hits["weight"], minlength=len(self._queries)
        )

    def retain(self, is_retained: np.ndarray) -> None:
        """Prune the posting lists to the retained documents. Pruned documents score 0 but can still be seeds."""
        postings = Ragged.from_arrow(self._lists, _POSTING)
        keep_mask = is_retained[postings.values["document"]]
        self._lists = Ragged(
            postings.values[keep_mask], lengths_to_offsets(keep_mask)[postings.offsets]
        ).to_arrow()
