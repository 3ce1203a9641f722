"""Pack related documents into training sequences using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023).
Documents that share rare terms are routed to the same shard. Within a shard, a BM25 index ranks all unused
documents against each window's seed document, and the top matches fill the window. A document that overflows a
window is split and seeds the next one, so only the last sequence of a shard can be partially filled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    lit,
    rpad,
    sequence,
    struct,
    substring,
    when,
)

from ledgerloom.execution import materialise
from ledgerloom.llm.bm25 import CorpusStatistics, InvertedIndex
from ledgerloom.llm.ragged import TOKEN_ID, Ragged, lengths_to_offsets
from ledgerloom.llm.subwords import SubwordEncoder, count_token_ids, with_subwords
from ledgerloom.llm.tasks import (
    CHUNK_BYTES,
    select_id_and_text,
    map_groups,
    with_computed_columns,
)

WINDOW = 2048
SHARD_TOKENS = 1 << 20
# Long documents are split into segments of this many windows so that no single document can exceed a shard.
SEGMENT_WINDOWS = 32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "seed_score double, token_ids binary"
)


def pack(
    documents: DataFrame,
    encoder: SubwordEncoder,
    window: int = WINDOW,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise ``documents`` and split them into pieces that fill sequences of ``window`` tokens.

    Each piece holds ``length`` tokens (``token_ids``) from position ``start`` of a document with ``doc_tokens``
    tokens, and is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.
    ``seed_score`` is the piece's BM25 score against the seed, or null for the seed itself. The result does not
    depend on partitioning.

    A null or empty text is encoded as just the end token. All rows are packed, including duplicates and null ids.
    Score ties go to the smaller ``doc_id``. Other columns are ignored, and empty input returns no rows.

    Args:
        shard_tokens: Average number of tokens per shard. Larger shards find closer neighbours, but the cost per
            window grows linearly with shard size.
    """
    encoded = materialise(
        with_subwords(select_id_and_text(documents), encoder).drop("text"), "subwords"
    )
    statistics = CorpusStatistics.of(encoded, encoder)
    broadcast_stats = documents.sparkSession.sparkContext.broadcast(statistics)
    dtype = encoder.dtype

    def pack_shard(shard: int, batches: Iterator[pa.RecordBatch]):
        first_sequence_id = shard << 32
        for segments in batches:
            ids = Ragged.from_arrow(segments["subwords"], dtype)
            order, scores = _retrieval_order(
                InvertedIndex(ids, broadcast_stats.value), ids.lengths, window
            )
            yield _split_into_windows(
                segments.take(order),
                ids.take(order),
                scores[order],
                window,
                first_sequence_id,
            )
            first_sequence_id += -(-len(ids.values) // window)

    sharded = _segment_and_shard(
        encoded, encoder, statistics, window * SEGMENT_WINDOWS, shard_tokens
    )
    chunk_bytes = max(CHUNK_BYTES, 4 * shard_tokens * dtype.itemsize)
    return map_groups(
        sharded,
        "shard",
        ["doc_id", "start", "subwords"],
        pack_shard,
        _PIECE_SCHEMA,
        chunk_bytes,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Aggregate `pack` output into one row per sequence, with ``n_tokens``, ``doc_ids``, ``offsets`` and ``token_ids``.

    ``token_ids`` is padded to ``window``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        padded_length * TOKEN_ID.itemsize,
        lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        padded.alias("token_ids"),
    )


def _segment_and_shard(
    encoded: DataFrame,
    encoder: SubwordEncoder,
    statistics: CorpusStatistics,
    segment_tokens: int,
    shard_tokens: int,
) -> DataFrame:
    """Split documents into segments and assign each segment a ``shard``.

    Documents are bucketed by IDF-weighted MinHash: two documents share a bucket with probability equal to the
    weighted Jaccard similarity of their terms. Each bucket gets a contiguous range sized by its token count, and
    the combined range is split into equal shards. Small buckets therefore share a shard, and large ones span many.
    """
    priorities = statistics.idf / np.random.default_rng(0).exponential(
        size=len(statistics.idf)
    )
    term_ranks = np.argsort(np.argsort(-priorities, kind="stable")).astype(np.int32)
    dtype = encoder.dtype

    def minhash(ids: Ragged) -> np.ndarray:
        return np.minimum.reduceat(term_ranks[ids.values], ids.offsets[:-1])

    bucket_offsets = lengths_to_offsets(
        count_token_ids(
            encoded, encoder, lambda ids: (minhash(ids), ids.lengths)
        ).astype(np.int64)
    )

    def get_bucket_ranges(subwords: pa.Array):
        buckets = minhash(Ragged.from_arrow(subwords, dtype))
        return (
            bucket_offsets[buckets],
            bucket_offsets[buckets + 1] - bucket_offsets[buckets],
        )

    bucketed = with_computed_columns(
        encoded,
        col("subwords"),
        get_bucket_ranges,
        "stretch_start long, stretch_length long",
    )
    starts = explode(sequence(lit(0), col("n_subwords") - 1, lit(segment_tokens)))
    segment = substring(
        "subwords",
        col("start").cast("int") * dtype.itemsize + 1,
        segment_tokens * dtype.itemsize,
    )
    shard_expr = f"(stretch_start + pmod(xxhash64(doc_id, start, subwords), stretch_length)) div {shard_tokens} AS shard"
    segments = bucketed.withColumn("start", starts).withColumn("subwords", segment)
    return segments.selectExpr(shard_expr, "doc_id", "start", "n_subwords", "subwords")


def _retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packing order of a shard's documents and each document's retrieval score."""
    # Mask out used documents by adding -inf to their scores.
    score_mask = np.zeros(len(lengths))
    retrieval_scores = np.zeros(len(lengths))
    sizes = lengths.tolist()
    order, filled, num_indexed = [], 0, len(sizes)
    while len(order) < len(sizes):
        if len(sizes) - len(order) < 0.8 * num_indexed:
            index.retain(score_mask == 0)
            num_indexed = len(sizes) - len(order)
        # Seed an empty window with one document. Otherwise, fill the remaining space with the seed's neighbours.
        scores, remaining = (
            (index.scores(seed=order[-1]) + score_mask, window - filled)
            if filled
            else (score_mask, 1)
        )
        while remaining > 0 and len(order) < len(sizes):
            best = int(scores.argmax())
            order.append(best)
            retrieval_scores[best] = scores[best]
            scores[best] = score_mask[best] = -np.inf
            filled = (filled + sizes[best]) % window
            remaining = remaining - sizes[best]
    return np.array(order), retrieval_scores


def _split_into_windows(
    segments: pa.RecordBatch,
    ids: Ragged,
    scores: np.ndarray,
    window: int,
    first_sequence_id: int,
) -> tuple:
    """Concatenate ``segments``, split them every ``window`` tokens, and return the resulting pieces as columns."""
    pieces = Ragged(
        ids.values, np.union1d(ids.offsets, np.arange(0, len(ids.values), window))
    )
    segment_indices = (
        np.searchsorted(ids.offsets, pieces.offsets[:-1], side="right") - 1
    )
    sequence_indices, offsets = np.divmod(pieces.offsets[:-1], window)
    return (
        segments["doc_id"].take(segment_indices),
        segments["start"].to_numpy()[segment_indices]
        + pieces.offsets[:-1]
        - ids.offsets[segment_indices],
        pieces.lengths,
        segments["n_subwords"].take(segment_indices),
        first_sequence_id + sequence_indices,
        offsets,
        pa.array(scores[segment_indices], mask=offsets == 0),
        pieces.to_arrow(TOKEN_ID),
    )
