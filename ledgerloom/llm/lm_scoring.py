"""Text scoring with a self-attention language model trained on the corpus itself.

Training uses local SGD (McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized
Data", 2017). Training documents are hash-partitioned into shards, which are processed in rounds (``waves``). Each
shard trains its own model replica, and the replicas are averaged before the next round. Each training token is
used exactly once.
"""

import copy
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ledgerloom.execution import materialise
from ledgerloom.llm.attention import CONTEXT, WIDTH, AttentionModel
from ledgerloom.llm.ragged import Ragged
from ledgerloom.llm.subwords import SubwordEncoder, count_token_ids
from ledgerloom.llm.tasks import (
    map_groups,
    sum_by_index,
    text_or_empty,
    with_computed_columns,
)
from ledgerloom.llm.word_counts import WORD_STATS_SCHEMA, WordCounts

SHARD_TOKENS = 1 << 21
TRAINING_ROUNDS = 4
_SCORING_CHUNK_BYTES = 2 << 20
# Partial aggregation of model updates: the number of shards per partial sum, and the number of state slices.
_SHARDS_PER_SUM, _STATE_PARTS = 256, 8


def score_documents(
    documents: DataFrame, encoder: SubwordEncoder, held_out: Column, **train_kwargs: int
) -> DataFrame:
    """Train on the ``documents`` where ``held_out`` is false or null, then score the full ``text`` of every row.

    Returns one row per input row, including duplicates and null ids, with:

    * ``doc_id`` and ``held_out``;
    * ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from the `WordCounts` baseline;
    * ``score`` (the attention model's log10 probability of the text), ``n_subwords`` and per-subword ``perplexity``.

    A null or empty text is encoded as just the end token. With no training data, the base score is 0 and the model
    is uniform over token ids. Other columns are ignored, and empty input returns no rows.
    ``train_kwargs`` are forwarded to `train`.
    """
    texts = documents.select(
        "doc_id", text_or_empty(), held_out.eqNullSafe(True).alias("held_out")
    )
    word_counts = WordCounts.of(texts.filter("NOT held_out"))
    encoded = _encode(texts, word_counts, encoder)
    scored = with_scores(
        encoded, train(encoded.filter("NOT held_out"), encoder, **train_kwargs), encoder
    )
    return scored.join(word_counts.scores(encoded, "row"), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def train(
    encoded: DataFrame,
    encoder: SubwordEncoder,
    width: int = WIDTH,
    context: int = CONTEXT,
    shard_tokens: int = SHARD_TOKENS,
    waves: int = TRAINING_ROUNDS,
) -> AttentionModel:
    """Train on all rows of materialised `with_subwords` output. Partitioning affects the model only through rounding."""
    token_counts = count_token_ids(encoded, encoder, lambda ids: (ids.values, None))
    model = AttentionModel(token_counts, width, context)
    num_shards = math.ceil(token_counts.sum() / shard_tokens)
    hashed = encoded.select("subwords", xxhash64("doc_id", "n_subwords").alias("draw"))
    shard = pmod("draw", lit(num_shards))
    for round_index in range(min(waves, num_shards)):
        round_df = hashed.filter(shard % waves == round_index).withColumn(
            "shard", floor(shard / waves)
        )
        model.parameters.state += _compute_mean_update(
            round_df, model, encoder.dtype, warm_up=round_index == 0
        )
    return model


def with_scores(
    encoded: DataFrame, model: AttentionModel, encoder: SubwordEncoder
) -> DataFrame:
    """Add ``score``, the total log10 probability of each row's ``subwords``, without a shuffle."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    dtype = encoder.dtype

    def score_batch(subwords: pa.Array):
        ids = Ragged.from_arrow(subwords, dtype)
        return [
            np.add.reduceat(
                broadcast_model.value.token_log_probabilities(ids), ids.offsets[:-1]
            )
            * math.log10(2)
        ]

    return with_computed_columns(
        encoded, col("subwords"), score_batch, "score double", _SCORING_CHUNK_BYTES
    )


def _encode(
    texts: DataFrame, word_counts: WordCounts, encoder: SubwordEncoder
) -> DataFrame:
    """Materialise subword ids and word statistics per text. The generated ``row`` id is stable only once materialised."""
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)
    compute_word_stats = word_counts.tallier()

    def encode_batch(batch: pa.Array):
        ids = broadcast_encoder.value.encode(batch)
        return ids.to_arrow(), ids.lengths, *compute_word_stats(batch)

    encoded = with_computed_columns(
        texts,
        col("text"),
        encode_batch,
        f"subwords binary, n_subwords long, {WORD_STATS_SCHEMA}",
    )
    return materialise(
        encoded.drop("text").withColumn("row", monotonically_increasing_id()),
        "encoded-texts",
    )


def _compute_mean_update(
    df: DataFrame, model: AttentionModel, dtype: np.dtype, warm_up: bool
) -> np.ndarray:
    """Train on each shard of ``df`` and return the mean model state update, weighted by token count."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    state_size = model.parameters.state.size
    part_starts = np.arange(1, _STATE_PARTS) * state_size // _STATE_PARTS

    def train_shard(shard: int, batches: Iterator[pa.RecordBatch]):
        local_model = copy.deepcopy(broadcast_model.value)
        num_tokens = 0
        for batch in batches:
            ids = Ragged.from_arrow(batch["subwords"], dtype)
            local_model.fit(ids, warm_up and not num_tokens)
            num_tokens += len(ids.values)
        # Append the shard's weight as an extra element after the state.
        delta = (
            np.append(
                local_model.parameters.state - broadcast_model.value.parameters.state,
                np.float32(1),
            )
            * num_tokens
        )
        nonzero_indices = np.flatnonzero(delta)
        for part, indices in enumerate(
            np.split(nonzero_indices, np.searchsorted(nonzero_indices, part_starts))
        ):
            yield [shard // _SHARDS_PER_SUM * _STATE_PARTS + part], [indices], [
                delta[indices]
            ]

    def sum_deltas(_: int, batches: Iterator[pa.RecordBatch]):
        total = np.zeros(state_size + 1)
        for batch in batches:
            np.add.at(
                total,
                batch["indices"].flatten().to_numpy(),
                batch["values"].flatten().to_numpy().astype(float),
            )
        yield np.flatnonzero(total), total[total != 0]

    schema = "sum long, indices array<long>, values array<float>"
    deltas = map_groups(df, "shard", ["draw", "subwords"], train_shard, schema)
    sums = sum_by_index(
        map_groups(deltas, "sum", [], sum_deltas, "index long, value double"),
        state_size + 1,
    )
    broadcast_model.destroy()
    return (sums[:-1] / max(sums[-1], 1)).reshape(model.parameters.state.shape)
