"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are hash-partitioned by id, so duplicate vectors do not skew the shards. Queries are batched into blocks
and replicated to every shard, and the per-shard results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from ledgerloom.execution import materialise
from ledgerloom.llm.ragged import run_offsets
from ledgerloom.llm.tasks import map_groups, map_partitions
from ledgerloom.llm.vantage_tree import VantagePointTree

RELAXATION = 5.0
# Target number of vector components per shard and per query block.
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 17


@dataclass(frozen=True)
class VantagePointIndex:
    """Nearest-neighbour index, stored as one row per tree. Build it once and reuse it across searches.

    Indexed rows and queries both need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if
    its id is null, or if its vector is null, empty, all zeros, or contains a null or non-finite component. Rows are
    deduplicated by id, keeping the smallest vector in sort order. Only vectors of the same dimension are compared.
    """

    trees: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, shard_values: int = SHARD_VALUES
    ) -> VantagePointIndex:
        """Index all valid rows of ``embeddings``."""

        def build_trees(shard: int, batches: Iterator[pa.RecordBatch]):
            for ids, vectors in _iter_matrices(batches):
                tree = VantagePointTree.build(ids, vectors)
                yield [shard], [vectors.shape[1]], *(
                    [array.tobytes()] for array in (tree.ids, tree.vectors, tree.radii)
                )

        schema = "shard long, dimensions int, ids binary, vectors binary, radii binary"
        return cls(
            materialise(
                _map_embedding_shards(embeddings, shard_values, build_trees, schema),
                "vantage-trees",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VantagePointIndex:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = RELAXATION,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Find up to ``k`` nearest neighbours for each query, excluding the row with the query's own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision distance as ``score``. Ties go
        to the smaller id. The result is empty if there are no queries or indexed rows. A ``relaxation`` of 1 gives an
        exact search. Larger values prune more, and any missed vector is at least as far away as the k-th distance
        divided by ``relaxation``.
        """
        if relaxation < 1 or k < 1:
            raise ValueError(
                "Neither the relaxation nor the number of neighbours can be less than one"
            )

        def build_query_blocks(block: int, batches: Iterator[pa.RecordBatch]):
            for ids, vectors in _iter_matrices(batches):
                yield [block], [vectors.shape[1]], [ids.tobytes()], [vectors.tobytes()]

        def search_partition(batches: Iterator[pa.RecordBatch]):
            for pair in (row for batch in batches for row in batch.to_pylist()):
                ids, query_ids = (
                    np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids")
                )
                shape = (-1, pair["dimensions"])
                vectors, query_vectors = (
                    np.frombuffer(pair[name]).reshape(shape)
                    for name in ("vectors", "queries")
                )
                tree = VantagePointTree(ids, vectors, np.frombuffer(pair["radii"]))
                yield tree.search(query_ids, query_vectors, k, relaxation).found()

        schema = "block long, dimensions int, query_ids binary, queries binary"
        blocks = materialise(
            _map_embedding_shards(queries, block_values, build_query_blocks, schema),
            "query-blocks",
        )
        join_keys = ["shard", "block", "dimensions"]
        pairs = (
            _replicate_rows(self.trees, "block", blocks)
            .hint("merge")
            .join(_replicate_rows(blocks, "shard", self.trees), join_keys)
        )
        candidates = map_partitions(
            pairs, search_partition, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def recall(
        self, queries: DataFrame, k: int = 10, relaxation: float = RELAXATION
    ) -> float:
        """Compute recall@k against an exact search, for tuning ``relaxation`` on real data."""
        exact = self.search(queries, k, relaxation=1).select("query_id", "vec_id")
        joined = exact.join(
            self.search(queries, k, relaxation), ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            coalesce(try_divide(count("rank"), count("*")), lit(1.0))
        ).first()[0]


def _map_embedding_shards(
    embeddings: DataFrame, shard_values: int, func, schema: str
) -> DataFrame:
    """Hash-partition valid rows into shards of about ``shard_values`` components and apply ``func`` to each shard."""
    valid = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    num_shards = (
        valid.agg(F.sum(size("embedding"))).first()[0] or 0
    ) // shard_values + 1
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sharded = deduplicated.withColumn(
        "portion", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    return map_groups(sharded, "portion", [size("embedding"), "vec_id"], func, schema)


def _iter_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and vector matrix for each distinct embedding size in a shard."""
    rows = pa.concat_batches(list(batches))
    bounds = run_offsets(rows["embedding"].value_lengths().to_numpy()).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        vectors = (
            rows["embedding"][start:stop]
            .flatten()
            .cast(pa.float64())
            .to_numpy()
            .reshape(stop - start, -1)
        )
        yield rows["vec_id"][start:stop].to_numpy(), vectors


def _replicate_rows(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Replicate each row of ``df`` for every value of ``column`` from 0 to its maximum in ``reference_df``."""
    max_value = reference_df.agg(F.max(column)).first()[0] or 0
    return df.withColumn(column, explode(sequence(lit(0), lit(max_value).cast("long"))))
