"""Tests for vantage-point tree nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import queries
from ledgerloom.llm.neighbours import VantagePointIndex
from ledgerloom.llm.vantage_tree import VantagePointTree
from tests.support import bag

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        nearest = sorted(
            (math.dist(query, v), i)
            for i, v in vectors.items()
            if i != query_id and len(v) == len(query)
        )
        rows += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_sample_recall_is_at_least_90_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert bag(row[:2] for row in actual) == bag(row[:2] for row in expected)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(spark, as_if_large):
    points = np.random.default_rng(0).integers(1, 12, (900, 3)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = spark.createDataFrame(list(vectors.items()), SCHEMA).coalesce(2)
    index = VantagePointIndex.build(embeddings_df, shard_values=1000)
    query_df = embeddings_df.filter("vec_id % 10 = 0")
    neighbours_df = index.search(query_df, k=7, relaxation=1, block_values=100)
    assert bag(neighbours_df) == bag(
        brute_force_neighbours(vectors, range(0, 900, 10), 7)
    )
    assert 0.5 < index.recall(query_df, k=40, relaxation=1000) < 1


def test_pruning_and_relaxation_reduce_comparisons():
    vectors = np.random.default_rng(0).normal(size=(20_000, 4))
    tree = VantagePointTree.build(np.arange(20_000), vectors)
    query_ids = np.arange(100)
    exact_count, relaxed_count = (
        tree.search(query_ids, vectors[query_ids], 10, factor).compared
        for factor in (1, 5)
    )
    assert 2 * relaxed_count < exact_count < 0.2 * 100 * 20_000


def test_handles_edge_case_vectors(spark, tmp_path):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [2.0**127, -1.0],
        4: [0.0, 2.0],
        5: [1.0, 2.0, 3.0],
        6: [1.0, 2.0, 5.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        (1, [1.0, 0.0]),
        (4, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    clashing_columns = dict.fromkeys(["portion", "score"], lit("clash"))
    embeddings_df = (
        spark.createDataFrame(rows, SCHEMA).coalesce(2).withColumns(clashing_columns)
    )
    VantagePointIndex.build(embeddings_df).save(str(tmp_path / "index"))
    index = VantagePointIndex.load(spark, str(tmp_path / "index"))
    assert bag(index.search(embeddings_df)) == bag(
        brute_force_neighbours(valid, valid, 10)
    )
    assert index.search(embeddings_df.limit(0)).collect() == []
    assert (
        VantagePointIndex.build(embeddings_df.limit(0)).search(embeddings_df).collect()
        == []
    )
