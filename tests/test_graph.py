"""Tests that compare graph operators with brute-force reference implementations."""

import random
from collections import defaultdict

import pytest

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.pagerank import bipartite_pagerank
from tests.support import settings

_rng = random.Random(11)
GRAPHS = {
    "long chain": [(f"n{n:04d}", f"n{n + 1:04d}") for n in range(1000)],
    "hub": [("hub", f"n{n}") for n in range(3000)]
    + [("x", "y"), ("y", "x"), ("x", "y")],
    "scattered": [
        (f"n{_rng.randrange(400)}", f"n{_rng.randrange(400)}") for _ in range(220)
    ],
    "loops and nulls": [("a", "a"), ("b", None), (None, None)],
}


def _brute_force_components(edges):
    components = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = components.setdefault(src, {src})
            for node in set(components.get(dst, {dst})):
                merged.add(node)
                components[node] = merged
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


@pytest.mark.parametrize("edges_per_chunk", [20, 10_000])
@pytest.mark.parametrize(
    ("graph", "broadcast_limit"),
    [*((graph, "10MB") for graph in GRAPHS), ("hub", "-1")],
)
def test_connected_components_match_brute_force(
    spark, graph, broadcast_limit, edges_per_chunk
):
    edges_df = spark.createDataFrame(GRAPHS[graph], "node string, neighbour string")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with settings(spark, conf):
        labels = connected_components(edges_df, edges_per_chunk).collect()
    components = defaultdict(set)
    for label in labels:
        components[label.component].add(label.node)
    assert set(map(frozenset, components.values())) == _brute_force_components(
        GRAPHS[graph]
    )
    assert len(labels) == sum(map(len, components.values()))
    assert all(component_id in nodes for component_id, nodes in components.items())


def _brute_force_pagerank(edges, base_scores, iterations, damping):
    neighbours = defaultdict(dict)
    for left, right, weight in edges:
        neighbours["left", left]["right", right] = neighbours["right", right][
            "left", left
        ] = weight
    initial_scores = scores = {
        (side, node): base_scores[node] if side == "left" else 0.0
        for side, node in neighbours
    }
    for _ in range(iterations):
        next_scores = {
            node: (1 - damping) * base for node, base in initial_scores.items()
        }
        for node, weights in neighbours.items():
            total_weight = sum(weights.values())
            for neighbour, weight in weights.items():
                next_scores[neighbour] += damping * scores[node] * weight / total_weight
        scores = next_scores
    return scores


@pytest.mark.parametrize(
    ("iterations", "broadcast_limit"),
    [(1, "10MB"), (2, "10MB"), (7, "10MB"), (7, "-1")],
)
def test_pagerank_matches_brute_force_with_hubs_and_overlapping_ids(
    spark, iterations, broadcast_limit
):
    rng = random.Random(13)
    pairs = {(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(500)}
    pairs |= (
        {("hub", f"n{n}") for n in range(2000)}
        | {(f"n{n}", "hub") for n in range(2000)}
        | {("far", "away")}
    )
    edges = [(*pair, rng.randint(1, 9)) for pair in sorted(pairs)]
    base_scores = {left: 0.5 if left in ("n1", "n2") else 0.0 for left, _ in pairs}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        score_dfs = bipartite_pagerank(
            spark.createDataFrame(edges, "payer string, payee string, weight long"),
            "payer",
            "payee",
            spark.createDataFrame(
                list(base_scores.items()), "node string, base double"
            ),
            iterations,
            0.85,
        )
    scores = {
        (side, row.node): row.score
        for side, df in zip(("left", "right"), score_dfs)
        for row in df.collect()
    }
    assert scores == pytest.approx(
        _brute_force_pagerank(edges, base_scores, iterations, 0.85), abs=1e-14
    )
    assert sum(scores.values()) == pytest.approx(1)
