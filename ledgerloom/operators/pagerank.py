"""Personalised PageRank on a bipartite graph, such as payers and payees.

Nodes are indexed first, so that the iterations join and aggregate on integers rather than strings.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from ledgerloom.execution import cached, fits_broadcast, map_concurrently, materialise
from ledgerloom.operators.joins import SaltingPlan, skew_aware_join, plan_salting

STEPS_PER_CHECKPOINT = 5
# Scores must be rebroadcast at every step, so a broadcast join is only worthwhile for a small number of them.
MAX_BROADCAST_SCORES = 200_000

ScorePropagator = Callable[[DataFrame], DataFrame]


def bipartite_pagerank(
    edges: DataFrame,
    left_col: str,
    right_col: str,
    personalisation: DataFrame,
    iterations: int,
    damping: float,
) -> tuple[DataFrame, DataFrame]:
    """Return ``node`` and ``score`` DataFrames for the left and right nodes after ``iterations``.

    Args:
        edges: materialised rows of ``left_col``, ``right_col`` and ``weight``, one per undirected edge.
        personalisation: ``node`` and ``base`` for every left node. Provides the initial scores and the restart
            distribution, which receives ``1 - damping`` of the total score in each iteration.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    left_nodes, right_nodes = map_concurrently(
        edges.sparkSession,
        lambda node_col: _index_nodes(edges, node_col),
        (left_col, right_col),
    )
    node_lookups = {
        left_col: left_nodes.toDF(left_col, "left_strength", "left"),
        right_col: right_nodes.toDF(right_col, "right_strength", "right"),
    }
    indexed_edges = materialise(
        skew_aware_join(edges, node_lookups, row_id=struct(left_col, right_col)).drop(
            left_col, right_col
        ),
        "links",
    )
    initial_scores = materialise(
        personalisation.join(left_nodes, "node").select("number", "base"), "bases"
    )

    with (
        _score_propagator(
            indexed_edges, "left", "right", left_nodes, damping
        ) as propagate_to_right,
        _score_propagator(
            indexed_edges, "right", "left", right_nodes, damping
        ) as propagate_to_left,
    ):
        left_scores, right_scores = _run_iterations(
            initial_scores, propagate_to_right, propagate_to_left, iterations, damping
        )
    return (
        left_nodes.join(left_scores, "number").select("node", "score"),
        right_nodes.join(right_scores, "number").select("node", "score"),
    )


def _index_nodes(edges: DataFrame, node_col: str) -> DataFrame:
    nodes = edges.groupBy(col(node_col).alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    return materialise(
        nodes.withColumn("number", monotonically_increasing_id()), "nodes"
    )


def _run_iterations(
    initial_scores: DataFrame,
    propagate_to_right: ScorePropagator,
    propagate_to_left: ScorePropagator,
    iterations: int,
    damping: float,
) -> tuple[DataFrame, DataFrame]:
    """Run the power iteration and return the final left and right scores.

    One side's scores depend only on the other side's scores from the previous iteration. Each step therefore
    traverses the edges in one direction and carries two consecutive iterations, ``earlier`` and ``later``, which
    halves the number of rows joined.
    """
    restart = col("base") * (1 - damping)
    restart_scores = initial_scores.filter("base > 0").select(
        "number", restart.alias("earlier"), restart.alias("later")
    )
    scores = initial_scores.select(
        "number", col("base").alias("earlier"), restart.alias("later")
    )
    for step in range(1, iterations + 1):
        previous_scores = scores
        contributions = (
            propagate_to_right(scores)
            if step % 2
            else propagate_to_left(scores).unionByName(restart_scores)
        )
        scores = contributions.groupBy("number").agg(
            expr("sum(earlier) AS earlier"), expr("sum(later) AS later")
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step >= iterations - 1:
            scores = materialise(scores, "scores")

    target_scores = scores.selectExpr("number", "earlier AS score")
    source_scores = previous_scores.selectExpr("number", "later AS score")
    return (
        (source_scores, target_scores)
        if iterations % 2
        else (target_scores, source_scores)
    )


@contextmanager
def _score_propagator(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    source_nodes: DataFrame,
    damping: float,
) -> Iterator[ScorePropagator]:
    """Yield a function that propagates scores from ``source_col`` to ``target_col`` in proportion to edge weight.

    Only scores are shuffled or broadcast at each step. If ``source_nodes`` is too large to broadcast, the edges are
    partitioned and sorted by source node once, with high-degree nodes salted.
    """
    transition_weight = col("weight") / col(f"{source_col}_strength") * damping
    transitions = edges.select(source_col, target_col, transition_weight).toDF(
        "number", "target", "share"
    )
    salting_plan = SaltingPlan("number", {})
    join_keys = ["number"]
    if fits_broadcast(source_nodes) and source_nodes.count() <= MAX_BROADCAST_SCORES:
        join_strategy = "broadcast"
    else:
        join_strategy = "merge"
        [salting_plan] = plan_salting(transitions, join_keys, "target")
        if salting_plan.salts:
            join_keys = salting_plan.join_keys
            transitions = salting_plan.scatter(transitions, "target")
        transitions = transitions.repartition(*join_keys).sortWithinPartitions(
            *join_keys
        )

    def propagate(scores: DataFrame) -> DataFrame:
        source_scores = salting_plan.replicate(scores) if salting_plan.salts else scores
        return transitions.join(
            source_scores.hint(join_strategy), join_keys
        ).selectExpr(
            "target AS number", "earlier * share AS earlier", "later * share AS later"
        )

    with cached(transitions):
        yield propagate
