"""Distributed connected components. No step collects all of a node's neighbours in a single task."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, struct, xxhash64

from ledgerloom.execution import materialise
from ledgerloom.operators.joins import skew_aware_join

EDGE_COLUMNS = ("node", "neighbour")


def connected_components(
    input_edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the undirected ``input_edges`` (``node``, ``neighbour``) with its ``component``.

    Node ids are strings. The label is an arbitrary member of the component. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each task computes the components of its own chunk of edges, and every node is merged into
    the lowest-hash node that any task has connected it to. The graph shrinks by at least a constant factor
    per iteration, so even a long chain converges in a few iterations.
    """
    edges = _distinct_edges(input_edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _choose_representatives(edges, len(mappings), edges_per_chunk)
        mappings.append(mapping)
        edges = _distinct_edges(_contract_edges(edges, mapping))
    if not mappings:
        return edges.selectExpr("node", "neighbour AS component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        relabelled = skew_aware_join(
            mapping, {"component": final_labels}, row_id="node"
        )
        labels = materialise(
            relabelled.selectExpr("node", "coalesce(final, component) AS component"),
            "labels",
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("node <> neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialise(canonical_edges.distinct(), "edges")


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any chunk of edges.

    The helpers are nested so that they are serialised with the task and executors need not import this package.
    """

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        """Run union-find with path compression, linking each edge's higher root to its lower one until they match."""
        root = np.arange(num_nodes)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            chunk = pd.concat(
                [
                    first_batch,
                    *islice(batches, max(edges_per_chunk // len(first_batch) - 1, 0)),
                ]
            )
            hashes = pd.concat(
                chunk.set_index(column)[f"{column}_hash"] for column in EDGE_COLUMNS
            )
            sorted_nodes = hashes[~hashes.index.duplicated()].sort_values().index
            endpoints = np.array(
                [sorted_nodes.get_indexer(chunk[column]) for column in EDGE_COLUMNS]
            )
            yield pd.DataFrame(
                {
                    "node": sorted_nodes,
                    "root": sorted_nodes[find_roots(endpoints, len(sorted_nodes))],
                }
            )

    hashed_edges = edges.withColumns(
        {f"{column}_hash": xxhash64(lit(seed), column) for column in EDGE_COLUMNS}
    )
    candidates = hashed_edges.mapInPandas(
        find_local_components, "node string, root string"
    )
    representative = min_by("root", xxhash64(lit(seed), "root")).alias("component")
    return materialise(candidates.groupBy("node").agg(representative), "merges")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = {
        column: mapping.toDF(column, f"merged_{column}") for column in EDGE_COLUMNS
    }
    joined = skew_aware_join(edges, lookups, row_id=struct(*EDGE_COLUMNS))
    return joined.selectExpr(
        *(f"merged_{column} AS {column}" for column in EDGE_COLUMNS)
    )
