"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aforo.operators.expand import expand_rows
from aforo.storage import materialize, materialize_and_count

# About a second of work and a few tens of megabytes for one task.
SMALL_GRAPH_EDGES = 200_000


def connected_components(
    edges: DataFrame, group_col: str, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Find the connected components of one undirected graph per group; ``edges`` has endpoints ``a`` and ``b``.

    Returns ``group_col``, ``node`` and ``component`` for every node with an edge. A component is identified
    by one of its nodes. Each iteration merges every node into the neighbour with the smallest hash, so the
    graph keeps shrinking and even a long chain converges in a logarithmic number of iterations. Once the
    total edge count is at most ``small_graph_edges``, each group is finished within a single task.
    """
    leader_mappings = []
    for iteration in count():
        edges, n_edges = materialize_and_count(
            edges.filter(col("a") != col("b")).distinct(), "edges"
        )
        if n_edges <= small_graph_edges:
            break
        leader_mappings.append(
            materialize(_choose_leaders(edges, group_col, iteration), "merges")
        )
        edges = _contract_edges(edges, leader_mappings[-1], group_col)

    labels = _label_components_locally(edges, group_col)
    for mapping in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = mapping.join(leader_labels, [group_col, "leader"], "left").select(
            group_col, "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, group_col: str, iteration: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(side, lit(iteration)).alias("rank"), col(side).alias("id"))
        for side in "ab"
    ]
    candidates = edges.select(
        group_col,
        explode(array("a", "b")).alias("node"),
        least(*endpoints).alias("offer"),
    )
    return candidates.groupBy(group_col, "node").agg(
        F.min("offer")["id"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, group_col: str) -> DataFrame:
    for side in "ab":
        endpoint_leaders = leaders.withColumnsRenamed(
            {"node": side, "leader": f"leader_{side}"}
        )
        edges = edges.join(endpoint_leaders, [group_col, side])
    leader_cols = ("leader_a", "leader_b")
    return edges.select(
        group_col, least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )


def _label_components_locally(edges: DataFrame, group_col: str) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    graphs = edges.groupBy(group_col).agg(collect_list(array("a", "b")).alias("edges"))
    return expand_rows(
        graphs,
        _union_find_labels,
        ["edges"],
        f"node {node_type}, component {node_type}",
        keep=[group_col],
    )


def _union_find_labels(edges: list[list]) -> Iterator[tuple]:
    """Yield (node, component) pairs using union-find with path halving."""
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    for node in parent:
        yield node, find_root(node)
