"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the lowest-hash node among itself and its neighbours. The
graph shrinks by a constant factor each time, so even a chain of n nodes takes about log n
iterations, each cheaper than the last. A node whose degree in the previous iteration far exceeded
that of the other candidates takes priority regardless of hash, so a hub and its neighbours merge in
one iteration. No step collects a whole component or adjacency list into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.filters import has_rows
from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.workspace import checkpoint, stage


def linked_components(
    memberships: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Find components of nodes connected by shared link keys, directly or transitively.

    Args:
        memberships: Pairs of node and link key, without nulls. It is read twice.
        node_col: The node column.
        link_cols: The columns that form the link key.

    Returns:
        The node column and ``component`` for each node that is connected to another.
    """
    hubs = memberships.groupBy(*link_cols).agg(
        F.min(node_col).alias("_hub"), F.count("*").alias("_members")
    )
    hubs = checkpoint(hubs.filter("_members > 1"))
    # A star connects the same nodes as a clique, with only one edge per node.
    star_edges = salted_join(
        memberships, hubs, link_cols, weight="_members", spread_by=[node_col]
    )
    return connected_components(star_edges.select(node_col, "_hub")).withColumnRenamed(
        "node", node_col
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, a member node's ID."""
    edges = _simple_graph(
        edges.toDF("a", "b"),
        _edge_endpoint("a", F.lit(0)),
        _edge_endpoint("b", F.lit(0)),
    )
    merges: list[DataFrame] = []
    while has_rows(edges):
        leaders = _elect_leaders(edges, seed=len(merges))
        merges.append(leaders)
        edges = _contract_graph(edges, leaders)

    if not merges:
        return edges.selectExpr("a AS node", "b AS component")
    components = merges.pop().selectExpr("node", "leader AS component")
    for leaders in reversed(merges):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = count_and_salt_join(
            leaders, leader_components, ["leader"], spread_by=["node"], how="left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _edge_endpoint(node_col: str, priority: Column) -> Column:
    """Build an endpoint struct. ``priority`` is the log-scaled degree from the last iteration."""
    return F.struct(F.col(node_col).alias("node"), priority.alias("pull"))


def _simple_graph(edges: DataFrame, one: Column, other: Column) -> DataFrame:
    """Drop self-loops and duplicate edges, returning ``a``, ``b``, ``pull_a`` and ``pull_b``."""
    endpoints = edges.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    )
    return stage(
        endpoints.filter("a.node <> b.node")
        .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .agg(F.max("a.pull").alias("pull_a"), F.max("b.pull").alias("pull_b"))
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        neg_priority = -F.col(f"pull_{endpoint}")
        node_hash = F.xxhash64(endpoint, F.lit(seed))
        return F.struct(
            neg_priority.alias("weakness"),
            node_hash.alias("draw"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    leader = F.min("offer")["node"]
    return stage(
        candidates.groupBy("node").agg(
            leader.alias("leader"), F.count("*").alias("degree")
        )
    )


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    merged = _edge_endpoint("leader", F.log2("degree").cast("int"))
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        leader_lookup = leaders.select(
            F.col("node").alias(endpoint), "degree", merged.alias(f"merged_{endpoint}")
        )
        joined = salted_join(
            edges,
            leader_lookup,
            [endpoint],
            weight="degree",
            spread_by=[other_endpoint],
        )
        edges = joined.drop("degree")
    return _simple_graph(edges, F.col("merged_a"), F.col("merged_b"))
