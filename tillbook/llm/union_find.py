"""Union-find over a table of parent pointers, using only DataFrame operations.

Each edge starts as a pointer from its larger id to its smaller id. In every iteration, a node with
several parents attaches the others to the smallest (union), and every pointer then jumps to its
grandparent (path compression). The pointer count never grows, path lengths halve, and no step
collects a whole component or a node's neighbours into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.llm.corpus import materialise
from tillbook.operators.joins import salted_join


def union_find(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``id`` with the smallest id in its connected ``component``.

    ``edges`` has two id columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    endpoints = edges.toDF("a", "b").filter("a <> b")
    pointers = endpoints.selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
    while True:
        nodes, converged = _find_roots(pointers)
        if converged:
            return nodes.selectExpr("id", "root AS component")
        pointers = materialise(_compress_paths(_union(pointers, nodes), nodes))


def _find_roots(pointers: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's ``root`` (smallest parent, or itself) and whether all trees are flat."""
    endpoints = pointers.selectExpr("explode(array(id, parent)) AS id", "parent")
    nodes = endpoints.groupBy("id").agg(
        F.min("parent").alias("root"),
        F.count_if(F.col("parent") < F.col("id")).alias("parents"),
        F.count("*").alias("degree"),
    )
    unconverged = Observation()
    nodes = materialise(
        nodes.observe(unconverged, F.expr("count_if(parents > 0 AND degree > 1) AS n"))
    )
    return nodes, not unconverged.get["n"]


def _union(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    multi_parent = nodes.filter("parents > 1")
    joined = salted_join(
        pointers, multi_parent, ["id"], weight="parents", spread_by=["parent"]
    )
    reparented = joined.filter("parent <> root").selectExpr(
        "parent AS id", "root AS parent"
    )
    return reparented.union(nodes.filter("parents > 0").select("id", "root"))


def _compress_paths(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    parent_roots = nodes.selectExpr("id AS parent", "root", "degree")
    joined = salted_join(
        pointers, parent_roots, ["parent"], weight="degree", spread_by=["id"]
    )
    return joined.selectExpr("id", "root AS parent")
