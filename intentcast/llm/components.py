"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from intentcast.llm.frames import checkpoint_compact, join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum id in its component.

    Roots have no row of their own. In each iteration, a node's edge to its minimum neighbour is
    redirected to that neighbour's own minimum (pointer jumping), which halves every path. Its other
    edges are reattached to the minimum neighbour (hooking). The edge count never grows, and no task
    has to hold an entire component in memory.
    """
    edges = checkpoint_compact(_normalize_edges(edges))
    while True:
        parents = checkpoint_compact(
            edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        joined = join_lookup(edges, parents, "node", "root")
        joined = join_lookup(joined, parents.toDF("root", "beyond"), "root", "node")
        is_parent_edge = col("root") == col("smallest")
        if not joined.filter(~is_parent_edge | col("beyond").isNotNull()).count():
            return edges
        src = when(is_parent_edge, col("node")).otherwise(col("smallest"))
        edges = checkpoint_compact(
            _normalize_edges(joined.select(src, coalesce("beyond", "root")))
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
