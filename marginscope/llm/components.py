"""Join-based connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from marginscope.sources.scratch import StagingArea


def connected_components(edge_list: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable node.

    The smallest node of a component has no row. Each iteration hooks every node to its smallest
    neighbour, halves the paths and reattaches the other edges to the parents (Liu and Tarjan,
    "Simple Concurrent Connected Components Algorithms", 2022), so a chain converges in O(log n)
    iterations and the edge count never grows. The result is valid for the lifetime of ``staging``.
    """
    edges = staging.store(
        _orient_edges(edge_list, *map(col, edge_list.columns)).distinct()
    )
    while True:
        parents = staging.store(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        grandparents = parents.toDF("lower", "grandparent")
        joined = edges.join(parents, "node").join(grandparents, "lower", "left")
        is_parent_edge = col("lower") == col("parent")
        updated_edges = _orient_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("grandparent", "lower"),
            (~is_parent_edge | col("grandparent").isNotNull()).alias("moved"),
        )
        deduplicated = updated_edges.groupBy("node", "lower").agg(
            F.max("moved").alias("moved")
        )
        next_edges, changed_count = staging.store_counting(deduplicated, col("moved"))
        staging.release(edges, parents)
        edges = next_edges
        if not changed_count:
            return edges.select("node", col("lower").alias("component"))


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_columns: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return edges.select(*endpoints, *extra_columns).where("node > lower")
