"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.joins import skew_join
from emberline.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges with `high` > `low`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long chains halve in length
    with each iteration. Neighbours are aggregated with `min` and never collected into a list.
    """
    while True:
        edges = checkpoint(edges.distinct())
        if _is_star_forest(edges):
            return edges

        # Large-star: reconnect each node's larger neighbours to its smallest neighbour.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = skew_join(edges, min_neighbours, ["low"], "left")
        edges = checkpoint(large_star.selectExpr("high", "coalesce(least, low) AS low"))

        # Small-star: reconnect each node's smaller neighbours to the smallest of them.
        small_star = skew_join(edges, _min_neighbours(edges), ["high"])
        edges = small_star.selectExpr(
            "IF(low = least, high, low) AS high", "least AS low"
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, leaves)")
    nodes = endpoints.groupBy("node").agg(
        (F.max("leaves") & (F.count("*") > 1)).alias("unsettled")
    )
    return not nodes.select(F.max("unsettled")).first()[0]
