"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with the longest path, and no step produces more edges than the input has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import with_group_minimum
from martwright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root node to its `root`, the smallest node in its component."""
    graph = edges.where("node <> other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    graph = materialize(graph.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_large_star(graph))
        graph = materialize(_small_star(graph))
    return graph.selectExpr("high AS node", "low AS root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_minimum(
        _symmetrize_edges(edges), ["node"], "neighbour", "lowest"
    )
    return (
        adjacency.where("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, lowest) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_group_minimum(edges, ["high"], "low", "lowest")
    return adjacency.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf whose only neighbour is a root."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.where("lowest < node AND degree > 1").isEmpty()
