"""Distributed connected components using the large-star/small-star algorithm.

Edges are redirected to smaller nodes until every component is a star centred on its minimum node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and long chains halve with each
iteration. Neighbours are only aggregated with ``min``, so no task holds a high-degree node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from freshet.operators.keys import forget_partitioning
from freshet.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must be distinct pairs with ``low < high``.
    """
    edges = materialize(edges.select("low", "high"), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return forget_partitioning(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()
