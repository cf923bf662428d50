"""Graph reachability over paths of arbitrary length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from freshet.operators.keys import union_all
from freshet.scratch import materialize_with_metric


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``(origin, node, steps)`` with the shortest distance from the origin's start nodes.

    ``start_nodes`` has the columns ``origin`` and ``node``; ``edges`` has ``node`` and ``next``. Origins and
    nodes must have the same type. Each iteration doubles the jump length, so a chain of n edges takes log2(n)
    iterations. The loop stops once no new node is reached, so it also terminates on cyclic graphs.
    """
    paths = start_nodes.selectExpr("origin", "node", "0L AS steps", "false AS is_jump")
    jumps = edges.dropna().selectExpr(
        "node AS origin", "next AS node", "1L AS steps", "true AS is_jump"
    )
    state = union_all([paths, jumps]).distinct()
    jump_length = 1
    while True:
        jump_edges = state.filter("is_jump").selectExpr(
            "origin AS node", "node AS next"
        )
        extended_paths = state.join(jump_edges, "node").select(
            "origin",
            col("next").alias("node"),
            (col("steps") + jump_length).alias("steps"),
            "is_jump",
        )
        shortest_paths = (
            union_all([state.filter("NOT is_jump"), extended_paths])
            .groupBy("origin", "node", "is_jump")
            .agg(F.min("steps").alias("steps"))
        )
        is_new = ~col("is_jump") & (col("steps") >= jump_length)
        state, new_path_count = materialize_with_metric(
            shortest_paths, "paths", count_if(is_new)
        )
        if not new_path_count:
            return state.filter("NOT is_jump").drop("is_jump")
        jump_length *= 2
