"""Exact top-k inner product search, implemented as a Voronoi-partitioned k-nearest-neighbour join.

An extra coordinate maps all data vectors onto a sphere, where a higher inner product means a shorter distance. Queries
and data are partitioned into cells by nearest pivot, and per-cell statistics bound the distance to any query's k-th
neighbour. A vector is replicated only to the query groups for which it may lie within that bound, and each group is
searched locally (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).

Each group's queries and data are split into blocks, so a skewed cell increases the task count but not the task size.
Distances are used only for pruning, with a margin for rounding error; scores are exact integers. If the vectors are
not clustered, nothing can be pruned and every query block is compared with all data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from freshet.scratch import materialize, materialize_with_metric
from freshet.sources.local import local_rows

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_TASK_KEY = ["group", "query_block", "data_block"]
_SCORE_BATCH_SIZE = 2**20
# Unit-sphere distances are square roots of differences of squares, so they are only accurate to about 1e-7.
_MARGIN = 1e-5


@dataclass(frozen=True)
class Pivots:
    """Pivot points on the unit sphere, onto which data with squared norm up to ``radius_squared`` is mapped."""

    points: np.ndarray
    radius_squared: float

    def nearest(self, vector: Column, is_query: bool) -> Column:
        """Return a struct with the index of the nearest pivot (``cell``) and the ``distance`` to it."""

        @arrow_udf("struct<cell: int, distance: double>")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, self.points.shape[1] - 1)
            distances = _pairwise_distances(
                _lift_to_unit_sphere(matrix, None if is_query else self.radius_squared),
                self.points,
            )
            fields = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
            return pa.StructArray.from_arrays(fields, names=["cell", "distance"])

        return assign_cell(vector)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null if the vector or any component is null or non-finite."""
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    block_rows: int = 8192,
    group_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` inner products with ``data`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Matches with the query's own id are excluded, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded. The result is empty if either input is
    empty. Raises ``ValueError`` if the norms are large enough for a score to overflow 64 bits.

    ``pivots`` vectors are sampled from the data by hash. Neighbouring cells are added to a group until it has
    ``group_queries`` queries, and each task processes at most about ``block_rows`` rows from each input.
    """
    spark = data.sparkSession
    (queries, query_stats), (data, data_stats) = _filter_valid_vectors(
        queries
    ), _filter_valid_vectors(data)
    if not (query_stats.rows and data_stats.rows):
        return local_rows(spark, [], _RESULT_SCHEMA)
    max_score = math.sqrt(query_stats.length_squared * data_stats.length_squared)
    if max_score >= 2**63:
        raise ValueError("inner products of these vectors may not fit into 64 bits")
    dim = max(query_stats.width, data_stats.width)

    pivot_vectors = data.orderBy(xxhash64("vec_id")).limit(pivots).toArrow()["vector"]
    radius_squared = data_stats.length_squared or 1.0
    cells = Pivots(
        np.unique(
            _lift_to_unit_sphere(_to_matrix(pivot_vectors, dim), radius_squared), axis=0
        ),
        radius_squared,
    )
    queries, data = (
        materialize(
            df.withColumn("home", cells.nearest("vector", is_query)).select(
                *df.columns, "home.*"
            ),
            "cells",
        )
        for df, is_query in ((queries, True), (data, False))
    )
    groups, routes = plan_replication(
        queries, data, cells, k, block_rows, group_queries
    )

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        block = pmod(F.hash("vec_id"), col(f"{block_col}s")).alias(block_col)
        replicas = explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        )
        return df.select("group", block, replicas, "vec_id", "vector")

    def search_block(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        # float64 multiplication is much faster than int64, and is exact as long as no sum can exceed 2 ** 53.
        return _local_top_k(
            query_rows, data_rows, k, dim, np.float64 if max_score < 2**52 else np.int64
        )

    query_blocks = assign_blocks(
        queries.join(broadcast(groups), "cell"), "query_block", "data_block"
    )
    routed = data.join(broadcast(routes), "cell").filter("distance >= least_distance")
    tasks = query_blocks.groupBy(*_TASK_KEY).cogroup(
        assign_blocks(routed, "data_block", "query_block").groupBy(*_TASK_KEY)
    )
    candidates = tasks.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def plan_replication(
    queries: DataFrame,
    data: DataFrame,
    cells: Pivots,
    k: int,
    block_rows: int,
    group_queries: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the group of each query cell, and the ``least_distance`` replication threshold per data cell and group.

    The size of both tables is bounded by the square of the number of pivots.
    """
    pivot_distances = _pairwise_distances(cells.points, cells.points)
    query_counts, query_radius = _compute_cell_stats(queries, len(pivot_distances))
    data_counts, data_radius = _compute_cell_stats(data, len(pivot_distances))

    # By the triangle inequality via both pivots, each query has k + 1 vectors within ``knn_bound``; one may be itself.
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = (
        data.select("cell", "distance", rank.alias("place"))
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    path_lengths = np.sort(
        pivot_distances[:, closest["cell"].to_numpy()] + closest["distance"].to_numpy(),
        axis=1,
    )
    knn_bound = query_radius + (path_lengths[:, k] if len(closest) > k else np.inf)
    min_distance = pivot_distances - (query_radius + knn_bound)[:, None] - _MARGIN

    groups, routes = [], []
    for group, query_cells in enumerate(
        _group_neighbouring_cells(pivot_distances, query_counts, group_queries)
    ):
        bounds = min_distance[query_cells].min(axis=0)
        data_cells = np.flatnonzero((data_counts > 0) & (bounds <= data_radius))
        num_blocks = [
            math.ceil(n.sum() / block_rows)
            for n in (query_counts[query_cells], data_counts[data_cells])
        ]
        groups += [(cell, group, *num_blocks) for cell in query_cells]
        routes += [
            (cell, group, *num_blocks, bounds[cell]) for cell in data_cells.tolist()
        ]
    schema = "cell int, group int, query_blocks int, data_blocks int"
    spark = data.sparkSession
    return local_rows(spark, groups, schema), local_rows(
        spark, routes, f"{schema}, least_distance double"
    )


def _filter_valid_vectors(vectors: DataFrame):
    """Return valid vectors deduplicated by id, with their row count and maximum ``width`` and ``length_squared``."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats_expr = struct(
        F.count("*").alias("rows"),
        F.max(size("vector")).alias("width"),
        F.max("squared").alias("length_squared"),
    )
    deduplicated = (
        valid.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("squared", squared_norm)
    )
    materialized, stats = materialize_with_metric(deduplicated, "vectors", stats_expr)
    return materialized.drop("squared"), stats


def _compute_cell_stats(
    assignments: DataFrame, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(cells, np.int64)
    radius = np.zeros(cells)
    for cell, count, max_distance in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radius[cell] = count, max_distance
    return counts, radius


def _group_neighbouring_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, group_size: int
) -> list[list[int]]:
    """Greedily group non-empty cells, combining a seed cell with its nearest unassigned neighbours."""
    unassigned, groups = np.flatnonzero(counts), []
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(np.cumsum(counts[unassigned]), group_size) + 1
        groups.append(unassigned[:num_cells].tolist())
        unassigned = unassigned[num_cells:]
    return groups


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), dim), np.int64)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _lift_to_unit_sphere(
    matrix: np.ndarray, radius_squared: float | None
) -> np.ndarray:
    """Scale data uniformly and add a coordinate to reach unit norm. With no radius, normalize and zero-pad queries."""
    squared_norms = np.square(matrix, dtype=np.float64).sum(axis=1, keepdims=True)
    if radius_squared is None:
        return np.hstack(
            [
                matrix / np.sqrt(np.maximum(squared_norms, 1)),
                np.zeros_like(squared_norms),
            ]
        )
    return np.hstack(
        [
            matrix / math.sqrt(radius_squared),
            np.sqrt(np.maximum(1 - squared_norms / radius_squared, 0)),
        ]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _local_top_k(
    queries: pa.Table, data: pa.Table, k: int, dim: int, dtype: type
) -> pa.Table:
    """Return at least the top ``k`` matches per query in a block. One extra is selected to allow for a self-match."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = (
        _to_matrix(table["vector"], dim).astype(dtype) for table in (queries, data)
    )
    num_candidates = min(k + 1, len(data))
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(data), 1))
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if num_candidates else 0, batch_size):
        scores = query_matrix[start : start + batch_size] @ data_matrix.T
        cutoff = np.partition(scores, -num_candidates, axis=1)[:, -num_candidates, None]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        max_ties = num_candidates - above_cutoff.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_cutoff | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
        )
        results.append(
            np.stack(
                [
                    query_ids[start + rows],
                    data_ids[columns],
                    scores[rows, columns].astype(np.int64),
                ]
            )
        )
    pairs = np.hstack(results)
    return pa.table(
        list(pairs[:, pairs[0] != pairs[1]]), names=["query_id", "vec_id", "score"]
    )
