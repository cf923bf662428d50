"""Tests that compare the Voronoi top-k join with a brute-force inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from freshet.llm import neighbors
from freshet.llm.neighbors import quantize, top_inner_products
from freshet.llm.queries import nearest_vectors, load_reference_sql
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_prunes_clusters_without_losing_neighbors(table, monkeypatch):
    rng, plans = np.random.default_rng(0), []
    plan_replication = neighbors.plan_replication
    monkeypatch.setattr(
        neighbors,
        "plan_replication",
        lambda *args: plans.append(plan_replication(*args)) or plans[0],
    )
    vectors = 1000 * np.eye(6, dtype=int)[np.arange(900) % 6] + rng.integers(
        -9, 9, (900, 6)
    )
    data = list(enumerate(vectors.tolist()))
    queries = data[::7]
    result = top_inner_products(
        table(queries, VECTORS_SCHEMA),
        table(data, VECTORS_SCHEMA),
        5,
        40,
        block_rows=100,
        group_queries=1,
    )
    assert_rows_equal(result, brute_force_top_k(queries, data, 5))
    groups, routes = plans[0]
    assert routes.count() < groups.select("group").distinct().count() * 40 / 3


def test_handles_ties_duplicate_vectors_and_mixed_dimensions(table):
    rng = np.random.default_rng(1)
    vectors = (
        [[3, 1, 0]] * 60
        + rng.integers(-3, 4, (90, 3)).tolist()
        + [[0, 0, 0], [], [5], [1, 1, 1, 9]]
    )
    data = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    df = with_conflicting_columns(table(data, VECTORS_SCHEMA))
    result = top_inner_products(df, df, 4, pivots=9, block_rows=25, group_queries=30)
    assert_rows_equal(result, brute_force_top_k(data, data, 4))


def test_scores_beyond_double_precision_are_exact(table):
    data = [(n, [2**30 + n, 2**30 - 3 * n, n]) for n in range(6)]
    assert_rows_equal(
        top_inner_products(table(data, VECTORS_SCHEMA), table(data, VECTORS_SCHEMA), 2),
        brute_force_top_k(data, data, 2),
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(
            table([(1, [2**32])], VECTORS_SCHEMA),
            table([(2, [2**32])], VECTORS_SCHEMA),
            1,
        )


def test_ignores_invalid_and_duplicate_rows(table):
    embeddings = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(embeddings),
        (1, [1.0, 1.0]),
        (1, [2.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(rows, "vec_id bigint, e array<float>").withColumn(
        "vector", quantize(col("e"), 256)
    )
    assert_rows_equal(
        top_inner_products(vectors, vectors, 5),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )


def test_handles_empty_queries_or_data(table):
    single_df = table([(1, [1])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    assert [
        top_inner_products(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_matches_reference_sql(spark):
    data_path = data_dir("sf0.1")
    assert_matches_sql(
        nearest_vectors(spark, data_path).toArrow(),
        load_reference_sql("nearest_vectors"),
        data_path,
    )
