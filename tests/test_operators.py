"""Test key-based, window and graph operators against brute-force reference results."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from freshet.functions.moments import sample_stddev
from freshet.operators import keys
from freshet.operators.diff import build_change_feed, count_changes
from freshet.operators.frequent import build_frequency_sketch
from freshet.operators.graph import find_reachable_nodes
from freshet.operators.joins import as_of_join
from freshet.operators.ordered import (
    SlicedWindow,
    running_max,
    running_moments,
    running_sum,
)
from freshet.operators.quality import find_key_violations
from freshet.operators.ranking import exact_median, top_k, top_k_per_group
from freshet.operators.skew import salt_hot_keys
from freshet.operators.timeseries import find_gaps, trailing_sums
from tests.support import assert_rows_equal, timestamp_at, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_key_joins_are_null_safe_by_default(table):
    df = table(
        [("a", 1, 10), ("a", None, 20), (None, None, 30), ("b", 1, 40)],
        "k string, n int, v int",
    )
    keys_df = table([("a", None), ("b", 1), ("b", 1)], "k string, n int")
    assert_rows_equal(keys.semi_join_keys(df, keys_df).select("v"), [(20,), (40,)])
    assert_rows_equal(keys.anti_join_keys(df, keys_df).select("v"), [(10,), (30,)])
    assert_rows_equal(
        keys.semi_join_keys(df, keys_df, null_safe=False).select("v"), [(40,)]
    )
    replaced_df = keys.replace_by_key(df, table([("b", 1, 41)], df.schema), keys_df)
    assert_rows_equal(replaced_df.select("v"), [(10,), (30,), (41,)])


def test_deduplication_keeps_entire_latest_row(table):
    df = table(
        [("a", 1, 1, 5.0), ("a", 1, 2, None), ("a", None, 9, 7.0), (None, 3, 3, 1.0)],
        "k string, t int, id int, v double",
    )
    assert_rows_equal(
        keys.latest_per_key(df, ["k"], ["t", "id"]),
        [("a", 1, 2, None), (None, 3, 3, 1.0)],
    )
    assert_rows_equal(
        keys.dedup_by_key(df, ["k"], ["t", "id"]),
        [("a", 1, 2, None, 3), (None, 3, 3, 1.0, 1)],
    )


def test_union_by_priority_prefers_earlier_input_on_ties(table):
    first_df = table(
        [("tie", 1, "first"), ("older", 1, "first")], "k string, t int, origin string"
    )
    second_df = table([("tie", 1, "second"), ("older", 2, "second")], first_df.schema)
    assert_rows_equal(
        keys.union_by_priority([first_df, second_df], ["k"], ["t"]),
        [("tie", 1, "first"), ("older", 2, "second")],
    )
    assert_rows_equal(keys.union_by_priority([first_df, second_df], ["k"]), first_df)


def test_diff_uses_null_safe_equality(table):
    before_df = table([(1, None), (2, None), (3, "x"), (None, "y")], "id int, v string")
    after_df = table([(1, None), (2, "now"), (4, None), (None, "y")], before_df.schema)
    assert_rows_equal(count_changes(before_df, after_df, ["id"]), [(4, 1, 1, 1, 4)])
    assert_rows_equal(
        build_change_feed(before_df, after_df),
        [
            (2, None, "delete"),
            (2, "now", "insert"),
            (3, "x", "delete"),
            (4, None, "insert"),
        ],
    )


def test_key_violations_distinguish_exact_duplicates_from_conflicts(table):
    df = table(
        [(1, None), (1, None), (2, None), (2, 0.0), (3, 1.0), (None, 1.0), (None, 2.0)],
        "id int, v double",
    )
    assert_rows_equal(
        find_key_violations(df, ["id"], ["v"]), [(1, 2, False), (2, 2, True)]
    )


def test_rankings_sort_nulls_last(table):
    df = table(
        [("a", None, 5), ("a", "x", -5), ("a", "y", 1), ("b", "z", None)],
        "g string, name string, v int",
    )
    order_by = ["abs(v) DESC", "name"]
    assert_rows_equal(
        top_k(df, order_by, 2).select("rank_no", "name"), [(1, "x"), (2, None)]
    )
    assert_rows_equal(
        top_k_per_group(df, ["g"], order_by, 1).select("name"), [("x",), ("z",)]
    )


def test_running_aggregates_continue_across_slices(table):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["small", None]
    rows = [
        (rng.choice(groups), n, None if rng.random() < 0.2 else 1e6 + rng.randrange(64))
        for n in range(300)
    ]
    window = SlicedWindow.of(
        table(rng.sample(rows, len(rows)), "k string, n int, v double"), ["k"], ["n"]
    )
    aggregated = window.previous("v", into="before").running(
        total=running_sum(col("v")),
        high=running_max(col("v")),
        spread=running_moments(col("v")),
    )
    expected = []
    for key, n, value in rows:
        prefix = [v for k, m, v in rows if k == key and m <= n]
        non_null = [v for v in prefix if v is not None]
        stddev = statistics.stdev(non_null) if len(non_null) > 1 else None
        expected.append(
            (
                key,
                n,
                value,
                [None, *prefix][-2],
                float(sum(non_null)),
                max(non_null, default=None),
                stddev,
            )
        )
    assert_rows_equal(
        aggregated.rows.withColumn("spread", sample_stddev(col("spread"))), expected
    )


def test_hot_key_is_distributed_across_slices(spark):
    window = SlicedWindow.of(
        spark.range(8000).withColumn("k", lit("hot")), ["k"], ["id"]
    )
    assert (
        max(size for _, size in window.sliced.groupBy("_slice").count().collect())
        < 2000
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [3.0],
        [1.0, 2.0],
        [1.0, 1.0, 1.0, 9.0],
        [*map(float, range(101)), None],
    ],
)
def test_exact_median(table, values):
    non_null = [value for value in values if value is not None]
    median_df = exact_median(table([(value,) for value in values], "v double"), "v")
    assert_rows_equal(median_df, [(statistics.median(non_null) if non_null else None,)])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_median_of_histogram_with_more_values_than_split_points(
    table, configure, reuse
):
    configure(
        {"spark.sql.exchange.reuse": reuse, "spark.sql.execution.reuseSubquery": reuse}
    )
    rng = random.Random(3)
    histogram = [
        (rng.uniform(-5, 5), rng.choice([0, 1, 1, 2, 40])) for _ in range(1000)
    ]
    median_df = exact_median(
        table([*histogram, (None, 9000)], "v double, n bigint"), "v", times="n"
    )
    assert_rows_equal(
        median_df,
        [
            (
                statistics.median(
                    value for value, count in histogram for _ in range(count)
                ),
            )
        ],
    )


def test_as_of_join_matches_latest_version_at_or_before_row_time(table):
    rng = random.Random(2)
    rows = [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(12)) for n in range(120)
    ]
    versions = [(1, 3, "a"), (1, 7, None), (1, 9, "c"), (2, 0, "d"), (None, 1, "never")]
    joined_df = as_of_join(
        table(rows, "n int, k int, t int"),
        table(versions, "k int, t int, v string"),
        ["k"],
        "t",
        "then",
    )
    expected = [
        (
            n,
            *max(
                [(t, v) for k, t, v in versions if k and k == key and t <= time],
                default=(None, None),
            ),
        )
        for n, key, time in rows
    ]
    assert_rows_equal(joined_df.select("n", "then.t", "then.v"), expected)


def test_trailing_sums_use_inclusive_bounds_and_keep_precision_after_outliers(table):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), 10 * rng.randrange(-40, 40), rng.random())
        for _ in range(200)
    ] + [("a", -350, 1e18)]
    events_df = table(
        [(key, timestamp_at(second), value) for key, second, value in rows],
        "k string, t timestamp, v double",
    )
    expected = [
        (
            key,
            timestamp_at(second),
            sum(v for k, s, v in rows if k == key and second - 60 <= s <= second),
        )
        for key, second in {row[:2] for row in rows}
    ]
    assert_rows_equal(
        trailing_sums(events_df, ["k"], "t", timedelta(seconds=60), total=col("v")),
        expected,
    )


def test_gaps_must_strictly_exceed_threshold(table):
    seconds = [-90_000, 0, 0, 60, 120.001, 121, 179, 241, 90_000]
    events_df = table(
        [(None,), *[(timestamp_at(second),) for second in seconds]], "t timestamp"
    )
    expected = [
        (timestamp_at(start), timestamp_at(end))
        for start, end in pairwise(seconds)
        if end - start > 60
    ]
    assert_rows_equal(find_gaps(events_df, "t", timedelta(seconds=60)), expected)


def test_reachability_finds_shortest_paths_through_chains_shortcuts_and_cycles(table):
    edges = [
        *pairwise(range(40)),
        (39, 5),
        (2, 2),
        (3, 30),
        (3, 30),
        (50, 51),
        (51, None),
    ]
    reachable_df = find_reachable_nodes(
        table([(0, 0), (35, 35), (50, 50)], "origin int, node int"),
        table(edges, "node int, next int"),
    )
    expected = []
    for origin in (0, 35, 50):
        distances, queue = {origin: 0}, [origin]
        for node in queue:
            for neighbor in {
                dst for src, dst in edges if src == node and dst is not None
            } - set(distances):
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        expected += [(origin, node, distance) for node, distance in distances.items()]
    assert_rows_equal(reachable_df, expected)


def test_frequency_sketch_respects_capacity_and_error_bound(table):
    rng = random.Random(4)
    exact_counts, sketch = Counter(), []
    for batch_id in range(4):
        items = (
            ["steady"] * 60
            + [f"burst{batch_id}"] * 100
            + [f"rare{rng.randrange(500)}" for _ in range(340)]
        )
        exact_counts.update(items)
        sketch = collect_sorted_rows(
            build_frequency_sketch(
                table(
                    [*sketch, *[(item, 1) for item in items]],
                    "item string, weight bigint",
                ),
                19,
            )
        )
        estimates = Counter(dict(sketch))
        assert len(sketch) <= 19
        assert all(
            0 <= count - estimates[item] <= exact_counts.total() / 20
            for item, count in exact_counts.items()
        )


def test_salting_is_balanced_with_duplicate_or_null_row_ids(table):
    rows = [("same", 7, n % 3) for n in range(400)] + [
        (None, None, n) for n in range(300)
    ]
    rows += [("spread", n, 0) for n in range(290)] + [
        (f"rare{n}", n, 0) for n in range(10)
    ]
    source_df = table(rows, "k string, id int, v int")
    salted_df = salt_hot_keys(source_df, "k", "id", buckets=4)
    assert_rows_equal(salted_df.select("k", "id", "v"), rows)
    assert_rows_equal(
        salt_hot_keys(source_df.repartition(5), "k", "id", buckets=4), salted_df
    )
    key_counts = Counter(key for key, _, _ in rows)
    salted_key_counts = Counter(
        collect_sorted_rows(salted_df.select("k", "salt_count", "salt", "bucket"))
    )
    assert len(salted_key_counts) == 4 + 3 + 3 + 10
    for (key, salt_count, salt, _), row_count in salted_key_counts.items():
        assert (
            0 <= salt < salt_count
            and row_count <= 1.2 * key_counts[key] / salt_count + 20
        )
