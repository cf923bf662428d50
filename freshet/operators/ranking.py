"""Top-k reports and order statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from freshet.operators.keys import all_present
from freshet.operators.ordered import SlicedWindow, running_sum

_SORT_TERM = re.compile(r"(.+?)(?:\s+(ASC|DESC))?\s*", re.IGNORECASE | re.DOTALL)
_SAMPLES_PER_SLICE = 10


def parse_sort_order(terms: Sequence[str]) -> list[Column]:
    """Parse SQL expressions with an optional ``ASC`` or ``DESC`` suffix into sort columns. Nulls sort last."""
    sort_cols = []
    for term in terms:
        expression, direction = _SORT_TERM.fullmatch(term).groups("ASC")
        sort_fn = desc_nulls_last if direction.upper() == "DESC" else asc_nulls_last
        sort_cols.append(sort_fn(expr(expression)))
    return sort_cols


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_no``.

    Each task emits at most ``k`` rows, and only the final ``k`` are ranked.
    """
    sort_cols = parse_sort_order(order_by)
    return (
        df.orderBy(*sort_cols)
        .limit(k)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def top_k_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark limits each group to ``k`` before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*key).orderBy(*parse_sort_order(order_by))
    )
    return df.select(rank.alias("rank_no"), "*").filter(col("rank_no") <= k)


def exact_median(df: DataFrame, column: str, times: str | None = None) -> DataFrame:
    """Return a single row with the exact median of the non-null values, or null if there are none.

    The built-in ``median`` collects every distinct value in one task; this uses a range-partitioned histogram.
    If ``df`` is already a histogram, ``times`` names its frequency column.
    """
    if times is None:
        df = df.groupBy(column).agg(count("*").alias("_count"))
        times = "_count"
    # Spark would push a null filter on the value or block id down to the scan, so the caller could not reuse that scan.
    # To avoid this, filter out nulls through their count and keep the block id non-null.
    histogram = df.select(
        column, when(all_present(column), col(times)).alias("_count")
    ).filter("_count > 0")
    with_bounds = histogram.withColumn("_cuts", _sample_range_bounds(histogram, column))
    block_id = coalesce(
        size(F.filter("_cuts", lambda bound: bound < col(column))), lit(0)
    )
    window = SlicedWindow.in_blocks(
        with_bounds, [], [column], block_id, null_safe=False
    )
    total_count = histogram.agg(F.sum("_count")).scalar()
    cumulative_df = (
        window.running(_up_to=running_sum(col("_count")))
        .with_columns(_total=total_count)
        .rows
    )
    middle_df = cumulative_df.filter(
        "2 * _up_to >= _total AND 2 * (_up_to - _count) <= _total"
    )
    return middle_df.agg(avg(column).alias(column))


def _sample_range_bounds(histogram: DataFrame, column: str) -> Column:
    """Return an array of bounds that split a histogram into roughly equal ranges, one per shuffle partition.

    The bounds only affect load balancing. Sampling by hash keeps them deterministic across evaluations and retries.
    """
    num_partitions = int(
        histogram.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = histogram.orderBy(xxhash64(*histogram.columns), column).limit(
        _SAMPLES_PER_SLICE * num_partitions
    )
    bounds = F.filter(
        sort_array(collect_list(column)),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    return sample_df.agg(bounds).scalar()
