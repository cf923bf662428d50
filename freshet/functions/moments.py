"""Sample moments (count, mean and sum of squared deviations) that merge without catastrophic cancellation.

See Chan, Golub and LeVeque, "Updating Formulae and a Pairwise Algorithm for Computing Sample Variances", 1979.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def _pack_moments(count: Column, mean: Column, m2: Column) -> Column:
    return struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))


def _unpack_moments(stats: Column) -> list[Column]:
    return [coalesce(stats[name], lit(0)) for name in ("count", "mean", "squares")]


def moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate non-null values into a moments struct, per group or over ``window``."""
    aggregates = [F.count(value), avg(value), var_pop(value)]
    count, mean, variance = (
        aggregates if window is None else [agg.over(window) for agg in aggregates]
    )
    return _pack_moments(count, mean, variance * count)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two samples, treating null as an empty sample."""
    left_count, left_mean, left_m2 = _unpack_moments(left)
    right_count, right_mean, right_m2 = _unpack_moments(right)
    count = left_count + right_count
    right_weight = right_count / greatest(count, lit(1))
    delta = right_mean - left_mean
    between_m2 = delta * delta * left_count * right_weight
    return _pack_moments(
        count, left_mean + delta * right_weight, left_m2 + right_m2 + between_m2
    )


def pool_moments(stats: Column, window: WindowSpec) -> Column:
    """Merge all moments over ``window``, whose frame must start at the beginning of the partition."""
    count, mean, m2 = _unpack_moments(stats)
    # Center on the partition's first non-null mean to avoid catastrophic cancellation in the subtraction below.
    reference_mean = first(stats["mean"], ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    delta = mean - reference_mean
    total_count = F.sum(count).over(window)
    mean_delta = try_divide(F.sum(count * delta).over(window), total_count)
    between_m2 = (
        F.sum(count * delta * delta).over(window)
        - total_count * mean_delta * mean_delta
    )
    return _pack_moments(
        total_count,
        reference_mean + mean_delta,
        F.sum(m2).over(window) + greatest(between_m2, lit(0.0)),
    )


def sample_stddev(stats: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(stats["count"] > 1, sqrt(stats["squares"] / (stats["count"] - 1)))
