"""Skew-resistant running aggregates over groups of any size.

A standard window sends each group to a single task. This module range-partitions the rows into evenly
sized slices instead. Each slice computes its running aggregates locally, and one partial aggregate per
slice is carried into later slices of the same group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from freshet.functions.moments import merge_moments, moments, pool_moments
from freshet.operators.keys import all_present, join_on_key
from freshet.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed by merging partial results from consecutive row ranges.

    Attributes:
        total: aggregate expression giving the partial result for a whole range.
        over: aggregates the rows in a window frame.
        pool: merges the partial results in a window frame.
        combine: merges the results of two adjacent ranges, either of which may be null.
        inclusive: whether the window frame includes the current row.
    """

    total: Column
    over: Callable[[WindowSpec], Column]
    pool: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum that includes the current row and is 0 until the first non-null value."""
    return RunningAggregate(
        total=F.sum(value),
        over=F.sum(value).over,
        pool=lambda partials, window: F.sum(partials).over(window),
        combine=lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Build a running max that ignores nulls. For a struct starting with the sort columns, this is the latest value."""
    return RunningAggregate(
        total=F.max(value),
        over=F.max(value).over,
        pool=lambda partials, window: F.max(partials).over(window),
        combine=greatest,
        inclusive=inclusive,
    )


def running_moments(value: Column) -> RunningAggregate:
    """Build a running count, mean and sum of squared deviations of non-null values, including the current row."""
    return RunningAggregate(
        moments(value),
        lambda window: moments(value, window),
        pool_moments,
        merge_moments,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``key``, sorted ascending by ``order`` and split into slices."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    few_slices: bool = True
    null_safe: bool = True

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        block: Column,
        null_safe: bool = True,
    ) -> SlicedWindow:
        """Slice ``df`` by a ``block`` that is non-decreasing in sort order, such as an hour, without materializing it.

        Pass ``null_safe=False`` if key and block are never null, to avoid reshuffling rows already partitioned by them.
        """
        sliced = df.withColumn(_SLICE, block)
        if not null_safe:
            # Spark infers this filter only for the carry side of the join, which would need its own scan and shuffle.
            sliced = sliced.filter(all_present(*key, _SLICE))
        return cls(sliced, key, order_by, few_slices=False, null_safe=null_safe)

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Range-partition ``df`` into slices, materializing them because the sampled boundaries must stay fixed."""
        sliced = df.repartitionByRange(*key, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(sliced, "slices"), key, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal slice column."""
        return self.sliced.drop(_SLICE)

    def with_columns(self, **columns: Column) -> SlicedWindow:
        """Add row-wise columns."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def previous(self, column: str, into: str) -> SlicedWindow:
        """Add ``lag(column)`` as ``into``, null for a group's first row. The sort order must have no ties."""
        ordered_value = struct(*self.order, col(column).alias("_value"))
        lagged = self.running(**{into: running_max(ordered_value, inclusive=False)})
        return lagged.with_columns(**{into: col(into)["_value"]})

    def running(self, **aggregates: RunningAggregate) -> SlicedWindow:
        """Add one column per running aggregate."""
        slice_key = [*self.key, _SLICE]
        window = Window.partitionBy(*slice_key).orderBy(*self.order)
        local_results = self.sliced.withColumns(
            {
                name: agg.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, 0 if agg.inclusive else -1
                    )
                )
                for name, agg in aggregates.items()
            }
        )
        # Only a range slice's first group can continue from an earlier slice: at most one carry per shuffle partition.
        carries = (
            broadcast(self._carries(aggregates))
            if self.few_slices
            else self._carries(aggregates)
        )
        joined = join_on_key(local_results, carries, slice_key, "left", self.null_safe)
        combined = joined.withColumns(
            {
                name: agg.combine(col(f"_carry_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, sliced=combined.select(*local_results.columns))

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        partials = self.sliced.groupBy(*self.key, _SLICE).agg(
            *[agg.total.alias(name) for name, agg in aggregates.items()]
        )
        slice_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carries = partials.select(
            *self.key,
            _SLICE,
            (row_number().over(slice_window) > 1).alias("_continues"),
            *[
                agg.pool(col(name), preceding_slices).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ],
        )
        return carries.filter("_continues")
