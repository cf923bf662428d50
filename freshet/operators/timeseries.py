"""Time series operators whose per-task cost does not grow with the number of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)

from freshet.functions.clock import interval_index, to_micros, shift_time
from freshet.operators.keys import all_present
from freshet.operators.ordered import SlicedWindow


def trailing_sums(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    lookback: timedelta,
    **values: Column,
) -> DataFrame:
    """Compute rolling sums of ``values`` per key and timestamp over the preceding ``lookback``, both ends inclusive.

    A sliding frame re-aggregates its rows for every output row. Instead, time is split into blocks of ``lookback``,
    so each window is a prefix of its own block plus a suffix of the previous one. This needs only two running sums
    and avoids precision loss from subtraction. Rows are pre-aggregated per timestamp, so timestamp resolution
    bounds the block size.
    """
    totals_df = df.groupBy(*key, time_col).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    exploded_df = totals_df.select(
        "*", explode(array(lit(0), lit(1))).alias("_ahead")
    ).withColumns(
        {
            "_block": interval_index(time_col, lookback) + col("_ahead"),
            "_offset": pmod(unix_micros(time_col), lit(to_micros(lookback))),
        }
    )
    block_window = Window.partitionBy(*key, "_block")
    prefix_window = block_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_offset"), desc("_ahead")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_current_block = col("_ahead") == 0
    sums_df = exploded_df.withColumns(
        {
            name: F.sum(when(is_current_block, col(name)).otherwise(0)).over(
                prefix_window
            )
            + F.sum(when(is_current_block, 0).otherwise(col(name))).over(suffix_window)
            for name in values
        }
    )
    return sums_df.filter(is_current_block).select(*key, time_col, *values)


def find_gaps(df: DataFrame, time_col: str, threshold: timedelta) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap between consecutive timestamps that exceeds ``threshold``.

    Such a gap cannot fit inside an interval of that width, so only each interval's min and max timestamps are sorted.
    """
    interval_bounds = (
        df.filter(all_present(time_col))
        .groupBy(interval_index(time_col, threshold).alias("_interval"))
        .agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("_last"))
    )
    lagged_df = (
        SlicedWindow.of(interval_bounds, [], ["_interval"])
        .previous("_last", into="gap_start")
        .rows
    )
    return lagged_df.filter(col("gap_end") > shift_time("gap_start", threshold)).select(
        "gap_start", "gap_end"
    )
