"""OHLCV bars and sliding windows, built from partial aggregates so late-arriving ticks can be merged in.

A partial bar stores the timestamps of its opening and closing ticks, so partial bars of the same interval
can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from freshet.functions.clock import HOUR, MINUTE, floor_time, shift_time
from freshet.operators.keys import all_present, union_all

# An aggregate function that can also merge its own partial results, such as sum.
Aggregate = Callable[[str], Column]


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that have a symbol, an event time and a price."""
    return ticks.filter(all_present("symbol", "event_time", "last_price"))


def build_partial_bars(
    ticks: DataFrame, interval: Column, **extra_aggs: Aggregate
) -> DataFrame:
    """Build one partial bar per symbol and ``interval``. ``extra_aggs`` maps additional columns to their aggregates."""
    tick_struct = struct("event_time", "tick_id", "last_price")
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", interval)
        .agg(
            F.min(tick_struct).alias("opening"),
            F.max("last_price").alias("high_price"),
            F.min("last_price").alias("low_price"),
            F.max(tick_struct).alias("closing"),
            total_volume().alias("volume"),
            count("*").alias("tick_count"),
            *[aggregate(name).alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def merge_partial_bars(
    partials: DataFrame, interval: Column | str, **extra_aggs: Aggregate
) -> DataFrame:
    """Merge partial bars of the same or a finer width into one partial bar per symbol and ``interval``."""
    return partials.groupBy("symbol", interval).agg(
        F.min("opening").alias("opening"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("closing").alias("closing"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        *[aggregate(name).alias(name) for name, aggregate in extra_aggs.items()],
    )


def finish_bars(partials: DataFrame) -> DataFrame:
    """Replace the opening and closing tick structs with ``open_price`` and ``close_price``."""
    prices = partials.withColumns(
        {"opening": col("opening.last_price"), "closing": col("closing.last_price")}
    )
    return prices.withColumnsRenamed(
        {"opening": "open_price", "closing": "close_price"}
    )


def build_price_bars(
    ticks: DataFrame, widths: tuple[timedelta, ...] = (MINUTE, HOUR)
) -> DataFrame:
    """Build bars of several widths in one pass over the ticks. All widths must be multiples of the first."""
    base_width, *rollup_widths = widths
    if any(width % base_width for width in rollup_widths):
        raise ValueError("bar widths must be multiples of the first")
    bars = {
        base_width: build_partial_bars(
            ticks, floor_time("event_time", base_width).alias("bar_start")
        )
    }
    bars |= {
        width: merge_partial_bars(
            bars[base_width], floor_time("bar_start", width).alias("bar_start")
        )
        for width in rollup_widths
    }
    return finish_bars(
        union_all(
            df.select(lit(width // MINUTE).alias("width_minutes"), "*")
            for width, df in bars.items()
        )
    )


def build_partial_windows(
    ticks: DataFrame, width: timedelta, slide: timedelta
) -> DataFrame:
    """Build partial aggregates per sliding window. Ticks are pre-aggregated per slide to avoid replicating them."""
    if width % slide:
        raise ValueError("the window width must be a multiple of the slide")
    panes = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", floor_time("event_time", slide).alias("window_start"))
        .agg(
            count("*").alias("tick_count"),
            F.sum("last_price").alias("price_sum"),
            F.min("last_price").alias("min_price"),
            F.max("last_price").alias("max_price"),
            total_volume().alias("volume"),
        )
    )
    window_starts = [
        shift_time("window_start", -offset * slide) for offset in range(width // slide)
    ]
    return panes.withColumn("window_start", explode(array(*window_starts)))


def merge_partial_windows(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per symbol and window."""
    return partials.groupBy("symbol", "window_start").agg(
        F.sum("tick_count").alias("tick_count"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("volume").alias("volume"),
    )


def finalize_windows(merged_windows: DataFrame) -> DataFrame:
    """Replace each merged window's price sum with its average price."""
    return merged_windows.selectExpr(
        "symbol",
        "window_start",
        "tick_count",
        "price_sum / tick_count AS avg_price",
        "min_price",
        "max_price",
        "volume",
    )


def total_volume() -> Column:
    """Sum the traded quantity. The 24-hour volumes on a tick are rolling totals and must not be summed."""
    return coalesce(F.sum("last_qty"), lit(0.0))
