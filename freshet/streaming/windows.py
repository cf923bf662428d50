"""Windowed aggregations that use Spark's state store, bounded by a watermark.

Each window is emitted once, when it is final, and ticks older than the watermark are dropped. The watermark
starts at the Unix epoch and then trails the latest event time by ``lateness``. If late ticks must be counted, use
:mod:`freshet.streaming.sinks`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, window

from freshet.functions.clock import to_micros
from freshet.market.bars import (
    finish_bars,
    build_partial_bars,
    filter_priced_ticks,
    total_volume,
)


def _interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _with_watermark(ticks: DataFrame, lateness: timedelta) -> DataFrame:
    return ticks.withWatermark("event_time", _interval(lateness))


def tumbling_bars(ticks: DataFrame, width: timedelta, lateness: timedelta) -> DataFrame:
    """Compute one final price bar per symbol and tumbling window."""
    bars = build_partial_bars(
        _with_watermark(filter_priced_ticks(ticks), lateness),
        window("event_time", _interval(width)),
    )
    return finish_bars(
        bars.withColumn("window", col("window.start")).withColumnRenamed(
            "window", "bar_start"
        )
    )


def sliding_window_metrics(
    ticks: DataFrame, width: timedelta, slide: timedelta, lateness: timedelta
) -> DataFrame:
    """Compute final price and volume metrics per symbol and sliding window."""
    windows = (
        _with_watermark(filter_priced_ticks(ticks), lateness)
        .groupBy("symbol", window("event_time", _interval(width), _interval(slide)))
        .agg(
            count("*").alias("tick_count"),
            avg("last_price").alias("avg_price"),
            total_volume().alias("volume"),
        )
    )
    return windows.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
