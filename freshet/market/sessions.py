"""Sessionize each symbol's ticks using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from freshet.functions.clock import interval_index, shift_time
from freshet.market.bars import total_volume
from freshet.market.ticks import TICK_KEY
from freshet.operators.keys import all_present


def build_partial_sessions(ticks: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate ticks by symbol and interval of width ``gap``. Ticks in such a group always share a session."""
    return (
        ticks.filter(all_present(*TICK_KEY))
        .groupBy("symbol", interval_index("event_time", gap).alias("_interval"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("tick_count"),
            total_volume().alias("volume"),
            F.min("last_price").alias("min_price"),
            F.max("last_price").alias("max_price"),
        )
        .drop("_interval")
    )


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most ``gap`` apart.

    A symbol has at most one partial session per ``gap`` of elapsed time, regardless of its tick count,
    so high-volume symbols do not skew the window sort.
    """
    window = Window.partitionBy("symbol").orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = partial_sessions.withColumn(
        "_opens", col("session_start") > shift_time(previous_max_end, gap)
    ).withColumn("_session", count_if("_opens").over(window))
    return (
        sessionized.groupBy("symbol", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .drop("_session")
    )
