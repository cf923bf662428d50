"""Sinks with a fixed allowed lateness: one routes late ticks to a separate table, the other finalizes sessions.

Spark's watermark silently drops late rows and advances at micro-batch boundaries. The cutoff used here advances
with source snapshots instead, so results do not depend on how snapshots are batched.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from freshet.functions.clock import MINUTE, floor_time, shift_time
from freshet.market.sessions import merge_sessions, build_partial_sessions
from freshet.market.ticks import TICK_KEY
from freshet.operators.keys import all_present, join_on_key, union_all
from freshet.scratch import materialize
from freshet.sources.snapshots import OVERWRITE, Snapshot, SnapshotTable
from freshet.sources.versioned import SNAPSHOT_ID
from freshet.streaming.runner import exactly_once_sink

logger = logging.getLogger(__name__)


class LateRouter:
    """Routes ticks to an on-time or late table. Ticks must arrive as complete snapshots in ``snapshot_id`` order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = 10 * MINUTE,
        window: timedelta = MINUTE,
    ) -> None:
        self.on_time = SnapshotTable(spark, f"{path}/on_time")
        self.late = SnapshotTable(spark, f"{path}/late")
        self.allowed_lateness = allowed_lateness
        self.window = window

    def __call__(self, batch: DataFrame, batch_key: str) -> None:
        exactly_once_sink(self.on_time, lambda ticks: self._route(ticks, batch_key))(
            batch, batch_key
        )

    def _route(self, ticks: DataFrame, batch_key: str) -> Snapshot:
        """Commit late ticks and stage on-time ticks, recording the maximum event time so far in the staged summary."""
        head = self.on_time.head()
        prev_max_micros = lit(
            head.summary["newest_event_micros"] if head else None
        ).cast("bigint")
        ticks_with_cutoff = _with_cutoffs(ticks, prev_max_micros, self.allowed_lateness)
        ticks_with_cutoff = ticks_with_cutoff.withColumn(
            "window_start", floor_time("event_time", self.window)
        )
        is_late = coalesce(
            shift_time("window_start", self.window) <= col("cutoff"), lit(False)
        )
        exactly_once_sink(self.late)(ticks_with_cutoff.filter(is_late), batch_key)
        late_count = self.late.head().added_records
        logger.info("batch %s held %d late ticks", batch_key, late_count)
        return self.on_time.stage(
            ticks_with_cutoff.filter(~is_late).drop("cutoff"),
            newest_event_micros=greatest(
                F.max(unix_micros("event_time")), prev_max_micros
            ),
            late_ticks=lit(late_count),
        )


class SessionCloser:
    """Appends each trading session to ``closed`` once no tick can extend it, keeping only active ones in ``open``.

    Ticks must arrive as complete snapshots in ``snapshot_id`` order. Ticks at or before their snapshot's cutoff are
    dropped, and each commit to ``open`` records their cumulative count as ``late_ticks`` in its summary.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = 10 * MINUTE,
        gap: timedelta = 5 * MINUTE,
    ) -> None:
        self.open = SnapshotTable(spark, f"{path}/open")
        self.closed = SnapshotTable(spark, f"{path}/closed")
        self.allowed_lateness = allowed_lateness
        self.gap = gap

    def __call__(self, batch: DataFrame, batch_key: str) -> None:
        exactly_once_sink(self.open, lambda ticks: self._advance(ticks, batch_key))(
            batch, batch_key
        )

    def _advance(self, batch: DataFrame, batch_key: str) -> Snapshot:
        """Commit closed sessions and stage open ones, recording the maximum event time so far in the staged summary."""
        ticks = batch.filter(all_present(*TICK_KEY))
        head = self.open.head()
        prev_summary = (
            head.summary if head else {"newest_event_micros": None, "late_ticks": 0}
        )
        prev_max_micros = lit(prev_summary["newest_event_micros"]).cast("bigint")
        ticks_with_cutoff = _with_cutoffs(ticks, prev_max_micros, self.allowed_lateness)
        is_late = coalesce(col("event_time") <= col("cutoff"), lit(False))
        batch_max_micros, late_count = ticks_with_cutoff.agg(
            F.max(unix_micros("event_time")), count_if(is_late)
        ).first()
        max_micros = greatest(lit(batch_max_micros).cast("bigint"), prev_max_micros)
        logger.info("batch %s held %d late ticks", batch_key, late_count)

        partials = [
            build_partial_sessions(ticks_with_cutoff.filter(~is_late), self.gap),
            *([self.open.read()] if head else []),
        ]
        sessions = materialize(
            merge_sessions(union_all(partials), self.gap), "sessions"
        )
        is_closed = col("session_end") <= shift_time(
            timestamp_micros(max_micros), -self.allowed_lateness - self.gap
        )
        exactly_once_sink(self.closed)(sessions.filter(is_closed), batch_key)
        metrics = {
            "newest_event_micros": max_micros,
            "late_ticks": lit(prev_summary["late_ticks"] + late_count),
        }
        return self.open.stage(sessions.filter(~is_closed), OVERWRITE, **metrics)


def _with_cutoffs(
    ticks: DataFrame, prev_max_micros: Column, allowed_lateness: timedelta
) -> DataFrame:
    """Add ``cutoff``: the maximum event time of all earlier snapshots, across batches, minus ``allowed_lateness``."""
    snapshots = ticks.groupBy(SNAPSHOT_ID).agg(F.max("event_time").alias("_newest"))
    preceding_window = Window.orderBy(SNAPSHOT_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_time = greatest(
        F.max("_newest").over(preceding_window), timestamp_micros(prev_max_micros)
    )
    cutoffs = snapshots.select(
        SNAPSHOT_ID, shift_time(max_event_time, -allowed_lateness).alias("cutoff")
    )
    return join_on_key(ticks, materialize(cutoffs, "cutoffs"), [SNAPSHOT_ID], "inner")
