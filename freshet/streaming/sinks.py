"""Table-backed sinks that deduplicate and aggregate the tick stream without dropping late data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    when,
)

from freshet.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    interval_index,
    shift_time,
    utc_date,
)
from freshet.functions.parsing import decode_utf8
from freshet.market import bars, sessions, statistics
from freshet.market.ticks import MESSAGE_ORDER, TICK_KEY, with_event_date
from freshet.operators.frequent import find_frequent_items, build_frequency_sketch
from freshet.operators.keys import (
    dedup_by_key,
    latest_per_key,
    semi_join_keys,
    union_all,
)
from freshet.operators.sizing import broadcast_if_small
from freshet.sources.layout import list_partition_folders
from freshet.sources.snapshots import OVERWRITE, CompactionPolicy, Snapshot
from freshet.streaming.runner import cached
from freshet.streaming.state import AggregatingSink, TableSink, stage_new_rows


class BatchDedupSink(TableSink):
    """Deduplicates each batch by ``key`` and appends it with a ``copies`` count. Keeps no state between batches."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = TICK_KEY
    ) -> None:
        super().__init__(spark, path)
        self.key = key

    def stage(self, batch: DataFrame) -> Snapshot:
        return self.table.stage(dedup_by_key(batch, self.key, ["tick_id"]))


class InsertNewTicksSink(TableSink):
    """Inserts ticks whose key is not yet in the table, keeping the latest message per tick within a batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "event_date")

    def stage(self, batch: DataFrame) -> Snapshot:
        return stage_new_rows(
            self.table,
            with_event_date(latest_per_key(batch, TICK_KEY, MESSAGE_ORDER)),
            TICK_KEY,
        )


class ResendDedupSink(TableSink):
    """Filters out resends: rows whose ``key`` was already sent in the preceding ``within`` interval, by ``sent_at``.

    The table stores each key's first and last send time per interval of that length, and a batch reads only
    nearby date partitions. This bounds the state lookup while still deduplicating arbitrarily late rows. A row
    that arrives after a later duplicate has been written is treated as the resend.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        within: timedelta = DAY,
    ) -> None:
        super().__init__(spark, path, "sent_date")
        self.key = key
        self.within = within

    def stage(self, batch: DataFrame) -> Snapshot:
        by_interval = batch.groupBy(
            *self.key, interval_index("sent_at", self.within).alias("_stretch")
        )
        send_ranges = by_interval.agg(
            F.min("sent_at").alias("sent_at"), F.max("sent_at").alias("last_sent_at")
        )
        with cached(
            send_ranges.drop("_stretch").withColumn("_is_new", lit(True))
        ) as new_df:
            combined_df = (
                union_all([new_df, self._sent_nearby(new_df)], fill_missing=True)
                if self.table.head()
                else new_df
            )
            preceding_window = Window.partitionBy(*self.key).rowsBetween(
                Window.unboundedPreceding, -1
            )
            prev_sent_at = F.max("last_sent_at").over(
                preceding_window.orderBy("sent_at", "_is_new")
            )
            next_stored_sent_at = F.min(when(isnull("_is_new"), col("sent_at"))).over(
                preceding_window.orderBy(desc("sent_at"))
            )
            repeats_prev = col("sent_at") <= shift_time(prev_sent_at, self.within)
            is_resend = coalesce(
                repeats_prev
                | (next_stored_sent_at <= shift_time("last_sent_at", self.within)),
                lit(False),
            )
            flagged_df = (
                combined_df.withColumn("is_resend", is_resend)
                .filter("_is_new")
                .drop("_is_new")
            )
            return self.table.stage(
                flagged_df.withColumn("sent_date", utc_date("sent_at"))
            )

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT is_resend").select(*self.key, "sent_at")

    def _sent_nearby(self, new_df: DataFrame) -> DataFrame:
        date_bounds = utc_date(shift_time("sent_at", -2 * self.within)), utc_date(
            shift_time("last_sent_at", self.within)
        )
        dates = new_df.select(explode(sequence(*date_bounds)).alias("sent_date"))
        stored_df = self.table.read(
            partitions=list_partition_folders(dates, "sent_date")
        ).drop("sent_date", "is_resend")
        return semi_join_keys(
            stored_df, broadcast_if_small(new_df.select(*self.key), stored_df)
        )


class BarSink(AggregatingSink):
    """Maintains price bars of the given ``width`` plus any extra ``aggregates``. A late tick updates its bar."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: timedelta = MINUTE,
        compaction: CompactionPolicy = CompactionPolicy(),
        **aggregates: bars.Aggregate,
    ) -> None:
        super().__init__(spark, path, "bar_date", compaction)
        self.width = width
        self.figures = aggregates

    def summarize(self, batch: DataFrame) -> DataFrame:
        return bars.build_partial_bars(
            batch,
            floor_time("event_time", self.width).alias("bar_start"),
            **self.figures,
        )

    def fold(self, partials: DataFrame) -> DataFrame:
        return bars.merge_partial_bars(
            partials, "bar_start", **self.figures
        ).withColumn("bar_date", utc_date("bar_start"))

    def read(self) -> DataFrame:
        return bars.finish_bars(super().read())


class SlidingSink(AggregatingSink):
    """Maintains price and volume metrics over sliding windows of ``width`` that start every ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: timedelta = 15 * MINUTE,
        slide: timedelta = 5 * MINUTE,
        compaction: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, path, "window_date", compaction)
        self.width = width
        self.slide = slide

    def summarize(self, batch: DataFrame) -> DataFrame:
        return bars.build_partial_windows(batch, self.width, self.slide)

    def fold(self, partials: DataFrame) -> DataFrame:
        return bars.merge_partial_windows(partials).withColumn(
            "window_date", utc_date("window_start")
        )

    def read(self) -> DataFrame:
        return bars.finalize_windows(super().read())


class SessionSink(AggregatingSink):
    """Maintains trading sessions, partitioned by end date. A late tick may merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = 5 * MINUTE,
        compaction: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, path, "end_date", compaction)
        self.gap = gap

    def summarize(self, batch: DataFrame) -> DataFrame:
        return sessions.build_partial_sessions(batch, self.gap)

    def fold(self, partials: DataFrame) -> DataFrame:
        return sessions.merge_sessions(partials, self.gap).withColumn(
            "end_date", utc_date("session_end")
        )

    def stage_folded(self, partials: DataFrame, *stage_args: object) -> Snapshot:
        head = self.table.head()
        staged_span_days = F.max(datediff("end_date", utc_date("session_start")))
        max_span_days = greatest(
            staged_span_days, lit(head.summary["most_midnights"] if head else 0)
        )
        return self.table.stage(
            self.fold(partials), *stage_args, most_midnights=max_span_days
        )

    def unsettled_days(
        self, compacted: Snapshot, pending: Sequence[Snapshot]
    ) -> Collection[str]:
        """Return the date partitions around each pending session, extended by the longest compacted session's span."""
        partials = self.table.read(pending[-1].snapshot_id, after=compacted.snapshot_id)
        last_date = date_add(
            utc_date(shift_time("session_end", self.gap)),
            compacted.summary["most_midnights"],
        )
        dates = explode(
            sequence(utc_date(shift_time("session_start", -self.gap)), last_date)
        )
        return list_partition_folders(
            partials.select(dates.alias("end_date")), "end_date"
        )


class RunningStatsSink(TableSink):
    """Maintains running VWAP and volatility per symbol. Expects ticks in arrival order."""

    def stage(self, batch: DataFrame) -> Snapshot:
        state = self.table.read() if self.table.head() else None
        return self.table.stage(
            statistics.update_running_state(state, batch), OVERWRITE
        )

    def read(self) -> DataFrame:
        return statistics.finalize_running_stats(self.table.read())


class HotKeySink(TableSink):
    """Tracks message keys that account for at least ``share`` of a topic, using at most ``capacity`` counters."""

    def __init__(
        self, spark: SparkSession, path: str, share: float = 0.01, capacity: int = 1000
    ) -> None:
        super().__init__(spark, path)
        self.share = share
        self.capacity = capacity

    def stage(self, batch: DataFrame) -> Snapshot:
        keys = batch.select(
            decode_utf8(col("msg_key")).alias("item"), lit(1).alias("weight")
        ).dropna()
        weighted_keys = (
            union_all([keys, self.table.read()]) if self.table.head() else keys
        )
        total = lit(self._total_messages() + keys.count())
        return self.table.stage(
            build_frequency_sketch(weighted_keys, self.capacity),
            OVERWRITE,
            total_messages=total,
        )

    def read(self) -> DataFrame:
        total = self._total_messages()
        return find_frequent_items(
            self.table.read(), self.capacity, total, self.share
        ).selectExpr(
            "item AS key_text",
            "weight AS approx_messages",
            f"{total}L AS total_messages",
        )

    def _total_messages(self) -> int:
        head = self.table.head()
        return head.summary["total_messages"] if head else 0
