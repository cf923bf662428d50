"""Source tables whose rows carry the ``snapshot_id`` of the commit that added them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from freshet.operators.keys import latest_per_key, semi_join_keys, union_all
from freshet.operators.layers import COLD, HOT, Layers

SNAPSHOT_ID = "snapshot_id"
OPERATION = "op"

# Sentinel bounds for snapshot ids: a table is empty as of the minimum and complete as of the maximum.
MIN_SNAPSHOT_ID = -(2**63)
MAX_SNAPSHOT_ID = 2**63 - 1


@dataclass(frozen=True)
class Source:
    """An append-only table or, if ``key`` is set, a change log whose ``op`` column marks upserts and deletes.

    Snapshot ids increase with commit time. Reads apply range filters on them, which prune partitions
    if the table is partitioned by ``snapshot_id`` and skip row groups otherwise.

    Attributes:
        logged_schema: returns the table's schema as of a snapshot from the commit log, if recorded.
    """

    name: str
    rows: DataFrame
    key: Sequence[str] = ()
    logged_schema: Callable[[int], str | None] | None = None

    def changes(self, after: int, up_to: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Return the raw rows added by snapshots in ``(after, up_to]``."""
        df = (
            self.rows
            if after == MIN_SNAPSHOT_ID
            else self.rows.filter(f"{SNAPSHOT_ID} > {after:d}")
        )
        return (
            df if up_to == MAX_SNAPSHOT_ID else df.filter(f"{SNAPSHOT_ID} <= {up_to:d}")
        )

    def as_of(self, snapshot_id: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Return the table as of a snapshot, defaulting to the latest."""
        return self._version(self.changes(MIN_SNAPSHOT_ID, snapshot_id))

    def changed_keys(self, after: int, up_to: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Return the distinct keys inserted, updated or deleted by snapshots in ``(after, up_to]``."""
        return self.changes(after, up_to).select(*self.key).distinct()

    def versions(
        self, watermark: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return each change log key with its ``columns`` as ``before`` (at ``watermark``) and ``after`` (latest).

        Both are structs, null where the key did not exist. ``last_snapshot_id`` identifies the key's latest change.
        """
        if columns is None:
            columns = [
                name
                for name in self.rows.columns
                if name not in (*self.key, OPERATION, SNAPSHOT_ID)
            ]
        row_image = when(~_is_delete(), struct(lit(True).alias("_present"), *columns))
        snapshot_id = col(SNAPSHOT_ID)
        return self.rows.groupBy(*self.key).agg(
            max_by(row_image, when(snapshot_id <= watermark, snapshot_id)).alias(
                "before"
            ),
            max_by(row_image, snapshot_id).alias("after"),
            F.max(snapshot_id).alias("last_snapshot_id"),
        )

    def with_deletes_only(self, watermark: int) -> Source:
        """Return the change log up to ``watermark``, plus later deletes of keys that existed then and stay deleted."""
        deletes = latest_per_key(
            self.changes(watermark), self.key, [SNAPSHOT_ID]
        ).filter(_is_delete())
        matched_deletes = semi_join_keys(
            deletes, self.as_of(watermark).select(*self.key), null_safe=False
        )
        return replace(
            self,
            rows=union_all([self.changes(MIN_SNAPSHOT_ID, watermark), matched_deletes]),
        )

    def layers(self, watermark: int, snapshot_id: int = MAX_SNAPSHOT_ID) -> Layers:
        """Return the table as of ``snapshot_id``, split into layers by the changes since ``watermark``."""
        if snapshot_id == watermark:
            return Layers.unchanged(self.as_of(watermark))
        cold_df = self.changes(MIN_SNAPSHOT_ID, watermark)
        hot_df = self.changes(watermark, snapshot_id)
        if not self.key:
            return Layers(
                kept=lambda: cold_df,
                hot=lambda: hot_df,
                current=lambda: self.as_of(snapshot_id),
            )
        stale_keys = hot_df.select(*self.key)
        get_current = cache(lambda: self.as_of(snapshot_id))
        return Layers(
            kept=lambda: get_current().filter(col(SNAPSHOT_ID) <= watermark),
            hot=lambda: self._version(hot_df),
            retracted=lambda: self._version(semi_join_keys(cold_df, stale_keys)),
            stale_keys=stale_keys,
            current=get_current,
        )

    def _version(self, df: DataFrame) -> DataFrame:
        return (
            without_deletes(latest_per_key(df, self.key, [SNAPSHOT_ID]))
            if self.key
            else df
        )


def without_deletes(changes: DataFrame) -> DataFrame:
    """Filter deletes out of a change log and drop the operation column."""
    return changes.filter(~_is_delete()).drop(OPERATION)


def _is_delete() -> Column:
    return expr(f"{OPERATION} <=> 'delete'")


def classify_layer(watermark: int, snapshot_col: str = SNAPSHOT_ID) -> Column:
    """Label rows added after ``watermark`` as ``hot`` and all others as ``cold``."""
    return when(col(snapshot_col) > watermark, HOT).otherwise(COLD)


def pins_at(
    snapshot_log: DataFrame, tables: Sequence[str], times: Sequence[datetime]
) -> list[dict[str, int]]:
    """Return each table's latest snapshot id as of each timestamp. Reads only the snapshot log."""
    max_ids = [
        F.max(when(col("committed_at") <= time, col(SNAPSHOT_ID))) for time in times
    ]
    ids_by_table = dict(
        snapshot_log.filter(col("table_name").isin(*tables))
        .groupBy("table_name")
        .agg(array(*[coalesce(max_id, lit(MIN_SNAPSHOT_ID)) for max_id in max_ids]))
        .collect()
    )
    return [
        {
            table: ids_by_table[table][i] if table in ids_by_table else MIN_SNAPSHOT_ID
            for table in tables
        }
        for i in range(len(times))
    ]


def read_as_of(
    source: Source, as_of: int | datetime, snapshot_log: DataFrame | None = None
) -> DataFrame:
    """Read a source as of a snapshot id, or as of a timestamp resolved through ``snapshot_log``."""
    if not isinstance(as_of, datetime):
        return source.as_of(as_of)
    if snapshot_log is None:
        raise ValueError("reading as of a time needs the snapshot log")
    return source.as_of(pins_at(snapshot_log, [source.name], [as_of])[0][source.name])


def is_event_after_commit(
    time_col: str, snapshot_log: DataFrame, snapshot_id: int
) -> Column:
    """Return a predicate matching event times after a snapshot's commit, or any non-null time if it is not logged.

    This is a fallback for :meth:`Source.changes` on tables without snapshot ids. It misses late-arriving rows,
    and rows with an event time later than their commit are read twice.
    """
    entry = (
        snapshot_log.filter(col(SNAPSHOT_ID) == snapshot_id)
        .select(unix_micros("committed_at"))
        .first()
    )
    has_time = col(time_col).isNotNull()
    return (
        has_time & (col(time_col) > timestamp_micros(lit(entry[0])))
        if entry
        else has_time
    )
