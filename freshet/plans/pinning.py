"""Pin each source to a single snapshot for the duration of a read or refresh."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from freshet.operators.keys import union_all
from freshet.operators.layers import Layers
from freshet.sources.iceberg import IcebergSource
from freshet.sources.versioned import MAX_SNAPSHOT_ID, SNAPSHOT_ID, Source

OpenSource = Callable[[str], Source]
Pins = Mapping[str, int]


class SnapshotRange(NamedTuple):
    """A source's snapshots from a watermark (exclusive) to a pinned snapshot (inclusive)."""

    source: str
    mark: int
    pin: int


class _RangeStats(NamedTuple):
    """A snapshot range's end snapshot id and, if computed, its raw row count."""

    end: int
    rows: int | None


StatsByRange = Mapping[SnapshotRange, _RangeStats]


def collect_range_stats(
    open_source: OpenSource, ranges: Collection[SnapshotRange]
) -> StatsByRange:
    """Collect stats for each snapshot range in one job. Ranges of the same source share a scan of its snapshot ids."""
    ranges, scans = [range_ for range_ in ranges if range_.pin > range_.mark], []
    for name in sorted({range_.source for range_ in ranges}):
        source, source_ranges = open_source(name), [
            range_ for range_ in ranges if range_.source == name
        ]
        # An Iceberg read tags all rows with the same snapshot id, so each range needs its own scan.
        scans += (
            [(source, [range_]) for range_ in source_ranges]
            if isinstance(source, IcebergSource)
            else [(source, source_ranges)]
        )
    if not scans:
        return {}
    df = union_all(
        _bucket_snapshot_ids(*scan).withColumn("scan", lit(scan_id))
        for scan_id, scan in enumerate(scans)
    )
    bucket_stats = (
        df.groupBy("scan", "after")
        .agg(F.max(SNAPSHOT_ID).alias("newest"), count("*").alias("rows"))
        .collect()
    )
    stats = {}
    for scan_id, (_, source_ranges) in enumerate(scans):
        for range_ in source_ranges:
            buckets = [
                row
                for row in bucket_stats
                if row.scan == scan_id and range_.mark <= row.after < range_.pin
            ]
            latest_id = max(
                {row.newest for row in buckets} - {None}, default=range_.mark
            )
            stats[range_] = _RangeStats(
                latest_id if range_.pin == MAX_SNAPSHOT_ID else range_.pin,
                sum(row.rows for row in buckets),
            )
    return stats


def _bucket_snapshot_ids(
    source: Source, ranges: Collection[SnapshotRange]
) -> DataFrame:
    """Return the snapshot id of each row the ranges span, with the nearest lower range boundary as ``after``."""
    lower, *inner_bounds, upper = sorted(
        {bound for range_ in ranges for bound in (range_.mark, range_.pin)}
    )
    cases = [when(col(SNAPSHOT_ID) > bound, bound) for bound in reversed(inner_bounds)]
    bucket_start = coalesce(*cases, lit(lower)).cast("long")
    return source.changes(lower, upper).select(bucket_start.alias("after"), SNAPSHOT_ID)


class PinnedSources:
    """Sources pinned at ``pins``, or by default their latest snapshot, each with one or more watermarks in ``marks``.

    A single job scans the snapshot ids of the changed rows to resolve missing pins and, with ``count_rows``, count
    those rows. A source is skipped if its stats are not needed or were precomputed in ``counted``.
    """

    def __init__(
        self,
        open_source: OpenSource,
        marks: Collection[tuple[str, int]],
        pins: Pins,
        count_rows: bool,
        counted: StatsByRange | None = None,
    ) -> None:
        self._sources = {
            name: open_source(name) for name in {name for name, _ in marks}
        }
        self._ranges: dict[tuple[str, int], _RangeStats] = {}
        self._pins, self._schemas = pins, {}
        ranges_to_scan = []
        for name, watermark in marks:
            pin = pins.get(name, MAX_SNAPSHOT_ID)
            if pin < watermark:
                raise ValueError(
                    f"{name} cannot be pinned at {pin}: a stored result has read up to {watermark}"
                )
            range_ = SnapshotRange(name, watermark, pin)
            self._ranges[name, watermark] = _RangeStats(
                watermark if pin == MAX_SNAPSHOT_ID else pin, 0 if count_rows else None
            )
            if counted and range_ in counted:
                self._ranges[name, watermark] = counted[range_]
            elif count_rows or pin == MAX_SNAPSHOT_ID:
                ranges_to_scan.append(range_)
        for (name, watermark, _), stats in collect_range_stats(
            self._sources.get, ranges_to_scan
        ).items():
            self._ranges[name, watermark] = stats

    def schemas(self, name: str) -> tuple[str, str | None]:
        """Return a source's read schema and the schema logged as of its pinned snapshot."""
        if name not in self._schemas:
            source = self._sources[name]
            logged = (
                source.logged_schema(self._pins.get(name, MAX_SNAPSHOT_ID))
                if source.logged_schema
                else None
            )
            self._schemas[name] = source.rows.schema.simpleString(), logged
        return self._schemas[name]

    def hot_rows(self, name: str, watermark: int) -> int | None:
        """Return the raw row count between a watermark and the pinned snapshot."""
        return self._ranges[name, watermark].rows

    def next_mark(self, name: str, watermark: int) -> int:
        """Return the new watermark after reading up to the pinned snapshot."""
        return self._ranges[name, watermark].end

    def current(self, name: str) -> DataFrame:
        """Read a source as of its pinned snapshot."""
        return self._sources[name].as_of(
            max(
                stats.end
                for (source, _), stats in self._ranges.items()
                if source == name
            )
        )

    def layers(self, name: str, watermark: int) -> Layers:
        """Read a source as of its pinned snapshot, split into layers at a watermark."""
        stats = self._ranges[name, watermark]
        return self._sources[name].layers(
            watermark, watermark if stats.rows == 0 else stats.end
        )
