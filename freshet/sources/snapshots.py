"""Versioned Parquet tables with atomic commits.

A commit writes its rows to a new directory ``data/commit_id=N`` and then appends one entry to ``log``.
Readers only scan directories referenced by the log, so partial writes are never visible, a crash needs no
recovery, and earlier versions stay readable. Files are immutable. A table supports one writer at a time.
Columns missing from a commit are read as null for that commit's rows.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from freshet.functions.quoting import quote_identifiers
from freshet.sources import files
from freshet.sources.catalog import CatalogTable
from freshet.sources.layout import BucketSpec, rebalance_by_partition
from freshet.sources.local import local_rows
from freshet.sources.versioned import (
    MIN_SNAPSHOT_ID,
    MAX_SNAPSHOT_ID,
    SNAPSHOT_ID,
    Source,
)

APPEND = "append"
OVERWRITE = "overwrite"

# Partition column holding the snapshot id. Rows may already have a ``snapshot_id`` from their upstream source.
COMMIT_ID = "commit_id"

# Above this many entries, the log is read with a Spark job instead of sequentially on the driver.
_SMALL_LOG_THRESHOLD = 32


@dataclass(frozen=True)
class Snapshot:
    """Metadata for a single commit.

    Attributes:
        partitions: the partition directories written by the commit.
        replaces: the partition directories replaced by an overwrite; ``None`` for a full overwrite.
        summary: metrics and metadata stored with the commit by the writer.
    """

    snapshot_id: int
    parent_id: int | None
    operation: str
    schema_json: str
    added_records: int
    partitions: Sequence[str] = ()
    replaces: Sequence[str] | None = None
    buckets: BucketSpec | None = None
    summary: Mapping[str, Any] = field(default_factory=dict)
    committed_at: str | None = None

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        """Parse a commit log entry."""
        entry = json.loads(text)
        return cls(
            **{**entry, "buckets": entry["buckets"] and BucketSpec(**entry["buckets"])}
        )

    @property
    def is_base(self) -> bool:
        """Whether this snapshot contains the entire table (the first commit or a full overwrite)."""
        return self.parent_id is None or (
            self.operation == OVERWRITE and self.replaces is None
        )

    @property
    def changes_rows(self) -> bool:
        """Whether the commit adds or overwrites data, as opposed to being metadata-only."""
        return self.added_records > 0 or self.operation == OVERWRITE

    @property
    def schema(self) -> StructType:
        """The schema this snapshot was written with."""
        return StructType.fromJson(json.loads(self.schema_json))


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for compacting a merge-on-read table's deltas into a new base snapshot.

    Deltas are cheap to append, but every read has to merge them. Compaction is due once their row count
    exceeds ``max_share`` of the base's rows or they span ``max_snapshots`` snapshots.
    """

    max_share: float = 0.25
    max_snapshots: int = 100

    def is_due(self, base: Snapshot, *deltas: Snapshot) -> bool:
        """Return whether the next commit should write a new base snapshot."""
        delta_rows = sum(snapshot.added_records for snapshot in deltas)
        return (
            delta_rows > self.max_share * base.added_records
            or len(deltas) >= self.max_snapshots
        )


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by a date column within each snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._entries: dict[int, Snapshot] = {}
        self._known_length = 0

    def snapshots(
        self, as_of: int = MAX_SNAPSHOT_ID, after: int = MIN_SNAPSHOT_ID
    ) -> list[Snapshot]:
        """Return the snapshots in ``(after, as_of]``, oldest first, without scanning the full log."""
        return list(
            takewhile(
                lambda snapshot: snapshot.snapshot_id > after, self.newest_first(as_of)
            )
        )[::-1]

    def newest_first(self, as_of: int = MAX_SNAPSHOT_ID) -> Iterator[Snapshot]:
        """Yield snapshots newest first, reading the log lazily in chunks that double in size."""
        end, chunk_size = self._length(), 1
        if as_of != MAX_SNAPSHOT_ID:
            end = bisect_right(
                range(end),
                as_of,
                key=lambda position: self._load([position])[0].snapshot_id,
            )
        while end:
            start = max(0, end - chunk_size)
            yield from reversed(self._load(range(start, end)))
            end, chunk_size = start, 2 * chunk_size

    def head(self, as_of: int = MAX_SNAPSHOT_ID) -> Snapshot | None:
        """Return the latest snapshot up to ``as_of``, or ``None`` if there is none."""
        return next(self.newest_first(as_of), None)

    def since_base(
        self, as_of: int = MAX_SNAPSHOT_ID, after: int = MIN_SNAPSHOT_ID
    ) -> list[Snapshot]:
        """Return the latest snapshot that is a base or at or before ``after``, then later ones that changed data."""
        history = []
        for snapshot in self.newest_first(as_of):
            if snapshot.is_base or snapshot.snapshot_id <= after:
                return [snapshot, *reversed(history)]
            if snapshot.changes_rows:
                history.append(snapshot)
        raise LookupError(
            f"{self.path} has no snapshot"
            + ("" if as_of == MAX_SNAPSHOT_ID else f" up to {as_of}")
        )

    def log(self, summary: str | None = None) -> DataFrame:
        """Return the commit log as a DataFrame, including the summary fields in the DDL string ``summary``."""
        schema = (
            "snapshot_id bigint, parent_id bigint, committed_at timestamp, operation string, "
            "schema_json string, added_records bigint"
            + (f", summary struct<{summary}>" if summary else "")
        )
        if not self.head():
            return local_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).json(f"{self.path}/log")

    def stage(
        self,
        rows: DataFrame,
        operation: str = APPEND,
        replaces: Sequence[str] | None = None,
        buckets: BucketSpec | None = None,
        **metrics: Column,
    ) -> Snapshot:
        """Write a snapshot that is invisible to readers until :meth:`commit`, recording ``metrics`` in its summary."""
        head = self.head()
        snapshot_id = _next_snapshot_id(head)
        snapshot_dir = self._folder(snapshot_id)
        partition_by = [self.partition_by] if self.partition_by else []
        observation = Observation()
        observed_df = (
            buckets.arrange(rows)
            if buckets
            else rebalance_by_partition(rows, partition_by)
        ).observe(
            observation,
            count("*").alias("_records"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        if buckets:
            buckets.write(observed_df, snapshot_dir)
        else:
            observed_df.write.partitionBy(*partition_by).parquet(snapshot_dir)
        summary = dict(observation.get)
        return Snapshot(
            snapshot_id=snapshot_id,
            parent_id=head.snapshot_id if head else None,
            operation=operation,
            schema_json=rows.schema.toNullable().json(),
            added_records=summary.pop("_records"),
            partitions=(
                files.list_folders(self.spark, snapshot_dir) if partition_by else []
            ),
            replaces=replaces,
            buckets=buckets,
            summary=summary,
        )

    def stage_nothing(self) -> Snapshot:
        """Stage a metadata-only snapshot, used to commit a summary without changing data."""
        head = self.head()
        return Snapshot(
            _next_snapshot_id(head),
            head.snapshot_id,
            APPEND,
            head.schema_json,
            added_records=0,
        )

    def commit(self, staged: Snapshot, **summary: Any) -> Snapshot:
        """Commit a staged snapshot as the new table head."""
        position = self._length()
        if staged.parent_id != (
            self._load([position - 1])[0].snapshot_id if position else None
        ):
            raise RuntimeError(
                f"{self.path} got another commit while snapshot {staged.snapshot_id} was being written"
            )
        snapshot = replace(
            staged,
            summary={**staged.summary, **summary},
            committed_at=datetime.now(UTC).isoformat(),
        )
        files.write_text_atomic(
            self.spark, self._entry(position), json.dumps(asdict(snapshot))
        )
        self._entries[position] = snapshot
        return snapshot

    def append(self, rows: DataFrame) -> Snapshot:
        """Append rows in a single commit."""
        return self.commit(self.stage(rows))

    def read(
        self,
        as_of: int = MAX_SNAPSHOT_ID,
        after: int = MIN_SNAPSHOT_ID,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table as of a snapshot, optionally only some ``partitions`` or rows written ``after`` a snapshot."""
        return self.read_with_commit_id(as_of, after, partitions).drop(COMMIT_ID)

    def read_with_commit_id(
        self,
        as_of: int = MAX_SNAPSHOT_ID,
        after: int = MIN_SNAPSHOT_ID,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, with a ``COMMIT_ID`` column identifying the snapshot that wrote each row."""
        history = self.since_base(as_of, after)
        active = []
        replaced = set()
        for snapshot in reversed(history):
            if snapshot.snapshot_id > after and snapshot.added_records:
                names = set(snapshot.partitions or [""]) - replaced
                active += [
                    (snapshot, name)
                    for name in sorted(names)
                    if partitions is None or name in partitions
                ]
            replaced.update(snapshot.replaces or ())
        schema_versions = {
            snapshot.schema_json: snapshot for snapshot in history
        }.values()
        columns = {
            column.name: column
            for snapshot in schema_versions
            for column in snapshot.schema
        }
        return self._scan(StructType(list(columns.values())), active)

    def read_staged(self, staged: Snapshot) -> DataFrame:
        """Read a staged snapshot so that it can be validated before the commit."""
        return self._scan(staged.schema, [(staged, "")]).drop(COMMIT_ID)

    def as_source(self, name: str) -> Source:
        """Expose an append-only table as a model source, pinned to its current snapshot."""
        if any(snapshot.operation == OVERWRITE for snapshot in self.snapshots()):
            raise ValueError(
                f"{self.path} has been overwritten, so its snapshots do not tell what changed"
            )
        return Source(
            name,
            self.read_with_commit_id()
            .drop(SNAPSHOT_ID)
            .withColumnRenamed(COMMIT_ID, SNAPSHOT_ID),
        )

    def _scan(
        self, schema: StructType, snapshot_partitions: list[tuple[Snapshot, str]]
    ) -> DataFrame:
        paths = [
            f"{self._folder(snapshot.snapshot_id)}/{partition}"
            for snapshot, partition in snapshot_partitions
        ]
        if (
            len(snapshot_partitions) == 1
            and (commit := snapshot_partitions[0][0]).buckets
        ):
            return commit.buckets.read(self.spark, paths[0], schema).withColumn(
                COMMIT_ID, lit(commit.snapshot_id)
            )
        schema = schema.add(COMMIT_ID, "long")
        if not paths:
            return local_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def _folder(self, snapshot_id: int) -> str:
        return f"{self.path}/data/{COMMIT_ID}={snapshot_id}"

    def _entry(self, position: int) -> str:
        return f"{self.path}/log/{position:010d}.json"

    def _length(self) -> int:
        """Return the number of commits, using exponential search to avoid listing the log directory."""

        def is_missing(position: int) -> bool:
            return position not in self._entries and not files.exists(
                self.spark, self._entry(position)
            )

        start, step = self._known_length, 1
        while not is_missing(start + step - 1):
            start, step = start + step, 2 * step
        self._known_length = start + bisect_left(
            range(start, start + step - 1), True, key=is_missing
        )
        return self._known_length

    def _load(self, positions: Sequence[int]) -> list[Snapshot]:
        uncached = [position for position in positions if position not in self._entries]
        paths = list(map(self._entry, uncached))
        if len(paths) > _SMALL_LOG_THRESHOLD:
            texts = [row.value for row in self.spark.read.text(paths).collect()]
        else:
            texts = [files.read_text(self.spark, path) for path in paths]
        self._entries.update(
            zip(
                uncached,
                sorted(
                    map(Snapshot.from_json, texts), key=lambda entry: entry.snapshot_id
                ),
            )
        )
        return [self._entries[position] for position in positions]


def _next_snapshot_id(parent: Snapshot | None) -> int:
    """Generate a timestamp-based id, so a retry never collides with the directory of a failed attempt."""
    return max(time.time_ns() // 1000, parent.snapshot_id + 1 if parent else 0)


class NamedSnapshotTable(SnapshotTable):
    """An append-only snapshot table registered in the catalog for SQL queries. Created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: str,
        partition_by: str,
        comment: str,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.name = name
        columns = f"{columns}, {COMMIT_ID} bigint"
        is_new = not spark.catalog.tableExists(quote_identifiers(name.split("."), "."))
        self._named = CatalogTable(
            spark, name, f"{path}/data", columns, [COMMIT_ID, partition_by], comment
        ).create()

        def is_unregistered(snapshot: Snapshot) -> bool:
            return is_new or not self._named.partitions(
                within=f"{COMMIT_ID}={snapshot.snapshot_id}"
            )

        nonempty_snapshots = (
            snapshot for snapshot in self.newest_first() if snapshot.partitions
        )
        self._named.add_partitions(
            self._folders_of(*takewhile(is_unregistered, nonempty_snapshots))
        )

    def commit(self, staged: Snapshot, **summary: Any) -> Snapshot:
        """Commit, then register the partitions in the catalog. If interrupted, reopening the table registers them."""
        if staged.operation != APPEND:
            raise ValueError(f"{self.name} is append-only")
        snapshot = super().commit(staged, **summary)
        self._named.add_partitions(self._folders_of(snapshot))
        return snapshot

    @staticmethod
    def _folders_of(*snapshots: Snapshot) -> set[str]:
        return {
            f"{COMMIT_ID}={snapshot.snapshot_id}/{partition}"
            for snapshot in snapshots
            for partition in snapshot.partitions
        }
