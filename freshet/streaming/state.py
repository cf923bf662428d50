"""Streaming state backed by a snapshot table.

Spark's state store evicts state older than the watermark. Table-backed state has no such cutoff, so
it handles arbitrarily late rows and can be queried like any other table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.keys import anti_join_keys, latest_per_key, union_all
from freshet.operators.merge import merge_latest
from freshet.operators.sizing import find_existing_keys
from freshet.sources.layout import BucketSpec, partition_folder, list_partition_folders
from freshet.sources.snapshots import (
    OVERWRITE,
    CompactionPolicy,
    Snapshot,
    SnapshotTable,
)
from freshet.streaming.runner import cached, exactly_once_sink


class TableSink:
    """A sink that commits one snapshot per batch to the table at ``path``. Appends the batch by default."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.table = SnapshotTable(spark, path, partition_by)

    def __call__(self, batch: DataFrame, batch_key: str) -> None:
        exactly_once_sink(self.table, self.stage)(batch, batch_key)

    def stage(self, batch: DataFrame) -> Snapshot:
        """Stage a snapshot that applies ``batch`` to the table."""
        return self.table.stage(batch)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()


def stage_new_rows(table: SnapshotTable, df: DataFrame, key: Sequence[str]) -> Snapshot:
    """Stage the rows of ``df`` whose key is not yet in the table.

    The key must be unique, non-null and determine the partition. Only the key columns of affected partitions are read.
    """
    if not table.head():
        return table.stage(df)
    with cached(df):
        stored_df = table.read(
            partitions=list_partition_folders(df, table.partition_by)
        )
        existing_keys = find_existing_keys(stored_df, df.select(*key))
        return table.stage(anti_join_keys(df, existing_keys, null_safe=False))


class AggregatingSink(TableSink, ABC):
    """Base sink for date-partitioned, merge-on-read aggregates that accept arbitrarily late rows.

    Each batch appends partial aggregates without scanning the table, so its cost depends only on the batch. Reads
    merge the partitions that have pending rows. When ``compaction`` is due, those partitions are merged and rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        compaction: CompactionPolicy,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.compaction = compaction

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch."""

    @abstractmethod
    def fold(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates of the same group and add the partition column."""

    def unsettled_days(
        self, compacted: Snapshot, pending: Sequence[Snapshot]
    ) -> Collection[str]:
        """Return the partition folders whose rows may need merging with pending rows."""
        return {folder for snapshot in pending for folder in snapshot.partitions}

    def stage(self, batch: DataFrame) -> Snapshot:
        if self.table.head():
            compacted, *pending = self._since_settled()
            if pending and self.compaction.is_due(compacted, *pending):
                partitions = sorted(self.unsettled_days(compacted, pending))
                self.table.commit(
                    self.stage_folded(
                        self.table.read(partitions=partitions), OVERWRITE, partitions
                    )
                )
        return self.stage_folded(self.summarize(batch))

    def stage_folded(self, partials: DataFrame, *stage_args: object) -> Snapshot:
        """Merge and stage partial aggregates, forwarding ``stage_args`` to the table. Appends by default."""
        return self.table.stage(self.fold(partials), *stage_args)

    def read(self) -> DataFrame:
        compacted, *pending = self._since_settled()
        partition_col = self.table.partition_by
        as_of = [compacted, *pending][-1].snapshot_id
        df = self.table.read(as_of)
        if pending:
            partitions = list(self.unsettled_days(compacted, pending))
            merged_df = self.fold(self.table.read(as_of, partitions=partitions))
            df = union_all(
                [
                    df.filter(~partition_folder(partition_col).isin(partitions)),
                    merged_df,
                ]
            )
        return df.drop(partition_col)

    def _since_settled(self) -> list[Snapshot]:
        """Return the latest fully compacted snapshot, followed by all later appends."""
        snapshots = []
        for snapshot in self.table.newest_first():
            snapshots.insert(0, snapshot)
            if snapshot.is_base or snapshot.operation == OVERWRITE:
                break
        return snapshots


class UpsertSink(TableSink):
    """Upserts by non-null ``key``, keeping the row with the greatest ``order`` across all batches.

    Batches are appended without scanning the table, so their cost does not depend on the table's size.
    Reads merge the appended rows into a bucketed base, which is rewritten when ``compaction`` is due.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str],
        compaction: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, path)
        self.key = key
        self.order = order
        self.compaction = compaction

    def stage(self, batch: DataFrame) -> Snapshot:
        if not self.table.head():
            return self._stage_base(batch, batch.count())
        snapshots = self.table.since_base()
        if not self.compaction.is_due(*snapshots):
            return self.table.stage(latest_per_key(batch, self.key, self.order))
        stored_row_count = sum(snapshot.added_records for snapshot in snapshots)
        return self._stage_base(
            union_all([self.table.read(), batch]), stored_row_count + batch.count()
        )

    def read(self) -> DataFrame:
        base, *appends = self.table.since_base()
        base_df = self.table.read(base.snapshot_id)
        if not appends:
            return base_df
        changes_df = self.table.read(appends[-1].snapshot_id, after=base.snapshot_id)
        return merge_latest(base_df, changes_df, self.key, self.order).current

    def _stage_base(self, df: DataFrame, expected_rows: int) -> Snapshot:
        buckets = BucketSpec.for_size(self.table.spark, self.key, expected_rows)
        return self.table.stage(
            latest_per_key(df, self.key, self.order), OVERWRITE, buckets=buckets
        )
