"""Read an append-only Apache Iceberg table as a model source, using the connector's snapshot-based reads.

Iceberg snapshot IDs are random, so watermarks and pinned versions use the time at which a snapshot became
current, in epoch microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_micros, when

from freshet.sources.versioned import (
    MIN_SNAPSHOT_ID,
    MAX_SNAPSHOT_ID,
    SNAPSHOT_ID,
    Source,
)


@dataclass(frozen=True, kw_only=True)
class IcebergSource(Source):
    """A source backed by the Iceberg ``table``, which needs no snapshot column. ``history`` is its metadata table."""

    table: str
    history: DataFrame

    def changes(self, start: int, end: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Return the rows appended in ``(start, end]``, all tagged with the timestamp of the range's last snapshot."""
        timestamp = unix_micros("made_current_at").alias("instant")
        endpoints = [
            F.max(when(timestamp <= bound, struct(timestamp, "snapshot_id")))
            for bound in (start, end)
        ]
        start_snapshot, end_snapshot = (
            self.history.filter("is_current_ancestor").agg(*endpoints).first()
        )
        if start_snapshot is None and start != MIN_SNAPSHOT_ID:
            raise LookupError(
                f"the snapshot of {self.table} that was last read has expired; refresh in full"
            )
        if end_snapshot is None or start_snapshot == end_snapshot:
            return self.rows.filter("false")
        if start_snapshot is None:
            options = {"versionAsOf": end_snapshot.snapshot_id}
        else:
            options = {
                "start-snapshot-id": start_snapshot.snapshot_id,
                "end-snapshot-id": end_snapshot.snapshot_id,
            }
        df = self.rows.sparkSession.read.options(**options).table(self.table)
        return df.withColumn(SNAPSHOT_ID, lit(end_snapshot.instant).cast("long"))


def iceberg_source(spark: SparkSession, name: str, table: str) -> IcebergSource:
    """Create a source for an Iceberg table in one of the session's configured catalogs."""
    df = spark.table(table).withColumn(SNAPSHOT_ID, lit(None).cast("long"))
    return IcebergSource(name, df, table=table, history=spark.table(f"{table}.history"))
