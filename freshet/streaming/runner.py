"""Helpers for starting streaming queries and making their writes idempotent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freshet.scratch import discarding_intermediates
from freshet.sources.snapshots import Snapshot, SnapshotTable

# A sink takes a micro-batch and an idempotency key that is stable across replays of that batch.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        max_messages: maximum messages per batch, which spreads a spike over several batches; ``None`` for no limit.
        interval_seconds: time between commits; longer intervals produce fewer, larger files.
        backfill: process all available data without pausing between batches, then stop.
    """

    max_messages: int | None = 100_000
    interval_seconds: float = 60
    backfill: bool = False


BACKFILL_TRIGGER = Pace(max_messages=None, backfill=True)


def configure_writer(
    writer: DataStreamWriter, checkpoint: str, trigger: Pace
) -> DataStreamWriter:
    """Return ``writer`` with its trigger and checkpoint location set."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger.backfill:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{int(1000 * trigger.interval_seconds)} milliseconds"
    )


def start(
    stream: DataFrame, sink: Sink, checkpoint: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``sink``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint; the query ID distinguishes those batches from replays.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # The stream runs in its own session. Let AQE coalesce partitions there when caching a small batch.
        batch.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        with discarding_intermediates(batch.sparkSession):
            sink(batch, f"{query_id}/{batch_id}")

    return configure_writer(
        stream.writeStream.foreachBatch(process_batch), checkpoint, trigger
    ).start()


def start_append_stream(
    stream: DataFrame,
    table_name: str,
    checkpoint: str,
    trigger: Pace,
    *partition_by: str,
) -> StreamingQuery:
    """Append to a catalog table using the table format's native streaming commits."""
    return configure_writer(
        stream.writeStream.partitionBy(*partition_by), checkpoint, trigger
    ).toTable(table_name)


def exactly_once_sink(
    table: SnapshotTable, stage: Callable[[DataFrame], Snapshot] | None = None
) -> Sink:
    """Return a sink that commits one snapshot per batch: the result of ``stage``, or by default the batch itself.

    The batch key is recorded in the commit, so a batch replayed after a crash is skipped. Only a stream's
    latest batch can be replayed, so the log scan stops at that stream's most recent commit.
    """

    def commit_batch(batch: DataFrame, batch_key: str) -> None:
        query_id = batch_key.rpartition("/")[0]
        committed_keys = (
            snapshot.summary.get("batch", "") for snapshot in table.newest_first()
        )
        if batch_key == next(
            (key for key in committed_keys if key.startswith(f"{query_id}/")), None
        ):
            # Stateful operators save their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit((stage or table.stage)(batch), batch=batch_key)

    return commit_batch


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
