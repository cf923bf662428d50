"""Monitor ingestion progress and consumer lag per micro-batch."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.operators.keys import union_all
from freshet.sources.local import local_rows
from freshet.sources.snapshots import SnapshotTable
from freshet.sources.versioned import MIN_SNAPSHOT_ID
from freshet.streaming.runner import exactly_once_sink

logger = logging.getLogger(__name__)

_BATCH_COLUMNS = (
    "batch string, batch_id bigint, input_rows bigint, rows_per_second double, duration_ms bigint, "
    "state_rows bigint, state_bytes bigint, dropped_rows bigint"
)
_LOG_COLUMNS = f"{_BATCH_COLUMNS}, broker_lag bigint, msg_partition bigint, landed_rows bigint, lag bigint"


class BatchProgress(NamedTuple):
    """Spark's metrics for a completed micro-batch; ``batch`` is the idempotency key that sinks commit it under."""

    batch: str
    batch_id: int
    input_rows: int
    rows_per_second: float
    duration_ms: int
    state_rows: int
    state_bytes: int
    dropped_rows: int
    broker_lag: dict[int, int]


def broker_lag(source_progress: Mapping[str, Any]) -> dict[int, int]:
    """Return the consumer lag per partition after a batch. Empty for sources that do not report broker offsets."""
    latest_offsets = source_progress.get("latestOffset")
    end_offsets = source_progress["endOffset"]
    topics = latest_offsets.items() if isinstance(latest_offsets, dict) else ()
    return {
        int(partition): offset - end_offsets[topic].get(partition, offset)
        for topic, offsets in topics
        if isinstance(offsets, dict)
        for partition, offset in offsets.items()
    }


def monitor_progress(query: StreamingQuery) -> Iterator[BatchProgress]:
    """Log and yield progress for each non-empty micro-batch as it completes, until the query terminates.

    ``dropped_rows`` counts rows dropped by the watermark, after any partial aggregation.
    """
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(1)
        for update in query.recentProgress:
            if update.batchId > last_batch_id and update.numInputRows:
                last_batch_id = update.batchId
                progress = BatchProgress(
                    batch=f"{query.id}/{update.batchId}",
                    batch_id=update.batchId,
                    input_rows=update.numInputRows,
                    rows_per_second=update.processedRowsPerSecond,
                    duration_ms=update.batchDuration,
                    state_rows=sum(
                        operator.numRowsTotal for operator in update.stateOperators
                    ),
                    state_bytes=sum(
                        operator.memoryUsedBytes for operator in update.stateOperators
                    ),
                    dropped_rows=sum(
                        operator.numRowsDroppedByWatermark
                        for operator in update.stateOperators
                    ),
                    broker_lag=broker_lag(json.loads(update.json)["sources"][0]),
                )
                logger.info("%s", progress)
                yield progress


class ProgressLog:
    """A metrics table with one row per micro-batch and topic partition, readable while ingestion is running."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path)

    def follow(
        self,
        query: StreamingQuery,
        ticks: SnapshotTable,
        delivered_counts: DataFrame | None = None,
    ) -> None:
        """Record metrics for each batch that ``query`` commits to ``ticks`` on completion, until the query terminates.

        ``lag`` equals ``broker_lag`` when the broker reports it. Otherwise it is the cumulative message ``count`` per
        ``msg_partition`` in ``delivered_counts``, minus the committed ticks recorded by this log.
        """
        for progress in monitor_progress(query):
            commit = next(
                snapshot
                for snapshot in ticks.newest_first()
                if snapshot.summary["batch"] == progress.batch
            )
            committed_df = ticks.read(
                commit.snapshot_id, after=commit.parent_id or MIN_SNAPSHOT_ID
            )
            batch_metrics = local_rows(ticks.spark, [progress[:-1]], _BATCH_COLUMNS)
            report = batch_metrics.crossJoin(
                self._by_partition(committed_df, progress.broker_lag, delivered_counts)
            )
            exactly_once_sink(self.table)(report.coalesce(1), progress.batch)

    def _by_partition(
        self,
        committed_df: DataFrame,
        reported_lag: Mapping[int, int],
        delivered_counts: DataFrame | None,
    ) -> DataFrame:
        def select_metrics(
            df: DataFrame,
            offset_lag: str = "bigint(NULL)",
            added: str = "0L",
            backlog: str = "0L",
        ) -> DataFrame:
            return df.selectExpr(
                "msg_partition",
                f"{offset_lag} AS broker",
                f"{added} AS new",
                f"{backlog} AS waiting",
            )

        metric_dfs = [select_metrics(committed_df, added="1L", backlog="-1L")]
        lag_col = "broker"
        if reported_lag:
            lag_df = local_rows(
                self.table.spark,
                list(reported_lag.items()),
                "msg_partition bigint, lag bigint",
            )
            metric_dfs.append(select_metrics(lag_df, offset_lag="lag"))
        elif delivered_counts is not None:
            metric_dfs += [
                select_metrics(delivered_counts, backlog="count"),
                select_metrics(self.read(), backlog="-landed_rows"),
            ]
            lag_col = "waiting"
        aggs = (
            F.sum("broker").alias("broker_lag"),
            F.sum("new").alias("landed_rows"),
            F.sum(lag_col).alias("lag"),
        )
        totals = union_all(metric_dfs).groupBy("msg_partition").agg(*aggs)
        return totals.select("broker_lag", "msg_partition", "landed_rows", "lag")

    def read(self) -> DataFrame:
        """Read the metrics for all batches recorded so far."""
        return (
            self.table.read()
            if self.table.head()
            else local_rows(self.table.spark, [], _LOG_COLUMNS)
        )
