"""Snapshot reports: row counts, table history and event-to-commit latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_millis,
)

from freshet.functions.clock import utc_date
from freshet.operators.graph import find_reachable_nodes
from freshet.operators.keys import all_present, join_on_key, union_all
from freshet.sources.versioned import OPERATION, SNAPSHOT_ID, Source

_DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def rows_per_snapshot(sources: Sequence[Source]) -> DataFrame:
    """Count ``added_records`` and ``delete_records`` for each non-empty snapshot of each table."""
    records = union_all(
        source.rows.select(
            lit(source.name).alias("table_name"),
            SNAPSHOT_ID,
            (col(OPERATION) == "delete" if source.key else lit(False)).alias(
                "is_delete"
            ),
        )
        for source in sources
    )
    return records.groupBy("table_name", SNAPSHOT_ID).agg(
        count("*").alias("added_records"), count_if("is_delete").alias("delete_records")
    )


def with_row_counts(snapshots: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the counts from :func:`rows_per_snapshot` to each ``(table_name, snapshot_id)`` in ``snapshots``.

    Also adds ``total_records``, the running total up to that snapshot, and ``table_records``, the table total.
    Windowing over the union of both inputs avoids a range join against every snapshot of the table.
    """
    table_window = Window.partitionBy("table_name")
    running_window = table_window.orderBy(SNAPSHOT_ID)
    snapshot_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    combined = union_all(
        [snapshots.withColumn("_is_point", lit(True)), counts], fill_missing=True
    )
    sums = {
        "added_records": F.sum("added_records").over(snapshot_window),
        "delete_records": F.sum("delete_records").over(snapshot_window),
        "total_records": F.sum("added_records").over(running_window),
        "table_records": F.sum("added_records").over(table_window),
    }
    with_counts = combined.withColumns(
        {name: coalesce(total, lit(0)) for name, total in sums.items()}
    )
    return with_counts.filter("_is_point").drop("_is_point")


def list_snapshots(snapshot_log: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """List the logged snapshots of ``sources`` with row counts; ``recency`` is 1 for each table's latest."""
    entries = snapshot_log.filter(
        col("table_name").isin([source.name for source in sources])
    ).drop("schema_json")
    recency_window = Window.partitionBy("table_name").orderBy(
        desc("committed_at"), desc(SNAPSHOT_ID)
    )
    with_counts = with_row_counts(entries, rows_per_snapshot(sources)).drop(
        "table_records"
    )
    return with_counts.withColumn(
        "recency", row_number().over(recency_window).cast("bigint")
    )


def list_files(df: DataFrame, *partition_by: str) -> DataFrame:
    """List the path, size, record count and partition values of each data file in a file-based table."""
    file_metadata = df.select(
        "_metadata.file_path", "_metadata.file_size", *partition_by
    )
    return file_metadata.groupBy(*file_metadata.columns).agg(
        count("*").alias("record_count")
    )


def history_report(snapshot_log: DataFrame) -> DataFrame:
    """Report each snapshot's validity interval, schema change flag and distance from the head along parent links."""
    window = Window.partitionBy("table_name").orderBy("committed_at", SNAPSHOT_ID)
    node = struct("table_name", SNAPSHOT_ID)
    parent = struct("table_name", col("parent_id").alias(SNAPSHOT_ID))
    timeline = snapshot_log.select(
        SNAPSHOT_ID,
        "table_name",
        "parent_id",
        col("committed_at").alias("made_current_at"),
        lead("committed_at").over(window).alias("superseded_at"),
        coalesce(
            lag("schema_json").over(window) != col("schema_json"), lit(False)
        ).alias("schema_changed"),
    )
    heads = timeline.filter("superseded_at IS NULL").select(
        node.alias("origin"), node.alias("node")
    )
    edges = snapshot_log.filter(all_present("parent_id")).select(
        node.alias("node"), parent.alias("next")
    )
    ancestors = find_reachable_nodes(heads, edges).selectExpr(
        "node.*", "steps AS steps_from_head"
    )
    with_ancestry = join_on_key(
        timeline, ancestors, ["table_name", SNAPSHOT_ID], "left"
    )
    return with_ancestry.withColumn(
        "is_current_ancestor", all_present("steps_from_head")
    )


def commit_delays(df: DataFrame, time_col: str, snapshot_log: DataFrame) -> DataFrame:
    """Summarize the latency in milliseconds from event time (``time_col``) to commit, per commit date.

    The quantiles are approximate, with a rank error of at most 0.02%; the other metrics are exact.
    """
    commits = snapshot_log.select(SNAPSHOT_ID, "committed_at")
    committed = (
        df.filter(all_present(time_col))
        .select(SNAPSHOT_ID, time_col)
        .join(commits, SNAPSHOT_ID)
    )
    delay_ms = unix_millis("committed_at") - unix_millis(time_col)
    daily_stats = committed.groupBy(utc_date("committed_at").alias("commit_date")).agg(
        count("*").alias("row_count"),
        count_if(delay_ms < 0).alias("early_rows"),
        F.max(delay_ms).alias("max_delay_ms"),
        percentile_approx(delay_ms, list(_DELAY_QUANTILES.values()), 5000).alias(
            "_quantiles"
        ),
    )
    quantiles = {name: col("_quantiles")[i] for i, name in enumerate(_DELAY_QUANTILES)}
    return daily_stats.withColumns(quantiles).drop("_quantiles")
