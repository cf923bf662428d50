"""Jobs for time travel queries, incremental reads and snapshot metadata reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from freshet.lake import Lake
from freshet.market.models import SYMBOL_ACTIVITY
from freshet.market.ticks import TICK_COLUMNS, TICK_KEY, with_event_date
from freshet.operators.diff import build_change_feed
from freshet.operators.keys import union_all
from freshet.plans.warehouse import Warehouse
from freshet.reports.keys import changed_key_report
from freshet.reports.snapshots import (
    commit_delays,
    history_report,
    list_files,
    list_snapshots,
)
from freshet.retail.sales import SALES
from freshet.scratch import materialize, scratch_dir, create_scratch_namespace
from freshet.sources.layout import write_partitioned
from freshet.sources.snapshots import NamedSnapshotTable
from freshet.sources.versioned import (
    MIN_SNAPSHOT_ID,
    SNAPSHOT_ID,
    Source,
    read_as_of,
    is_event_after_commit,
)
from freshet.streaming.replay import split_into_waves

_FEBRUARY_FIRST = datetime(2026, 2, 1, tzinfo=UTC)


def sales_as_of(
    spark: SparkSession, data_dir: str, at: datetime | int = _FEBRUARY_FIRST
) -> DataFrame:
    """Read the sales table as of a timestamp or snapshot ID."""
    lake = Lake(spark, data_dir)
    return read_as_of(lake.source(SALES), at, lake.table("snapshot_log"))


def ticker_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition ticks by snapshot and read only the snapshots committed since the last ``top_movers`` run."""
    lake = Lake(spark, data_dir)
    source = Source(
        "ticker",
        write_partitioned(
            lake.table("ticker"), scratch_dir(spark, "ticks"), SNAPSHOT_ID
        ),
    )
    hot_df = source.changes(
        lake.marks("top_movers")["ticker"],
        lake.committed().get("ticker", MIN_SNAPSHOT_ID),
    )
    return hot_df.select("tick_id", *TICK_COLUMNS, SNAPSHOT_ID)


def catalog_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-symbol activity from a catalog table, using table snapshots instead of a snapshot column.

    Ticks are appended in three commits. The model is materialized at the second-to-last snapshot and merged
    on read with the rows added by the last one.
    """
    ticks, (namespace, base_dir) = with_event_date(
        Lake(spark, data_dir).table("ticker")
    ), create_scratch_namespace(spark, "own")
    schema_ddl = ticks.drop(SNAPSHOT_ID).schema.toDDL()
    table = NamedSnapshotTable(
        spark,
        f"{namespace}.ticker",
        f"{base_dir}/ticker",
        schema_ddl,
        "event_date",
        "Loaded ticks",
    )
    commits = [
        table.append(wave.drop(SNAPSHOT_ID))
        for wave in split_into_waves(ticks, SNAPSHOT_ID)
    ]
    warehouse = Warehouse(
        spark, scratch_dir(spark, "warehouse"), table.as_source, [SYMBOL_ACTIVITY]
    )
    warehouse.refresh_all({"ticker": commits[-1].parent_id or MIN_SNAPSHOT_ID})
    return warehouse.layers(
        SYMBOL_ACTIVITY.name, {"ticker": commits[-1].snapshot_id}
    ).labelled()


def ticker_since_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incremental reads by event time and by snapshot, flagging ticks the former misses or rereads."""
    lake = Lake(spark, data_dir)
    watermark = lake.marks("top_movers")["ticker"]
    is_new_by_snapshot = col(SNAPSHOT_ID) > watermark
    is_new_by_time = is_event_after_commit(
        "event_time", lake.table("snapshot_log"), watermark
    )
    verdict = (
        when(is_new_by_snapshot & is_new_by_time, "both")
        .when(is_new_by_snapshot, "missed")
        .otherwise("reread")
    )
    new_ticks = lake.table("ticker").filter(is_new_by_snapshot | is_new_by_time)
    return new_ticks.select("tick_id", *TICK_KEY, SNAPSHOT_ID, verdict.alias("verdict"))


def dimension_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores and items that were inserted, updated or deleted since the sales model last ran."""
    lake = Lake(spark, data_dir)
    watermarks = lake.marks("sales_view")
    return union_all(
        changed_key_report(lake.source(name), watermarks[name])
        for name in ("stores", "item_catalog")
    )


def catalog_version_diff(
    spark: SparkSession, data_dir: str, since: datetime | int = _FEBRUARY_FIRST
) -> DataFrame:
    """Build a change feed of deletes and inserts between an earlier item catalog version and the current one."""
    lake = Lake(spark, data_dir)
    items = lake.source("item_catalog")
    before_df = read_as_of(items, since, lake.table("snapshot_log"))
    after_df = items.as_of()
    changes = build_change_feed(before_df.drop(SNAPSHOT_ID), after_df.drop(SNAPSHOT_ID))
    return changes.select("id", "change_type", "cost", "vendor", "category")


def snapshots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots of all source tables with a summary of the data each added."""
    lake = Lake(spark, data_dir)
    return list_snapshots(lake.table("snapshot_log"), lake.sources())


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's validity period, flagging schema changes and ancestors of the current snapshot."""
    return history_report(Lake(spark, data_dir).table("snapshot_log"))


def files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks partitioned by snapshot and date, and report per-partition file stats to detect small files."""
    partition_cols = (SNAPSHOT_ID, "event_date")
    ticks = write_partitioned(
        with_event_date(Lake(spark, data_dir).table("ticker")),
        scratch_dir(spark, "ticks"),
        *partition_cols,
    )
    files = materialize(list_files(ticks, *partition_cols), "file-listing")
    return files.groupBy(*partition_cols).agg(
        F.sum("record_count").alias("record_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )


def approx_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily event-to-commit latency of ticks, for tuning commit intervals and allowed lateness."""
    lake = Lake(spark, data_dir)
    delays = commit_delays(
        lake.table("ticker"), "event_time", lake.table("snapshot_log")
    )
    return delays.withColumnsRenamed(
        {"row_count": "tick_count", "early_rows": "early_ticks"}
    )
