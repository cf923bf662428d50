"""Audit jobs that validate keys, explain rows dropped by joins and refreshes, and detect skew and gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_millis

from freshet.functions.clock import MINUTE
from freshet.lake import Lake
from freshet.market.ticks import TICK_KEY
from freshet.operators.diff import count_changes
from freshet.operators.keys import all_present, union_all
from freshet.operators.merge import find_affected_facts
from freshet.operators.skew import measure_bucket_skew, salt_hot_keys
from freshet.operators.timeseries import find_gaps
from freshet.reports.keys import DeclaredKey, audit_keys
from freshet.reports.topics import audit_partitions
from freshet.retail.audits import (
    find_excluded_sales,
    detect_item_drift,
    find_orphaned_sales,
)
from freshet.retail.sales import SALES, STAR_TABLES, item_dimension, store_dimension
from freshet.scratch import scratch_dir
from freshet.sources.layout import write_partitioned
from freshet.sources.versioned import SNAPSHOT_ID

_FACT_KEYS = {"ticker": TICK_KEY, "sale_payments": ("payment_id",)}


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in every table to confirm that data is being ingested."""
    lake = Lake(spark, data_dir)
    return union_all(
        lake.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in lake.project.tables
    )


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness: one row per key in fact tables, and one per key and snapshot in change logs."""
    declared_keys = [
        DeclaredKey(
            source.name,
            source.rows,
            _FACT_KEYS.get(source.name, (*source.key, SNAPSHOT_ID)),
            ("tick_id", SNAPSHOT_ID),
        )
        for source in Lake(spark, data_dir).sources()
    ]
    return audit_keys(declared_keys, scratch_dir(spark, "repeated-keys"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales dropped by an inner join to stores or items, with the reason."""
    lake = Lake(spark, data_dir)
    return find_orphaned_sales(
        lake.current(SALES), lake.source("stores"), lake.source("item_catalog")
    )


def affected_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales made stale by store or item changes since the sales model last ran."""
    lake = Lake(spark, data_dir)
    watermarks = lake.marks("sales_view")
    sales = (
        lake.source(SALES)
        .as_of(watermarks[SALES])
        .select("transaction_id", "store_id", "item_id")
    )
    dim_layers = {
        name: lake.source(name).layers(watermarks[name])
        for name in ("stores", "item_catalog")
    }
    return find_affected_facts(
        sales,
        {"via_store": store_dimension(), "via_item": item_dimension()},
        dim_layers,
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the next refresh of each join model will add, update and exclude."""
    lake = Lake(spark, data_dir)
    warehouse = lake.warehouse(
        *lake.project.with_upstream("sales_view", "denorm_ticker")
    )
    counts = []
    for name, model in warehouse.models.items():
        before = warehouse.recompute(name, lake.marks(name))
        after = warehouse.recompute(name)
        changes = count_changes(before, after, model.key, null_safe=False)
        counts.append(changes.select(lit(name).alias("model_name"), "*"))
    return union_all(counts)


def refresh_excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that the next refresh will remove from the sales model, with the reason."""
    lake = Lake(spark, data_dir)
    return find_excluded_sales(*map(lake.source, STAR_TABLES), lake.marks("sales_view"))


def stale_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose item attributes would be stale if they had been enriched at ingestion time."""
    lake = Lake(spark, data_dir)
    return detect_item_drift(lake.current(SALES), lake.source("item_catalog"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partitions and missing offsets in the ticker topic."""
    return audit_partitions(Lake(spark, data_dir).table("ticker_messages"))


def feed_outage_gaps(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find tick gaps longer than ``gap_threshold``. The feed cannot replay ticks missed while disconnected."""
    gaps = find_gaps(Lake(spark, data_dir).table("ticker"), "event_time", gap_threshold)
    return gaps.withColumn("gap_ms", unix_millis("gap_end") - unix_millis("gap_start"))


def symbol_bucket_skew(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Assign symbols to deterministic buckets and report the skew across buckets."""
    skew_stats = measure_bucket_skew(
        Lake(spark, data_dir).table("ticker").filter(all_present("symbol")),
        "symbol",
        buckets,
    )
    return skew_stats.withColumnsRenamed(
        {
            "key_rows": "tick_count",
            "key_share": "symbol_share",
            "bucket_rows": "bucket_ticks",
        }
    )


def salted_bucket_balance(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Salt hot symbols, write the ticks partitioned by bucket, and report each symbol's largest salt group."""
    salted = salt_hot_keys(
        Lake(spark, data_dir).table("ticker").filter(all_present("symbol")),
        "symbol",
        "tick_id",
        buckets,
    )
    partitioned = write_partitioned(salted, scratch_dir(spark, "salted"), "bucket")
    rows_per_salt = partitioned.groupBy("symbol", "salt_count", "salt").count()
    return rows_per_salt.groupBy("symbol").agg(
        F.sum("count").alias("tick_count"),
        F.max("salt_count").alias("salt_count"),
        F.max("count").alias("largest_slice"),
    )
