"""Audits for sales dropped by dimension joins and for stale dimension values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from freshet.operators.joins import as_of_join
from freshet.operators.keys import forget_partitioning, join_on_key, latest_per_key
from freshet.retail.sales import SALE_COLUMNS, item_dimension, store_dimension
from freshet.sources.versioned import OPERATION, SNAPSHOT_ID, Source

_DIMENSIONS = (store_dimension(), item_dimension())


def find_orphaned_sales(sales: DataFrame, stores: Source, items: Source) -> DataFrame:
    """Return one row per sale and unmatched dimension, with the ``reason`` the lookup failed."""
    checks = []
    for dimension, source in zip(_DIMENSIONS, (stores, items)):
        last_op_col = f"_last_op_{source.name}"
        latest = latest_per_key(
            source.rows, source.key, [SNAPSHOT_ID]
        ).withColumnRenamed(OPERATION, last_op_col)
        sales = join_on_key(
            sales,
            dimension.by_foreign_key(latest, last_op_col),
            [dimension.foreign_key],
            "left",
        )
        foreign_key = col(dimension.foreign_key)
        reason = (
            when(foreign_key.isNull(), "null_key")
            .when(col(last_op_col).isNull(), "unknown")
            .when(col(last_op_col) == "delete", "deleted")
        )
        checks.append(
            struct(
                lit(source.name).alias("dimension_name"),
                foreign_key.alias("dimension_id"),
                reason.alias("reason"),
            )
        )
    return sales.select("transaction_id", inline(array(*checks)), "sale_price").filter(
        "reason IS NOT NULL"
    )


def find_excluded_sales(
    sales: Source, stores: Source, items: Source, watermarks: dict[str, int]
) -> DataFrame:
    """Return the prior values and ``reason`` for sales that joined both dimensions at ``watermarks`` but not now."""
    versions = sales.versions(watermarks[sales.name]).filter("before IS NOT NULL")
    df = versions.select("transaction_id", "before.*", "after")
    for dimension, source in zip(_DIMENSIONS, (stores, items)):
        key_col = dimension.foreign_key
        key_versions = source.versions(watermarks[source.name], columns=())
        previous_keys = dimension.by_foreign_key(
            key_versions.filter("before IS NOT NULL")
        )
        current_rows = key_versions.filter("after IS NOT NULL").withColumn(
            f"has_{key_col}", lit(True)
        )
        current_keys = dimension.by_foreign_key(
            current_rows, f"has_{key_col}"
        ).withColumnRenamed(key_col, "_id")
        df = join_on_key(df, previous_keys, [key_col], "semi").withColumn(
            "_id", col(f"after.{key_col}")
        )
        df = join_on_key(df, current_keys, ["_id"], "left")
    reason = (
        when(col("after").isNull(), "sale_voided")
        .when(
            expr("NOT (store_id <=> after.store_id AND item_id <=> after.item_id)"),
            "sale_moved",
        )
        .when(col("has_store_id").isNull(), "store_deleted")
        .otherwise("item_deleted")
    )
    return df.filter("has_store_id IS NULL OR has_item_id IS NULL").select(
        *SALE_COLUMNS, reason.alias("reason")
    )


def detect_item_drift(sales: DataFrame, items: Source) -> DataFrame:
    """Return sales whose item was added, deleted or changed after the sale was committed, with the drift type."""
    versions = items.rows.select(
        col("id").alias("item_id"), SNAPSHOT_ID, _item_values().alias("item")
    )
    latest_items = latest_per_key(
        versions, ["item_id"], [SNAPSHOT_ID]
    ).withColumnRenamed(SNAPSHOT_ID, "changed_in")
    sale_commits = sales.select("transaction_id", "item_id", SNAPSHOT_ID)
    matched = join_on_key(
        sale_commits, forget_partitioning(latest_items), ["item_id"], "inner"
    )
    candidates = matched.filter(col(SNAPSHOT_ID) < col("changed_in"))
    joined = as_of_join(
        candidates, versions, ["item_id"], SNAPSHOT_ID, into="on_arrival"
    )
    before = col("on_arrival.item")
    after = col("item")
    drift = (
        when(before.isNull(), "item_arrived")
        .when(after.isNull(), "item_deleted")
        .otherwise("item_changed")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "transaction_id",
        "item_id",
        drift.alias("drift"),
        before["cost"].alias("cost_on_arrival"),
        after["cost"].alias("cost_now"),
    )


def _item_values() -> Column:
    return when(col(OPERATION) != "delete", struct("cost", "vendor", "category"))
