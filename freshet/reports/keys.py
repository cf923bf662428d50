"""Reports on duplicate keys and changed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from freshet.operators.keys import all_present, join_on_key, semi_join_keys, union_all
from freshet.operators.quality import find_key_violations
from freshet.operators.sizing import broadcast_if_small
from freshet.sources.layout import write_partitioned
from freshet.sources.versioned import SNAPSHOT_ID, Source


@dataclass(frozen=True)
class DeclaredKey:
    """A key that should be unique in ``rows``. ``bookkeeping`` columns are ignored when checking for conflicts."""

    table_name: str
    rows: DataFrame
    key: Sequence[str]
    bookkeeping: Sequence[str] = ()


def audit_keys(declared_keys: Sequence[DeclaredKey], violations_path: str) -> DataFrame:
    """Write every duplicate key to ``violations_path`` and return one summary row per table."""
    violations = write_partitioned(
        union_all(map(_find_duplicate_keys, declared_keys)), violations_path
    )
    duplicate_counts = violations.groupBy("table_name").agg(
        count("*").alias("repeated_keys"),
        F.sum(col("row_count") - 1).alias("surplus_rows"),
        count_if("conflicting").alias("conflicting_keys"),
    )
    totals = union_all(
        table.rows.agg(
            lit(table.table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(~all_present(*table.key)).alias("null_key_rows"),
        )
        for table in declared_keys
    )
    return totals.join(duplicate_counts, "table_name", "left").fillna(0)


def _find_duplicate_keys(table: DeclaredKey) -> DataFrame:
    compare_columns = [
        name
        for name in table.rows.columns
        if name not in (*table.key, *table.bookkeeping)
    ]
    return find_key_violations(table.rows, table.key, compare_columns).select(
        lit(table.table_name).alias("table_name"),
        to_json(struct(*table.key), {"timeZone": "UTC"}).alias("key"),
        "row_count",
        "conflicting",
    )


def changed_key_report(source: Source, watermark: int) -> DataFrame:
    """Return the net change type for each key with change log rows above ``watermark``."""
    version_counts = (
        source.changes(watermark)
        .groupBy(*source.key)
        .agg(count_distinct(SNAPSHOT_ID).alias("hot_versions"))
    )
    history = semi_join_keys(
        source.rows, broadcast_if_small(source.changed_keys(watermark), source.rows)
    )
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull() & after.isNull(), "transient")
        .when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before == after, "unchanged")
        .otherwise("update")
    )
    return join_on_key(
        replace(source, rows=history).versions(watermark),
        version_counts,
        source.key,
        "inner",
        null_safe=False,
    ).select(
        lit(source.name).alias("table_name"),
        *source.key,
        change_kind.alias("change_kind"),
        "hot_versions",
        "last_snapshot_id",
    )
