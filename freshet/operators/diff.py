"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from freshet.operators.keys import join_on_key, union_all


def count_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return one row with the before, after, added, updated and excluded row counts. ``key`` must be unique."""
    values = struct(
        lit(True).alias("_present"),
        *[name for name in after.columns if name not in key],
    )
    old_df = before.select(*key, values.alias("old"))
    new_df = after.select(*key, values.alias("new"))
    return join_on_key(old_df, new_df, key, "full", null_safe).selectExpr(
        "count(old) AS rows_before",
        "count_if(old IS NULL) AS rows_added",
        "count_if(old <> new) AS rows_updated",
        "count_if(new IS NULL) AS rows_excluded",
        "count(new) AS rows_after",
    )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with ``surplus`` as the ``left`` count minus the ``right`` count."""
    signed = union_all(
        [left.withColumn("surplus", lit(1)), right.withColumn("surplus", lit(-1))]
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``delete`` and ``insert`` rows that turn ``before`` into ``after``. Neither may contain duplicates."""
    change_type = when(col("surplus") > 0, "insert").otherwise("delete")
    return (
        diff_row_counts(after, before)
        .withColumn("change_type", change_type)
        .drop("surplus")
    )
