"""Key-based joins, set operations and deduplication.

Key comparisons are null-safe by default: two nulls are equal, as in ``GROUP BY``. Pass
``null_safe=False`` for keys that are never null: only plain equality lets Spark join a table that is
bucketed by the key without shuffling it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from freshet.functions.quoting import quote_name, quote_identifiers

_MAX_PARTITIONS = 2**31 - 1


def forget_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from Spark's planner without moving any rows.

    Spark splits a skewed join key only if both sides are shuffled for the join itself. A side that was just
    deduplicated by that key would skip the shuffle, so one task would get all of the other side's rows for the key.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def force_exchange_reuse(rows: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Add a shuffle exchange that all consumers in a plan reuse. Intended for change sets, not full tables.

    Packing rows into a struct blocks filter pushdown and column pruning, which would duplicate work per consumer.

    With ``by``, consumers that read the same rows and columns and group by those values share a plain
    repartition instead. Each would need that shuffle anyway, so this form also suits full tables.
    """
    if by:
        # Without an explicit count, AQE would coalesce partitions by compressed size, giving tasks more rows to sort.
        return rows.repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
        )
    return (
        rows.selectExpr("struct(*) AS _row")
        .hint("rebalance")
        .selectExpr("inline(array(_row))")
    )


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Join on the shared ``key`` columns, keeping only the left side's copy of them."""
    aliases = {name: f"_right_{name}" for name in key}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quote_name(name)} {equality_op} {quote_name(alias)}"
        for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return rows with a match in ``keys``, joining on all columns of ``keys``."""
    return join_on_key(rows, keys, keys.columns, "semi", null_safe)


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return rows with no match in ``keys``. Unlike with ``NOT IN``, a null in ``keys`` does not empty the result."""
    return join_on_key(rows, keys, keys.columns, "anti", null_safe)


def flag_keys(
    rows: DataFrame, keys: DataFrame, flag_col: str, null_safe: bool = True
) -> DataFrame:
    """Add a boolean column indicating whether the row has a match in ``keys``, which must be distinct."""
    flagged = join_on_key(
        rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left", null_safe
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. With ``fill_missing``, missing columns are filled with nulls.

    Use this in place of ``unionByName``. Spark 4.1 skips the shuffle after a union of co-partitioned
    inputs, but adaptive execution can then run the union without that partitioning, which breaks the
    downstream join or aggregate.
    """
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(
            forget_partitioning(df), allowMissingColumns=fill_missing
        )
    return result


def union_keys(key_sets: Iterable[DataFrame]) -> DataFrame:
    """Union by column name and remove duplicates."""
    return union_all(key_sets).distinct()


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls rank lowest.

    Spark keeps one candidate per key and task before the shuffle, so skewed keys add no extra cost.
    """
    descending_order = ", ".join(f"{quote_name(name)} DESC" for name in order_by)
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(key)} ORDER BY {descending_order}) AS _age"
    return rows.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")


def dedup_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, adding a ``copies`` column with the input row count per key."""
    value_cols = [name for name in rows.columns if name not in key]
    deduplicated = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"),
        count("*").alias("copies"),
    )
    return deduplicated.select(
        *[name if name in key else f"_row.{name}" for name in rows.columns], "copies"
    )


def union_by_priority(
    dfs: Sequence[DataFrame], key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Union the inputs and keep the row with the highest ``order_by`` per key, preferring earlier inputs on ties."""
    prioritized = union_all(
        df.withColumn("_priority", lit(-i)) for i, df in enumerate(dfs)
    )
    return latest_per_key(prioritized, key, [*order_by, "_priority"]).drop("_priority")


def replace_by_key(cold: DataFrame, hot: DataFrame, stale_keys: DataFrame) -> DataFrame:
    """Remove rows matching ``stale_keys`` from ``cold`` and append ``hot``."""
    return union_all([anti_join_keys(cold, stale_keys), hot])


def all_present(*columns: str) -> Column:
    """Return a predicate that checks all columns are non-null and can be pushed down to the scan."""
    return expr(" AND ".join(f"{quote_name(name)} IS NOT NULL" for name in columns))
