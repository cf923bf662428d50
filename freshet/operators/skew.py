"""Measure key skew across a fixed number of buckets and mitigate it by salting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from freshet.functions.hashing import hash_bucket
from freshet.operators.keys import join_on_key, replace_by_key, semi_join_keys
from freshet.operators.ordered import SlicedWindow, running_sum
from freshet.scratch import materialize, materialize_with_metric

_SLICE_FACTOR = 1.2
_SLICE_TOLERANCE = 20


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    counts = materialize(
        df.groupBy(key).agg(count("*").alias("key_rows")), "key-counts"
    )
    return counts.withColumn("all_rows", counts.agg(F.sum("key_rows")).scalar())


def measure_bucket_skew(df: DataFrame, key: str, buckets: int = 16) -> DataFrame:
    """Return each key's ``bucket``, with the row count and share of all rows for both the key and the bucket."""
    key_counts = _key_counts(df, key).withColumn("bucket", hash_bucket(buckets, key))
    bucket_counts = key_counts.groupBy("bucket").agg(
        F.sum("key_rows").alias("bucket_rows")
    )
    return join_on_key(key_counts, bucket_counts, ["bucket"], "inner").selectExpr(
        key,
        "key_rows",
        "key_rows / all_rows AS key_share",
        "bucket",
        "bucket_rows",
        "bucket_rows / all_rows AS bucket_share",
    )


def salt_hot_keys(df: DataFrame, key: str, id_col: str, buckets: int = 16) -> DataFrame:
    """Assign each row a ``salt`` below its key's ``salt_count``, and a ``bucket`` hashed from the key and salt.

    Each key gets enough salts to keep each one below about half the average bucket size, and no salt gets more than
    1.2 times the key's mean rows per salt plus 20. The salt is a hash of ``id_col``. Keys that exceed this bound, for
    example because of duplicate or null ids, are salted round-robin instead. Both methods are deterministic.
    """
    required_salts = expr(f"({2 * buckets} * key_rows + all_rows - 1) DIV all_rows")
    salt_counts = _key_counts(df, key).select(key, required_salts.alias("salt_count"))
    # Safe to broadcast: a hot key has more than 1 / (2 * buckets) of the rows, so there are fewer than 2 * buckets.
    hot_keys = broadcast(salt_counts.filter("salt_count > 1"))
    joined_df = join_on_key(df, hot_keys, [key], "left").withColumn(
        "salt_count", coalesce("salt_count", lit(1))
    )
    salted_df = joined_df.withColumn("salt", hash_bucket(col("salt_count"), id_col))
    skewed_keys, num_skewed = materialize_with_metric(
        _find_unevenly_salted_keys(salted_df, key), "uneven-keys", count("*")
    )
    if num_skewed:
        salted_df = replace_by_key(
            salted_df,
            _salt_round_robin(semi_join_keys(salted_df, skewed_keys), key),
            skewed_keys,
        )
    return salted_df.withColumn("bucket", hash_bucket(buckets, key, "salt"))


def _find_unevenly_salted_keys(salted_df: DataFrame, key: str) -> DataFrame:
    counts = (
        salted_df.filter("salt_count > 1")
        .groupBy(key, "salt_count", "salt")
        .agg(count("*").alias("slice_rows"))
    )
    excess = F.max("slice_rows") - _SLICE_FACTOR * F.sum("slice_rows") / F.max(
        "salt_count"
    )
    return (
        counts.groupBy(key)
        .agg(excess.alias("excess"))
        .filter(col("excess") > _SLICE_TOLERANCE)
        .select(key)
    )


def _salt_round_robin(salted_df: DataFrame, key: str) -> DataFrame:
    """Assign salts round-robin within each key, ordering by all other columns.

    Rows get a unique id first so that duplicates can be split across tasks.
    """
    indexed_df = materialize(
        salted_df.withColumn("_copy", monotonically_increasing_id()), "uneven-rows"
    )
    sort_cols = [name for name in indexed_df.columns if name != key]
    ranked_df = (
        SlicedWindow.of(indexed_df, [key], sort_cols)
        .running(_place=running_sum(lit(1)))
        .rows
    )
    return ranked_df.withColumn("salt", expr("int(_place % salt_count)")).select(
        *salted_df.columns
    )
