"""Data quality checks for the assumptions that merges rely on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from freshet.operators.keys import all_present


def find_key_violations(
    df: DataFrame, key: Sequence[str], compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``, flagged ``conflicting`` if ``compare_cols`` differ."""
    conflicting = (
        F.min(struct(*compare_cols)) != F.max(struct(*compare_cols))
        if compare_cols
        else lit(False)
    )
    return (
        df.filter(all_present(*key))
        .groupBy(*key)
        .agg(count("*").alias("row_count"), conflicting.alias("conflicting"))
        .filter("row_count > 1")
    )
