"""Size-aware broadcast joins and literal IN filters. Each has an equivalent fallback above its size limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, expr, octet_length

from freshet.functions.quoting import quote_name, quote_text
from freshet.operators.keys import semi_join_keys, union_all

_BYTES_PER_FIELD = 8
_MAX_LITERALS = 2000


def broadcast_if_small(keys: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys`` if their measured size is within the session's broadcast threshold.

    Spark estimates the size of changed keys from the table they were filtered from, so it would shuffle
    ``target_df`` even when only a few changed. Keys above the threshold are returned without a hint and
    use a shuffle join. The measurement is skipped when ``target_df`` is itself small enough to broadcast.
    """
    if not exceeds_broadcast_threshold(target_df):
        return keys
    key_text = concat_ws("", *[col(name).cast("string") for name in keys.columns])
    size_bytes = keys.agg(
        F.sum(octet_length(key_text) + _BYTES_PER_FIELD * (len(keys.columns) + 1))
    ).first()[0]
    return broadcast(keys) if (size_bytes or 0) <= _broadcast_threshold(keys) else keys


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the estimated size of ``rows`` exceeds its threshold."""
    return 0 <= _broadcast_threshold(rows) < _estimated_bytes(rows)


def try_build_key_filter(key_sets: Sequence[DataFrame]) -> Column | None:
    """Build an IN filter matching any of the single-column key sets, or return ``None`` if they cannot be inlined.

    This takes a single job, whereas joins would need a shuffle and a broadcast for each set.
    """
    formatters = {"int": str, "bigint": str, "string": quote_text}
    key_dtypes = [keys.dtypes[0] for keys in key_sets]
    if any(dtype not in formatters for _, dtype in key_dtypes):
        return None
    tagged_df = union_all(
        keys.toDF("key").selectExpr(f"{n} AS n", "string(key)")
        for n, keys in enumerate(key_sets)
    )
    key_rows = tagged_df.limit(_MAX_LITERALS + 1).toArrow().to_pylist()
    if len(key_rows) > _MAX_LITERALS:
        return None
    predicates = ["false"]
    for index, (name, dtype) in enumerate(key_dtypes):
        if literals := sorted(
            {formatters[dtype](row["key"]) for row in key_rows if row["n"] == index}
        ):
            predicates.append(f"{quote_name(name)} IN ({', '.join(literals)})")
    return expr(f"({' OR '.join(predicates)}) IS TRUE")


def find_existing_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct non-null ``keys`` that exist in ``rows``.

    A small key set is broadcast to filter the scan. Otherwise only the distinct keys of ``rows`` are shuffled.
    """
    stored_keys = rows.select(*keys.columns)
    return semi_join_keys(
        stored_keys.distinct(), broadcast_if_small(keys, stored_keys), null_safe=False
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
