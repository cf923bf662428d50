"""Quarantine messages that fail ticker schema validation instead of dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from freshet.market.ticks import decode_ticks


def validate_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write every message to one of two new partitions under ``path`` in a single pass, and return the rejected ones.

    ``route=accepted`` contains typed ticks; ``route=quarantine`` also has the raw bytes and the rejection ``reason``.
    """
    is_rejected = col("reason").isNotNull()
    routed = decode_ticks(messages).withColumns(
        {
            "msg_value": when(is_rejected, col("msg_value")),
            "route": when(is_rejected, "quarantine").otherwise("accepted"),
        }
    )
    routed.write.partitionBy("route").parquet(path)
    written = messages.sparkSession.read.schema(routed.schema).parquet(path)
    return written.filter("route = 'quarantine'").select(*messages.columns, "reason")
