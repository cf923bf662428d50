"""Message volume, key skew and offset gaps per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's share of messages, missing offsets and key skew."""
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
    )
    partition_stats = key_stats.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        count("msg_key").alias("distinct_keys"),
        expr("max(IF(msg_key IS NULL, 0, messages))").alias("top_key_messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    return partition_stats.join(
        _count_contiguous_offset_ranges(messages), "msg_partition"
    ).select(
        "msg_partition",
        "message_count",
        (col("message_count") / messages.agg(count("*")).scalar()).alias("share"),
        "first_offset",
        "last_offset",
        expr("last_offset - first_offset + 1 - message_count AS lost_offsets"),
        expr("runs - 1 AS gap_count"),
        "distinct_keys",
        "top_key_messages",
        "value_bytes",
    )


def _count_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Count the contiguous offset ranges in each partition without sorting it.

    Offsets are packed into 64-bit bitmap words before the shuffle. A range starts at each set bit that follows
    an unset bit. A carry from each word's highest bit handles ranges that cross into the next word.
    """
    offset_bits = messages.selectExpr(
        "msg_partition",
        """inline(slice(array(
               struct(shiftright(msg_offset, 6) AS word, shiftleft(1L, int(msg_offset & 63)) AS bits, 0L AS carry),
               struct(shiftright(msg_offset, 6) + 1 AS word, 0L AS bits, 1L AS carry)
           ), 1, IF(msg_offset & 63 = 63, 2, 1)))""",
    )
    range_starts = expr(
        "bit_count(bit_or(bits) & ~(shiftleft(bit_or(bits), 1) | bit_or(carry)))"
    )
    starts_per_word = offset_bits.groupBy("msg_partition", "word").agg(
        range_starts.alias("starts")
    )
    return starts_per_word.groupBy("msg_partition").agg(F.sum("starts").alias("runs"))
