"""Parse ticker messages into typed ticks. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from freshet.functions.clock import from_epoch_millis, utc_date
from freshet.functions.parsing import (
    has_mistyped_field,
    json_string,
    get_parsed_object,
    parse_json_object,
    decode_utf8,
    with_columns_evaluated_once,
)
from freshet.operators.keys import all_present

MEASURE_TYPES = {
    "last_price": "double",
    "price_change": "double",
    "price_change_pct": "double",
    "high_24h": "double",
    "low_24h": "double",
    "base_volume_24h": "double",
    "quote_volume_24h": "double",
    "num_trades_24h": "bigint",
}
TICK_COLUMNS = ("symbol", *MEASURE_TYPES, "event_time")
TICK_KEY = ("symbol", "event_time")

# Tie-breaker for messages with the same event time: the highest values identify the one sent last.
MESSAGE_ORDER = ("sent_at", "msg_partition", "msg_offset")

_MESSAGE_FIELDS = {"symbol": "variant", **MEASURE_TYPES, "event_time_ms": "bigint"}
_MESSAGE_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in _MESSAGE_FIELDS.items()
)


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add ``TICK_COLUMNS`` and ``event_time_ms`` to each message, plus a ``reason`` if it fails schema validation.

    A missing or mistyped field becomes null without affecting the others. If the payload is not a JSON
    object, all parsed fields are null. Invalid messages are never dropped and never raise an error.
    """
    parsed = with_columns_evaluated_once(
        messages,
        _document=parse_json_object(decode_utf8(col("msg_value")), _MESSAGE_SCHEMA),
    )
    parsed = parsed.withColumn("_body", get_parsed_object(col("_document")))
    parsed = with_columns_evaluated_once(
        parsed, symbol=json_string(col("_body.symbol"))
    )
    event_time_ms = col("_body.event_time_ms")
    reason = (
        when(expr("coalesce(length(msg_value), 0) = 0"), "empty")
        .when(col("_body").isNull(), "malformed")
        .when(col("symbol").isNull(), "no_symbol")
        .when(event_time_ms.isNull(), "no_event_time")
        .when(has_mistyped_field(col("_document")), "bad_measure")
    )
    return parsed.select(
        *messages.columns,
        "symbol",
        *[f"_body.{name}" for name in MEASURE_TYPES],
        event_time_ms,
        from_epoch_millis(event_time_ms).alias("event_time"),
        reason.alias("reason"),
    )


def keyed_ticks(messages: DataFrame) -> DataFrame:
    """Return decoded ticks with a non-null symbol and event time, including their ``MESSAGE_ORDER`` columns."""
    return (
        decode_ticks(messages)
        .filter(all_present(*TICK_KEY))
        .select(*TICK_COLUMNS, *MESSAGE_ORDER)
    )


def with_event_date(ticks: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date used to partition tick tables."""
    return ticks.withColumn("event_date", utc_date("event_time"))
