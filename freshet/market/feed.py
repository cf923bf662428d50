"""Parse raw feed frames into keyed ticker messages. All transformations support both batch and streaming."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from freshet.functions.clock import from_epoch_millis
from freshet.functions.parsing import (
    has_mistyped_field,
    get_parsed_array,
    parse_decimal,
    parse_integer,
    parse_json_array,
    with_columns_evaluated_once,
)
from freshet.operators.keys import all_present

# Maps each ticker message field to its case-sensitive key in the feed.
FEED_KEYS = {
    "symbol": "s",
    "last_price": "c",
    "price_change": "p",
    "price_change_pct": "P",
    "high_24h": "h",
    "low_24h": "l",
    "base_volume_24h": "v",
    "quote_volume_24h": "q",
    "num_trades_24h": "n",
    "event_time_ms": "E",
}
_SIZE_KEY = "Q"
_INTEGER_FIELDS = ("num_trades_24h", "event_time_ms")


@dataclass(frozen=True)
class FeedFilter:
    """Criteria for selecting the trading pairs to publish."""

    quote_currency: str = "USDT"
    min_quote_volume: float = 1e6

    def has_quote_suffix(self) -> Column:
        """Check whether a normalized record's symbol ends with the configured quote currency."""
        return coalesce(col("symbol").endswith(self.quote_currency), lit(False))

    def lacks_volume(self) -> Column:
        """Check whether a normalized record is below the minimum volume. Missing counts as 0; unparseable gives null."""
        is_missing = col("raw")[FEED_KEYS["quote_volume_24h"]].isNull()
        return (
            when(is_missing, 0.0).otherwise(col("quote_volume_24h"))
            < self.min_quote_volume
        )


def explode_frames(frames: DataFrame) -> DataFrame:
    """Explode frames into one row per ticker object, with the ``raw`` map and its ``position`` in the frame.

    A frame that is not a JSON array of objects produces one row with a null ``raw``. Only these rows keep their
    ``payload``. Objects are parsed as maps because ``p`` and ``P`` would collide as struct fields.
    """
    parsed = with_columns_evaluated_once(
        frames, _document=parse_json_array(col("payload"))
    )
    objects = get_parsed_array(col("_document"))
    has_no_nulls = array_size(array_compact(objects)) == array_size(objects)
    is_valid = has_no_nulls & ~has_mistyped_field(col("_document"))
    items = posexplode(when(is_valid, objects).otherwise(array(lit(None)))).alias(
        "position", "raw"
    )
    payload = when(is_valid, None).otherwise(col("payload"))
    return parsed.withColumn("payload", payload).select("*", items).drop("_document")


def normalize_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Add the ten message fields from ``raw`` as typed columns. Missing or unparseable values become null."""
    fields = {"symbol": col("raw")[FEED_KEYS["symbol"]]}
    for name, key in FEED_KEYS.items():
        parse = parse_integer if name in _INTEGER_FIELDS else parse_decimal
        fields.setdefault(name, parse(col("raw")[key]))
    return with_columns_evaluated_once(raw_ticks, **fields)


def classify_frames(
    frames: DataFrame, feed_filter: FeedFilter = FeedFilter()
) -> DataFrame:
    """Explode and normalize frames, tagging each record and malformed frame with an ``outcome`` for routing."""
    outcome = (
        when(col("raw").isNull(), "bad_frame")
        .when(~feed_filter.has_quote_suffix(), "other_quote")
        .when(feed_filter.lacks_volume(), "low_volume")
        .when(~all_present(*FEED_KEYS), "invalid")
        .otherwise("published")
    )
    return normalize_ticks(explode_frames(frames)).withColumn("outcome", outcome)


def encode_messages(classified: DataFrame) -> DataFrame:
    """Serialize the published records as UTF-8 JSON messages keyed by symbol."""
    return classified.filter("outcome = 'published'").select(
        col("symbol").cast("binary").alias("msg_key"),
        to_json(struct(*FEED_KEYS)).cast("binary").alias("msg_value"),
        col("received_at").alias("sent_at"),
    )


def extract_trades(classified: DataFrame) -> DataFrame:
    """Extract trades from the published records. Missing, unparseable or negative quantities become 0."""
    return classified.filter("outcome = 'published'").select(
        "symbol",
        from_epoch_millis(col("event_time_ms")).alias("event_time"),
        "last_price",
        greatest(parse_decimal(col("raw")[_SIZE_KEY]), lit(0.0)).alias("last_qty"),
        "frame_id",
        "position",
    )


def get_rejected_items(classified: DataFrame) -> DataFrame:
    """Return malformed frames and invalid records with their text for manual review."""
    return classified.filter("outcome IN ('bad_frame', 'invalid')").select(
        "frame_id",
        "received_at",
        "outcome",
        coalesce("payload", to_json("raw")).alias("text"),
    )


def count_outcomes(classified: DataFrame, period: Column) -> DataFrame:
    """Count items and distinct frames per ``period`` and outcome."""
    return classified.groupBy(period, "outcome").agg(
        count("*").alias("item_count"), count_distinct("frame_id").alias("frame_count")
    )
