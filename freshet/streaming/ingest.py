"""The two stages of ingestion: feed frames to a topic, and the topic to the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet.market.feed import (
    FeedFilter,
    encode_messages,
    get_rejected_items,
    classify_frames,
)
from freshet.market.ticks import (
    MESSAGE_ORDER,
    TICK_COLUMNS,
    decode_ticks,
    with_event_date,
)
from freshet.sources.catalog import CatalogTable
from freshet.sources.snapshots import NamedSnapshotTable, SnapshotTable
from freshet.sources.topics import FolderTopic, Topic
from freshet.streaming.runner import (
    Pace,
    start_append_stream,
    await_all,
    exactly_once_sink,
    configure_writer,
    start,
)

_TICK_TABLE_COMMENT = "One row per ticker message, as received"
_TICK_TABLE_COLUMNS = """
    symbol string COMMENT 'Base asset followed by quote currency',
    last_price double COMMENT 'Price of the most recent trade',
    price_change double COMMENT 'Difference from the price a day earlier',
    price_change_pct double COMMENT 'That difference in percent',
    high_24h double COMMENT 'Highest price of the trailing day',
    low_24h double COMMENT 'Lowest price of the trailing day',
    base_volume_24h double COMMENT 'Units traded in the trailing day',
    quote_volume_24h double COMMENT 'Value traded in the trailing day, in the quote currency',
    num_trades_24h bigint COMMENT 'Trades in the trailing day',
    event_time timestamp COMMENT 'When the exchange stamped the tick',
    sent_at timestamp COMMENT 'When the message was sent',
    msg_partition bigint COMMENT 'Topic partition of the message',
    msg_offset bigint COMMENT 'Position of the message in its partition',
    event_date date COMMENT 'UTC day of event_time'
"""


def open_tick_table(
    spark: SparkSession, name: str, location: str
) -> NamedSnapshotTable:
    """Open the tick table, creating it and its namespace if they do not exist."""
    return NamedSnapshotTable(
        spark, name, location, _TICK_TABLE_COLUMNS, "event_date", _TICK_TABLE_COMMENT
    )


def to_tick_rows(messages: DataFrame) -> DataFrame:
    """Decode messages into the tick table's schema."""
    return with_event_date(decode_ticks(messages).select(*TICK_COLUMNS, *MESSAGE_ORDER))


def publish_feed(
    frames: DataFrame,
    topic: Topic,
    quarantine_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    feed_filter: FeedFilter = FeedFilter(),
) -> list[StreamingQuery]:
    """Publish ticker objects matching ``feed_filter`` to ``topic`` and write invalid records to ``quarantine_path``."""
    classified_df = classify_frames(frames, feed_filter)
    writers = {
        "messages": topic.writer(encode_messages(classified_df)),
        "quarantine": FolderTopic(frames.sparkSession, quarantine_path).writer(
            get_rejected_items(classified_df)
        ),
    }
    return [
        configure_writer(writer, f"{checkpoint}/{name}", trigger).start()
        for name, writer in writers.items()
    ]


def ingest_ticks(
    topic: Topic, table: SnapshotTable, checkpoint: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Append every message in ``topic`` to ``table`` exactly once, with one snapshot per micro-batch."""
    return start(
        to_tick_rows(topic.subscribe(trigger.max_messages)),
        exactly_once_sink(table),
        checkpoint,
        trigger,
    )


def ingest_to_catalog(
    topic: Topic, name: str, location: str, checkpoint: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Like :func:`ingest_ticks`, for a catalog table that manages its own commits. Creates the table if needed."""
    ticks = to_tick_rows(topic.subscribe(trigger.max_messages))
    CatalogTable(
        ticks.sparkSession,
        name,
        location,
        _TICK_TABLE_COLUMNS,
        ["event_date"],
        _TICK_TABLE_COMMENT,
    ).create()
    return start_append_stream(ticks, name, checkpoint, trigger, "event_date")


def run_ingestion(
    frames: DataFrame,
    topic: Topic,
    table: SnapshotTable,
    work_dir: str,
    trigger: Pace = Pace(),
    feed_filter: FeedFilter = FeedFilter(),
) -> None:
    """Run both stages until one fails or the call is interrupted, then stop both. A backfill runs them sequentially."""
    queries = publish_feed(
        frames,
        topic,
        f"{work_dir}/quarantine",
        f"{work_dir}/progress",
        trigger,
        feed_filter,
    )
    try:
        if trigger.backfill:
            await_all(queries)
        queries.append(
            ingest_ticks(topic, table, f"{work_dir}/progress/ticks", trigger)
        )
        await_all(queries)
    finally:
        for query in queries:
            query.stop()
