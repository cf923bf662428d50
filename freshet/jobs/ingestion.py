"""Jobs that ingest feed frames, topic messages and change logs into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.clock import HOUR, floor_time
from freshet.lake import Lake
from freshet.market.feed import FEED_KEYS, FeedFilter, count_outcomes, classify_frames
from freshet.market.quarantine import validate_messages
from freshet.market.ticks import (
    TICK_COLUMNS,
    TICK_KEY,
    decode_ticks,
    keyed_ticks,
    with_event_date,
)
from freshet.operators.keys import dedup_by_key
from freshet.retail.sales import STAR_TABLES
from freshet.retail.tables import RetailTables
from freshet.scratch import materialize, scratch_dir, create_scratch_namespace
from freshet.sources.layout import write_partitioned
from freshet.sources.topics import FolderTopic, Topic
from freshet.streaming.feed_bars import FeedBars
from freshet.streaming.ingest import (
    ingest_ticks,
    ingest_to_catalog,
    publish_feed,
    run_ingestion,
    to_tick_rows,
    open_tick_table,
)
from freshet.streaming.monitor import ProgressLog
from freshet.streaming.replay import (
    publish_in_waves,
    interrupt_after_write,
    split_into_waves,
)
from freshet.streaming.runner import (
    BACKFILL_TRIGGER,
    Pace,
    await_all,
    exactly_once_sink,
)
from freshet.streaming.sinks import InsertNewTicksSink

_SEGMENTS_PER_BATCH = 8


def feed_to_messages(
    spark: SparkSession, data_dir: str, feed_filter: FeedFilter = FeedFilter()
) -> DataFrame:
    """Stream raw feed frames into a topic as keyed JSON messages, and read the topic back."""
    work_dir = scratch_dir(spark, "feed")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    for frame_topic in publish_in_waves(
        Lake(spark, data_dir).table("feed_frames"), "frame_id", waves=2
    ):
        await_all(
            publish_feed(
                frame_topic.subscribe(),
                topic,
                f"{work_dir}/quarantine",
                f"{work_dir}/progress",
                BACKFILL_TRIGGER,
                feed_filter,
            )
        )
    return decode_ticks(topic.retained()).select(
        col("msg_key").cast("string"), *FEED_KEYS
    )


def feed_filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames and ticker objects by hour and outcome: published, filtered out or rejected."""
    classified_df = classify_frames(Lake(spark, data_dir).table("feed_frames"))
    return count_outcomes(
        classified_df, floor_time("received_at", HOUR).alias("received_hour")
    )


def normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each frame's objects into typed columns, with an outcome showing why each was or was not published."""
    return classify_frames(Lake(spark, data_dir).table("feed_frames")).select(
        "frame_id", *FEED_KEYS, "outcome"
    )


def ticker_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ticker topic into a new date-partitioned table, restarting from the checkpoint midway."""
    name, location, checkpoint = _new_tick_table(spark)
    for topic in publish_in_waves(_read_messages(spark, data_dir), "sent_at", waves=2):
        ingest_ticks(
            topic, open_tick_table(spark, name, location), checkpoint, BACKFILL_TRIGGER
        ).awaitTermination()
    return spark.table(name).select(*TICK_COLUMNS, "event_date")


def feed_to_ticker_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingestion stages with a restart midway, and count the ingested ticks per date and symbol."""
    name, location, work_dir = _new_tick_table(spark)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    for frame_topic in publish_in_waves(
        Lake(spark, data_dir).table("feed_frames"), "frame_id", waves=2
    ):
        run_ingestion(
            frame_topic.subscribe(),
            topic,
            open_tick_table(spark, name, location),
            work_dir,
            BACKFILL_TRIGGER,
        )
    return spark.sql(f"""
        SELECT *, (SELECT count(*) FROM {name}) AS table_rows
        FROM (
            SELECT event_date, symbol, count(*) AS tick_count,
                   min(event_time) AS first_event_time, max(event_time) AS last_event_time
            FROM {name}
            GROUP BY event_date, symbol
        )
        """)


def feed_to_fresh_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames into ticks and one-minute bars, and return up-to-date hourly prices.

    Hourly prices are materialized before the last batch, whose changes are merged on read.
    """
    work_dir = scratch_dir(spark, "feed-bars")
    frames = Lake(spark, data_dir).table("feed_frames")
    frame_topic = FolderTopic(spark, f"{work_dir}/frames", frames.schema)
    waves = split_into_waves(frames, "frame_id")
    for wave in waves:
        pipeline = FeedBars(spark, work_dir)
        if wave is waves[-1]:
            pipeline.store_hourly_prices()
        frame_topic.send(wave)
        pipeline.run(frame_topic.subscribe(), BACKFILL_TRIGGER).awaitTermination()
    return pipeline.hourly_prices().current


def stream_throttled_backfill(
    spark: SparkSession,
    data_dir: str,
    max_messages: int = Pace.max_messages,
    interval_seconds: float = Pace.interval_seconds,
    backfill: bool = True,
) -> DataFrame:
    """Ingest a backlog in micro-batches of at most ``max_messages``, and report offsets per partition and date.

    With ``backfill``, micro-batches run back to back; otherwise one is committed every ``interval_seconds``.
    """
    name, location, checkpoint = _new_tick_table(spark)
    trigger = Pace(max_messages, interval_seconds, backfill)
    for topic in publish_in_waves(
        _read_messages(spark, data_dir),
        "sent_at",
        segment_rows=_get_segment_rows(trigger),
    ):
        _drain_and_stop(
            ingest_ticks(
                topic, open_tick_table(spark, name, location), checkpoint, trigger
            ),
            trigger,
        )
    return (
        spark.table(name)
        .groupBy("msg_partition", "event_date")
        .agg(
            count("*").alias("row_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def stream_idempotent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a simulated crash that causes an already written micro-batch to be redelivered."""
    name, location, checkpoint = _new_tick_table(spark)
    for wave_index, topic in enumerate(
        publish_in_waves(_read_messages(spark, data_dir), "sent_at")
    ):
        if wave_index == 0:
            sink = exactly_once_sink(open_tick_table(spark, name, location))
            interrupt_after_write(to_tick_rows(topic.subscribe()), sink, checkpoint)
        ingest_ticks(
            topic, open_tick_table(spark, name, location), checkpoint, BACKFILL_TRIGGER
        ).awaitTermination()
    return spark.table(name).select(
        "msg_partition", "msg_offset", "symbol", "event_time", "last_price"
    )


def live_topic_to_catalog(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    run_seconds: int = 600,
) -> DataFrame:
    """Stream ``topic`` into a catalog table for ``run_seconds``, and return the table's rows.

    A :class:`KafkaTopic` starts at the latest offset and does not fail on data loss. If no topic is given, the
    stored messages are published to a new :class:`FolderTopic` after the query starts.
    """
    name, location, checkpoint = _new_tick_table(spark)
    trigger = Pace() if topic else Pace(interval_seconds=0)
    folder_topic = FolderTopic(
        spark, scratch_dir(spark, "topic"), segment_rows=_get_segment_rows(trigger)
    )
    query = ingest_to_catalog(
        topic or folder_topic, name, location, checkpoint, trigger
    )
    try:
        if topic:
            query.awaitTermination(run_seconds)
        else:
            for wave in split_into_waves(_read_messages(spark, data_dir), "sent_at"):
                folder_topic.send(wave)
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.table(name).select(
        "msg_partition", "msg_offset", *TICK_COLUMNS, "event_date"
    )


def stream_lag_monitor(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    pace: Pace = Pace(backfill=True),
) -> DataFrame:
    """Ingest ``topic``, recording per-partition lag, input rate, duration and state size after each micro-batch.

    If no topic is given, the stored messages are published in waves. Only published messages count toward lag.
    """
    name, location, checkpoint = _new_tick_table(spark)
    tick_table = open_tick_table(spark, name, location)
    progress_log = ProgressLog(spark, scratch_dir(spark, "batches"))
    if topic:
        progress_log.follow(
            ingest_ticks(topic, tick_table, checkpoint, pace), tick_table
        )
    else:
        for folder_topic in publish_in_waves(
            _read_messages(spark, data_dir),
            "sent_at",
            segment_rows=_get_segment_rows(pace),
        ):
            message_counts = materialize(
                folder_topic.retained().groupBy("msg_partition").count(), "delivered"
            )
            progress_log.follow(
                ingest_ticks(folder_topic, tick_table, checkpoint, pace),
                tick_table,
                message_counts,
            )
    return progress_log.read().drop("batch")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages as ticks, quarantine invalid ones in raw form, and list the quarantined messages."""
    quarantined_df = validate_messages(
        _read_messages(spark, data_dir), scratch_dir(spark, "validated")
    )
    return quarantined_df.selectExpr(
        "msg_partition",
        "msg_offset",
        "reason",
        "coalesce(length(msg_value), 0L) AS value_bytes",
    )


def ticker_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and event time, keeping the last delivered, and write them partitioned by date."""
    ticks = (
        Lake(spark, data_dir)
        .table("ticker")
        .select("tick_id", *TICK_COLUMNS, "snapshot_id")
    )
    deduped_df = dedup_by_key(ticks, TICK_KEY, ["snapshot_id", "tick_id"]).drop(
        "snapshot_id"
    )
    return write_partitioned(
        with_event_date(deduped_df), scratch_dir(spark, "ticks"), "event_date"
    ).drop("event_date")


def topic_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the tick table from the topic's retained messages, and return the inserted ticks."""
    lake = Lake(spark, data_dir)
    sink = InsertNewTicksSink(spark, scratch_dir(spark, "ticks"))
    base_snapshot = sink.table.append(with_event_date(lake.table("ticker")))
    sink.table.commit(sink.stage(keyed_ticks(lake.table("ticker_messages"))))
    return sink.table.read(after=base_snapshot.snapshot_id).select(*TICK_COLUMNS)


def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current sales, stores and items into catalog tables, and summarize their contents."""
    lake = Lake(spark, data_dir)
    tables = RetailTables(spark, *create_scratch_namespace(spark, "retail"))
    tables.load(*map(lake.current, STAR_TABLES))
    return tables.contents()


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("ticker_messages")


def _new_tick_table(spark: SparkSession) -> tuple[str, str, str]:
    """Return the name, data location and streaming checkpoint location for a new tick table."""
    namespace, base_dir = create_scratch_namespace(spark, "market")
    return f"{namespace}.ticker", f"{base_dir}/ticker", scratch_dir(spark, "progress")


def _get_segment_rows(pace: Pace) -> int | None:
    return pace.max_messages and max(1, pace.max_messages // _SEGMENTS_PER_BATCH)


def _drain_and_stop(query: StreamingQuery, pace: Pace) -> None:
    """Wait until all available input is committed, then stop the query."""
    try:
        (query.awaitTermination if pace.backfill else query.processAllAvailable)()
    finally:
        query.stop()
