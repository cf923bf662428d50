"""Streaming jobs that maintain tables. Each replays its input, restarting the query after every batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.clock import MINUTE
from freshet.lake import Lake
from freshet.market.models import LATEST_QUOTES
from freshet.market.movers import rank_movers
from freshet.market.ticks import MESSAGE_ORDER, TICK_COLUMNS, TICK_KEY, keyed_ticks
from freshet.operators.joins import star_join
from freshet.operators.keys import union_all
from freshet.operators.merge import Transform
from freshet.plans.warehouse import Warehouse
from freshet.retail.sales import SALES
from freshet.scratch import scratch_dir
from freshet.sources.versioned import SNAPSHOT_ID, without_deletes
from freshet.streaming import sinks, windows
from freshet.streaming.lateness import LateRouter, SessionCloser
from freshet.streaming.replay import AnySink, publish_in_waves, replay
from freshet.streaming.runner import BACKFILL_TRIGGER, start
from freshet.streaming.state import TableSink, UpsertSink

logger = logging.getLogger(__name__)

_TRADE_COLUMNS = ("tick_id", "symbol", "event_time", "last_price", "last_qty")
_QUOTE_COLUMNS = (
    "symbol",
    "last_price",
    "price_change_pct",
    "quote_volume_24h",
    "event_time",
)
_ALLOWED_LATENESS = 10 * MINUTE


def stream_dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks within each snapshot and append them, keeping no state across batches."""
    ticks = _read_ticks(spark, data_dir, *TICK_KEY, "tick_id", "last_price")
    sink = replay(
        ticks,
        SNAPSHOT_ID,
        _make_sink_factory(spark, sinks.BatchDedupSink, key=[SNAPSHOT_ID, *TICK_KEY]),
        waves=2,
    )
    return sink.read().select(SNAPSHOT_ID, *TICK_KEY, "tick_id", "last_price", "copies")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's ticks across batches, no matter how far apart the duplicates arrive."""
    ticks = _replay_topic(
        spark,
        data_dir,
        _make_sink_factory(spark, sinks.InsertNewTicksSink),
        keyed_ticks,
    )
    return ticks.select(*TICK_KEY, "msg_partition", "msg_offset", "last_price")


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest tick per symbol from the topic into a table."""
    sink_factory = _make_sink_factory(
        spark, UpsertSink, key=["symbol"], order=["event_time", *MESSAGE_ORDER]
    )
    return _replay_topic(spark, data_dir, sink_factory, keyed_ticks).select(
        *TICK_COLUMNS
    )


def stream_apply_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC events to a table of current sales.

    Deletes are retained as tombstones so that an older change cannot restore a deleted sale.
    """
    sink_factory = _make_sink_factory(
        spark, UpsertSink, key=["transaction_id"], order=[SNAPSHOT_ID]
    )
    return without_deletes(
        replay(Lake(spark, data_dir).table(SALES), SNAPSHOT_ID, sink_factory).read()
    )


def stream_to_fresh_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movers after each batch, merging new quotes on read with a model materialized before the stream started."""
    lake = Lake(spark, data_dir)
    messages = lake.table("ticker_messages")
    ticks = lake.table("ticker").select(*_QUOTE_COLUMNS, "tick_id")

    def to_quotes(df: DataFrame) -> DataFrame:
        return keyed_ticks(df).selectExpr(
            *_QUOTE_COLUMNS, "CAST(NULL AS bigint) AS tick_id", *MESSAGE_ORDER
        )

    quote_sink = TableSink(spark, scratch_dir(spark, "quotes"))
    checkpoint = scratch_dir(spark, "progress")
    quote_sink.table.append(
        union_all([ticks, to_quotes(messages).filter("false")], fill_missing=True)
    )
    warehouse = Warehouse(
        spark,
        scratch_dir(spark, "warehouse"),
        quote_sink.table.as_source,
        [LATEST_QUOTES],
    )
    warehouse.refresh(LATEST_QUOTES.name)
    for topic in publish_in_waves(messages, "sent_at", waves=2):
        start(
            to_quotes(topic.subscribe()), quote_sink, checkpoint, BACKFILL_TRIGGER
        ).awaitTermination()
        movers = rank_movers(warehouse.read_fresh(LATEST_QUOTES.name)).select(
            "rank_no", *_QUOTE_COLUMNS
        )
        logger.info("leading mover: %s", movers.first())
    return movers


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route ticks to a main table, or a side output if their one-minute window has closed; return the late ticks."""
    ticks = Lake(spark, data_dir).table("ticker")
    late_ticks = replay(
        ticks, SNAPSHOT_ID, _make_sink_factory(spark, LateRouter), waves=2
    ).late.read()
    return late_ticks.select(
        "tick_id", *TICK_KEY, SNAPSHOT_ID, "window_start", "cutoff"
    )


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one-minute OHLCV bars, updating them when late ticks arrive."""
    return replay(
        _read_ticks(spark, data_dir, *_TRADE_COLUMNS),
        SNAPSHOT_ID,
        _make_sink_factory(spark, sinks.BarSink),
    ).read()


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-symbol statistics over 15-minute windows that slide every five minutes."""
    return replay(
        _read_ticks(spark, data_dir, *_TRADE_COLUMNS),
        SNAPSHOT_ID,
        _make_sink_factory(spark, sinks.SlidingSink),
    ).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-symbol session windows, split by inactivity gaps of more than five minutes."""
    return replay(
        _read_ticks(spark, data_dir, *_TRADE_COLUMNS),
        SNAPSHOT_ID,
        _make_sink_factory(spark, sinks.SessionSink),
    ).read()


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each session once it closes after ten minutes of allowed lateness, keeping only open sessions in state."""
    sink = replay(
        _read_ticks(spark, data_dir, *_TRADE_COLUMNS),
        SNAPSHOT_ID,
        _make_sink_factory(spark, SessionCloser),
    )
    return sink.closed.read().select(
        "symbol", "session_start", "session_end", "tick_count", "volume"
    )


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's running volume-weighted average price (VWAP) and volatility."""
    ticks = _read_ticks(spark, data_dir, *_TRADE_COLUMNS)
    return replay(
        ticks, SNAPSHOT_ID, _make_sink_factory(spark, sinks.RunningStatsSink), waves=2
    ).read()


def stream_static_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ticks with exchange and symbol attributes using a stream-static join.

    Later dimension changes do not update rows that were already appended.
    """
    lake = Lake(spark, data_dir)
    dimensions = lake.project.models["denorm_ticker"].dimensions
    dimension_dfs = {
        dimension.table: lake.current(dimension.table) for dimension in dimensions
    }
    ticks = _read_ticks(
        spark, data_dir, "tick_id", *TICK_KEY, "last_price", "exchange_id"
    )

    def enrich(stream: DataFrame) -> DataFrame:
        return star_join(stream.drop(SNAPSHOT_ID), dimensions, dimension_dfs)

    return replay(
        ticks, SNAPSHOT_ID, _make_sink_factory(spark, TableSink), enrich, waves=2
    ).read()


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the topic's messages, using fixed-size state."""
    messages = (
        Lake(spark, data_dir).table("ticker_messages").select("msg_key", "sent_at")
    )
    return replay(
        messages, "sent_at", _make_sink_factory(spark, sinks.HotKeySink)
    ).read()


def stream_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each one-minute bar once the ten-minute watermark passes the end of its tumbling window."""
    return _replay_with_watermark(
        spark,
        data_dir,
        lambda ticks: windows.tumbling_bars(ticks, MINUTE, _ALLOWED_LATENESS),
    )


def stream_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each 15-minute window, sliding every five minutes, once the watermark passes its end."""
    return _replay_with_watermark(
        spark,
        data_dir,
        lambda ticks: windows.sliding_window_metrics(
            ticks, 15 * MINUTE, 5 * MINUTE, _ALLOWED_LATENESS
        ),
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's ticks, dropping exact duplicates caused by producer retries within one day."""
    sink_factory = _make_sink_factory(spark, sinks.ResendDedupSink, key=TICK_COLUMNS)
    return _replay_topic(spark, data_dir, sink_factory, keyed_ticks).select(
        *TICK_COLUMNS
    )


def _replay_topic(
    spark: SparkSession,
    data_dir: str,
    sink_factory: Callable[[], TableSink],
    transform: Transform,
) -> DataFrame:
    messages = Lake(spark, data_dir).table("ticker_messages")
    return replay(messages, "sent_at", sink_factory, transform, waves=2).read()


def _replay_with_watermark(
    spark: SparkSession, data_dir: str, transform: Transform
) -> DataFrame:
    """Replay all ticks through a watermarked transform and append the output.

    The watermark advances between batches.
    """
    ticks = _read_ticks(spark, data_dir, *_TRADE_COLUMNS)
    return replay(
        ticks, SNAPSHOT_ID, _make_sink_factory(spark, TableSink), transform
    ).read()


def _read_ticks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Lake(spark, data_dir).table("ticker").select(*columns, SNAPSHOT_ID)


def _make_sink_factory(
    spark: SparkSession, sink_type: Callable[..., AnySink], **sink_kwargs: object
) -> Callable[[], AnySink]:
    """Return a factory whose sinks all share the same new scratch directory."""
    return partial(sink_type, spark, scratch_dir(spark, "table"), **sink_kwargs)
