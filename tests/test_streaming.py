"""Streaming tests covering restarts, redeliveries and late data. All symbols and messages are synthetic."""

import json
import random
import statistics
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from freshet.functions.clock import MINUTE
from freshet.jobs import ingestion
from freshet.scratch import create_scratch_namespace
from freshet.sources.snapshots import CompactionPolicy, SnapshotTable
from freshet.sources.topics import (
    MESSAGE_COLUMNS,
    FolderTopic,
    KafkaTopic,
    from_broker_records,
)
from freshet.sources.versioned import without_deletes
from freshet.streaming import sinks, windows
from freshet.streaming.feed_bars import FeedBars
from freshet.streaming.ingest import (
    ingest_ticks,
    run_ingestion,
    to_tick_rows,
    open_tick_table,
)
from freshet.streaming.lateness import LateRouter, SessionCloser
from freshet.streaming.monitor import ProgressLog, broker_lag, monitor_progress
from freshet.streaming.replay import interrupt_after_write, split_into_waves
from freshet.streaming.runner import BACKFILL_TRIGGER, Pace, exactly_once_sink, start
from freshet.streaming.state import TableSink, UpsertSink
from tests.support import assert_rows_equal, timestamp_at, data_dir

TICKS_SCHEMA = "tick_id bigint, symbol string, event_time timestamp, last_price double, last_qty double, snapshot_id bigint"
SECONDS_PER_DAY = 86_400


@pytest.fixture
def messages(table):
    def build_messages(offsets, partition=0):
        value = json.dumps({"symbol": "A", "event_time_ms": 0}).encode()
        return table(
            [
                (offset, partition, b"A", value, timestamp_at(offset))
                for offset in offsets
            ],
            MESSAGE_COLUMNS,
        ).coalesce(1)

    return build_messages


@pytest.fixture
def ticker(spark, tmp_path):
    return open_tick_table(
        spark,
        f"{create_scratch_namespace(spark, 'market')[0]}.ticker",
        f"{tmp_path}/ticker",
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic", segment_rows=2)


@pytest.fixture
def feed(spark, table, tmp_path):
    """Provide a helper that writes each batch twice, reopening the sink as after a crash, and returns the last sink."""

    def write_batches(sink_cls, batches, schema=TICKS_SCHEMA, **sink_kwargs):
        for batch_id, rows in enumerate(batches):
            for _ in range(2):
                sink = sink_cls(spark, f"{tmp_path}/sink", **sink_kwargs)
                sink(table(rows, schema), f"stream/{batch_id}")
        return sink

    return write_batches


def test_batch_replayed_after_crash_adds_no_rows_or_snapshots(
    topic, ticker, messages, tmp_path
):
    topic.send(messages(range(3)))
    interrupt_after_write(
        to_tick_rows(topic.subscribe()),
        exactly_once_sink(ticker),
        f"{tmp_path}/progress",
    )
    assert (
        len(ticker.snapshots()) == 1
        and not (tmp_path / "progress" / "commits" / "0").exists()
    )
    topic.send(messages(range(3, 5)))
    ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", BACKFILL_TRIGGER
    ).awaitTermination()
    assert [snapshot.added_records for snapshot in ticker.snapshots()] == [3, 2]
    assert_rows_equal(
        ticker.read().select("msg_offset"), [(offset,) for offset in range(5)]
    )


def test_stateful_stream_resumes_after_crash_before_checkpoint_commit(
    spark, topic, messages, tmp_path
):
    sink = TableSink(spark, f"{tmp_path}/sink")
    stream = (
        topic.subscribe()
        .withWatermark("sent_at", "1 hour")
        .dropDuplicatesWithinWatermark(["msg_offset"])
    )
    topic.send(messages([0, 1, 1]))
    interrupt_after_write(stream, sink, f"{tmp_path}/progress")
    topic.send(messages([1, 2]))
    start(stream, sink, f"{tmp_path}/progress", BACKFILL_TRIGGER).awaitTermination()
    assert_rows_equal(sink.read().select("msg_offset"), [(0,), (1,), (2,)])


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    spark, ticker, messages, tmp_path
):
    for name in ("old", "new"):
        topic = FolderTopic(spark, f"{tmp_path}/{name}/topic")
        topic.send(messages([0]))
        ingest_ticks(
            topic, ticker, f"{tmp_path}/{name}/progress", BACKFILL_TRIGGER
        ).awaitTermination()
    assert ticker.read().count() == 2


def test_stream_does_not_modify_caller_spark_conf(
    spark, topic, ticker, messages, tmp_path
):
    original_conf = spark.conf.getAll
    topic.send(messages([0]))
    ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", BACKFILL_TRIGGER
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_backlog_drains_in_bounded_batches(topic, ticker, messages, tmp_path):
    topic.send(messages(range(7)))
    ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", Pace(max_messages=5, backfill=True)
    ).awaitTermination()
    assert sorted(snapshot.added_records for snapshot in ticker.snapshots()) == [3, 4]
    with pytest.raises(ValueError, match="segments"):
        topic.subscribe(max_messages=1)


@pytest.mark.parametrize(
    ("settings", "limit"), [({}, 100_000), ({"max_messages": 64}, 64)]
)
def test_backfill_job_respects_batch_size_limit(spark, monkeypatch, settings, limit):
    calls = []
    monkeypatch.setattr(
        ingestion,
        "ingest_ticks",
        lambda *args: calls.append(args) or ingest_ticks(*args),
    )
    ingestion.stream_throttled_backfill(spark, data_dir("sf0.001"), **settings)
    _, target_table, _, trigger = calls[-1]
    batch_sizes = [snapshot.added_records for snapshot in target_table.snapshots()]
    assert (
        trigger == Pace(limit, 60, backfill=True)
        and len(batch_sizes) >= 3
        and max(batch_sizes) <= limit
    )


def test_progress_and_lag_are_readable_while_stream_is_active(
    spark, table, topic, ticker, messages, tmp_path
):
    topic.send(messages(range(2)))
    query = ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", Pace(interval_seconds=0.2)
    )
    writer, reader = (ProgressLog(spark, f"{tmp_path}/log") for _ in range(2))
    delivered_counts = table([(0, 5), (1, 3)], "msg_partition bigint, count bigint")
    with ThreadPoolExecutor(1) as pool:
        monitor_future = pool.submit(writer.follow, query, ticker, delivered_counts)
        try:
            while not (reader.table.head() or monitor_future.done()):
                time.sleep(0.1)
            assert query.isActive
            assert_rows_equal(
                reader.read().select("msg_partition", "landed_rows", "lag"),
                [(0, 2, 3), (1, 0, 3)],
            )
        finally:
            query.stop()


def test_messages_with_out_of_range_timestamps_are_ingested(
    spark, table, topic, ticker, tmp_path
):
    event_times_ms = [
        1_772_452_043_616_000,
        1_772_452_043_616_000_000,
        -99_999_999_999_999,
        None,
    ]
    values = [
        json.dumps({"symbol": "A", "event_time_ms": millis}).encode()
        for millis in event_times_ms
    ]
    topic.send(
        table(
            [
                (offset, 0, None, value, timestamp_at(0))
                for offset, value in enumerate(values)
            ],
            MESSAGE_COLUMNS,
        )
    )
    ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", BACKFILL_TRIGGER
    ).awaitTermination()
    assert_rows_equal(
        spark.table(ticker.name).selectExpr("year(event_date)"),
        [(58136,), (None,), (-1199,), (None,)],
    )


def test_ingestion_stages_run_concurrently_and_both_stop_on_failure(
    spark, table, topic, ticker, tmp_path
):
    event = {**dict.fromkeys("cpPhlvnE", 1), "s": "ABCUSDT", "q": 5e6}
    frames = FolderTopic(
        spark,
        f"{tmp_path}/frames",
        "frame_id bigint, received_at timestamp, payload string",
    )
    frames.send(table([(1, timestamp_at(0), json.dumps([event]))], frames.schema))

    def fail_on_nonempty_batch(batch_df):
        assert batch_df.isEmpty(), "the tick reached the second stage"
        return SnapshotTable.stage(ticker, batch_df)

    ticker.stage = fail_on_nonempty_batch
    with pytest.raises(
        StreamingQueryException, match="the tick reached the second stage"
    ):
        run_ingestion(
            frames.subscribe(),
            topic,
            ticker,
            f"{tmp_path}/work",
            Pace(interval_seconds=0.2),
        )
    assert not spark.streams.active


def test_stream_with_interval_trigger_keeps_committing(
    topic, ticker, messages, tmp_path
):
    query = ingest_ticks(
        topic, ticker, f"{tmp_path}/progress", Pace(interval_seconds=0.2)
    )
    try:
        for offset in range(2):
            topic.send(messages([offset]))
            query.processAllAvailable()
        assert query.isActive and len(ticker.snapshots()) == 2
    finally:
        query.stop()


def test_kafka_subscription_starts_at_latest_offset_and_tolerates_data_loss(
    spark, table
):
    assert KafkaTopic(spark, "broker:9092", "ticks").reader_options(
        Pace().max_messages
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100000",
    }
    records = table(
        [],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert from_broker_records(records).dtypes == table([], MESSAGE_COLUMNS).dtypes


def test_lag_is_computed_from_broker_offsets():
    source_progress = {
        "endOffset": {"ticks": {"0": 10, "1": 7}},
        "latestOffset": {"ticks": {"0": 25, "1": 7}},
    }
    assert broker_lag(source_progress) == {0: 15, 1: 0}
    assert broker_lag({"endOffset": {"logOffset": 3}, "latestOffset": None}) == {}


@pytest.mark.parametrize(
    "values", [[], [None], [1, 1, 1], [None, 1, 1, 1, 1, 2, 3, 4, 5, 6]]
)
def test_waves_contain_each_row_once_and_keep_equal_values_together(table, values):
    waves = [
        [row.v for row in wave.collect()]
        for wave in split_into_waves(table([(v,) for v in values], "v int"), "v")
    ]
    assert [value for wave in waves for value in wave] == values
    assert sum(len(set(wave)) for wave in waves) == len(set(values))


def test_out_of_order_upserts_keep_latest_version_across_compactions(feed):
    rng = random.Random(5)
    changes = [
        (key, rng.choice(["upsert", "upsert", "delete"]), version)
        for key in range(20)
        for version in range(3)
    ]
    rng.shuffle(changes)
    batches = [changes[start:end] for start, end in pairwise([0, 40, 43, 50, 55, 60])]
    sink = feed(
        UpsertSink,
        batches,
        "id int, op string, snapshot_id bigint",
        key=["id"],
        order=["snapshot_id"],
    )
    assert [snapshot.operation for snapshot in sink.table.snapshots()] == [
        "overwrite",
        "append",
        "append",
        "overwrite",
        "append",
    ]
    assert_rows_equal(
        without_deletes(sink.read()),
        [(key, 2) for key, op, version in changes if (op, version) == ("upsert", 2)],
    )


def test_ticks_are_deduplicated_regardless_of_arrival_delay(feed):
    old_key = ("A", timestamp_at(-50 * SECONDS_PER_DAY))
    new_key = ("A", timestamp_at(0))
    batches = [
        [(*old_key, timestamp_at(1), 0, 1), (*old_key, timestamp_at(2), 0, 2)],
        [(*new_key, timestamp_at(3), 0, 3)],
        [(*old_key, timestamp_at(4), 1, 4), (*new_key, timestamp_at(5), 1, 5)],
    ]
    schema = "symbol string, event_time timestamp, sent_at timestamp, msg_partition bigint, msg_offset bigint"
    sink = feed(sinks.InsertNewTicksSink, batches, schema)
    assert_rows_equal(sink.read().select("msg_offset"), [(2,), (3,)])
    assert sink.table.head().added_records == 0


def test_resends_are_deduplicated_by_send_time_regardless_of_arrival_delay(feed):
    batch_specs = [
        [("a", 0), ("a", 0), ("a", 0.9), ("a", 8), ("b", 8)],
        [("a", 1.9), ("b", 7.5), ("b", 9.1), ("c", -50)],
    ]
    batches = [
        [(key, timestamp_at(day * SECONDS_PER_DAY)) for key, day in batch]
        for batch in batch_specs
    ]
    sink = feed(
        sinks.ResendDedupSink, batches, "key string, sent_at timestamp", key=["key"]
    )
    expected = [("a", 0), ("a", 8), ("b", 8), ("b", 9.1), ("c", -50)]
    assert_rows_equal(
        sink.read(),
        [(key, timestamp_at(day * SECONDS_PER_DAY)) for key, day in expected],
    )


def test_resend_dedup_reads_only_date_partitions_adjacent_to_batch(
    spark, table, tmp_path
):
    schema = "key string, sent_at timestamp"
    sink = sinks.ResendDedupSink(spark, str(tmp_path), ["key"])
    sink(
        table(
            [("a", timestamp_at(0)), ("a", timestamp_at(9 * SECONDS_PER_DAY))], schema
        ),
        "stream/0",
    )
    for path in tmp_path.glob("data/*/sent_date=2026-03-01/*.parquet"):
        path.write_text("corrupted for the test, so that opening this day fails")
    sink(table([("a", timestamp_at(9 * SECONDS_PER_DAY + 1))], schema), "stream/1")
    assert_rows_equal(
        sink.table.read(after=sink.table.head().parent_id).select("is_resend"),
        [(True,)],
    )


def test_late_tick_updates_its_bar_by_writing_one_row(feed):
    initial_ticks = [
        (1, "A", timestamp_at(30), 5.0, 1.0, 1),
        (2, "A", timestamp_at(60), 7.0, None, 1),
        (3, None, None, None, None, 1),
    ]
    sink = feed(
        sinks.BarSink,
        [
            initial_ticks,
            [
                (4, "A", timestamp_at(0), 9.0, 2.0, 2),
                (0, "A", timestamp_at(30), 1.0, None, 2),
            ],
        ],
    )
    assert_rows_equal(
        sink.read(),
        [
            ("A", timestamp_at(0), 9.0, 9.0, 1.0, 5.0, 3.0, 3),
            ("A", timestamp_at(60), 7.0, 7.0, 7.0, 7.0, 0.0, 1),
        ],
    )
    assert [snapshot.added_records for snapshot in sink.table.snapshots()] == [2, 1]


def test_compaction_rewrites_only_date_partitions_with_pending_bars(feed):
    batches = [
        [(0, "A", timestamp_at(second), 1.0, 1.0, 0) for second in seconds]
        for seconds in ([0, 1e5], [1], [])
    ]
    sink = feed(sinks.BarSink, batches, compaction=CompactionPolicy(max_snapshots=1))
    assert [snapshot.replaces for snapshot in sink.table.snapshots()] == [
        None,
        None,
        ["bar_date=2026-03-01"],
        None,
    ]
    assert_rows_equal(sink.table.read().select("tick_count"), [(2,), (1,)])
    assert_rows_equal(sink.read().select("tick_count"), [(2,), (1,)])


def test_crash_between_tick_and_bar_writes_causes_no_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch
):
    def ingest_frame(frame_id, *trades):
        base_event = {**dict.fromkeys("pPhlvn", 1), "s": "ABCUSDT", "q": 5e6}
        events = [
            {
                **base_event,
                "E": int(timestamp_at(second).timestamp() * 1000),
                "c": price,
                "Q": qty,
            }
            for second, price, qty in trades
        ]
        frames.send(
            table([(frame_id, timestamp_at(0), json.dumps(events))], frames.schema)
        )
        FeedBars(spark, f"{tmp_path}/feed").run(
            frames.subscribe(), BACKFILL_TRIGGER
        ).awaitTermination()

    frames = FolderTopic(
        spark,
        f"{tmp_path}/frames",
        "frame_id bigint, received_at timestamp, payload string",
    )
    ingest_frame(1, (30, 2, "3"), (30, 99, "9"), (3600, 5, "-1"))
    FeedBars(spark, f"{tmp_path}/feed").store_hourly_prices()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.BarSink, "stage", None)
        ingest_frame(2, (0, 6, "1"), (30, 98, "9"))
    ingest_frame(3, (90, 4, "n/a"))
    assert_rows_equal(
        FeedBars(spark, f"{tmp_path}/feed").hourly_prices().labelled().drop("symbol"),
        [
            (timestamp_at(0), 6.0, 6.0, 2.0, 4.0, 3, 2, 4.0, 3.0, "hot"),
            (timestamp_at(3600), 5.0, 5.0, 5.0, 5.0, 1, 1, 0.0, None, "cold"),
        ],
    )


def test_sliding_windows_span_midnight(feed):
    sink = feed(
        sinks.SlidingSink,
        [
            [(1, "A", timestamp_at(0), 4.0, 1.0, 1)],
            [(2, "A", timestamp_at(-1), 2.0, None, 2)],
        ],
    )
    assert_rows_equal(
        sink.read().select("window_start", "tick_count", "avg_price"),
        [
            (timestamp_at(-900), 1, 2.0),
            (timestamp_at(-600), 2, 3.0),
            (timestamp_at(-300), 2, 3.0),
            (timestamp_at(0), 1, 4.0),
        ],
    )


@pytest.mark.parametrize(
    "compaction", [CompactionPolicy(max_snapshots=1), CompactionPolicy(max_share=99)]
)
def test_late_ticks_merge_sessions_across_days(feed, compaction):
    gap = 20 * 3600
    arrivals = [
        [0, gap, 2 * gap, 3 * gap, 5 * gap, 6 * gap + 1, 20 * gap],
        [1],
        [4 * gap, -gap],
    ]
    batches = [
        [(0, "A", timestamp_at(second), None, None, 0) for second in seconds]
        for seconds in arrivals
    ]
    sink = feed(
        sinks.SessionSink, batches, gap=timedelta(seconds=gap), compaction=compaction
    )
    assert_rows_equal(
        sink.read().select("session_start", "session_end", "tick_count"),
        [
            (timestamp_at(-gap), timestamp_at(5 * gap), 8),
            (timestamp_at(6 * gap + 1), timestamp_at(6 * gap + 1), 1),
            (timestamp_at(20 * gap), timestamp_at(20 * gap), 1),
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_stats_match_batch_computation(feed):
    rng = random.Random(6)
    ticks = [
        (
            i,
            "A",
            timestamp_at(i // 2 + rng.randrange(4)),
            rng.choice([0.0, *range(1, 9)]),
            rng.choice([None, 0.0, 2.0, 3.0]),
            i // 10,
        )
        for i in range(90)
    ]
    valid_ticks = [tick for tick in ticks if tick[3] > 0]
    in_order_prices = [
        tick[3]
        for i, tick in enumerate(valid_ticks)
        if all(tick[2] > prev_tick[2] for prev_tick in valid_ticks[:i])
    ]
    returns = [
        price / prev_price - 1 for prev_price, price in pairwise(in_order_prices)
    ]
    vwap = statistics.fmean(
        [tick[3] for tick in valid_ticks], [tick[4] or 0 for tick in valid_ticks]
    )
    sink = feed(
        sinks.RunningStatsSink,
        [
            [*ticks[:30], (99, "B", timestamp_at(0), 1.0, None, 0)],
            ticks[30:40],
            ticks[40:],
        ],
    )
    assert_rows_equal(
        sink.read(),
        [
            (
                "A",
                len(valid_ticks),
                vwap,
                len(returns),
                statistics.stdev(returns),
                in_order_prices[-1],
            ),
            ("B", 1, None, 0, None, 1.0),
        ],
    )


@pytest.mark.parametrize("cuts", [(0, 6), (0, 1, 2, 6)])
def test_lateness_does_not_depend_on_how_snapshots_are_batched(feed, cuts):
    arrivals = [(660, 1), (None, 2), (59, 3), (60, 3), (9000, 3), (60, 4)]
    ticks = [
        (i, None, second and timestamp_at(second), None, None, snapshot_id)
        for i, (second, snapshot_id) in enumerate(arrivals)
    ]
    router = feed(LateRouter, [ticks[start:end] for start, end in pairwise(cuts)])
    assert_rows_equal(
        router.late.read().select("tick_id", "cutoff"),
        [(2, timestamp_at(60)), (5, timestamp_at(8400))],
    )
    assert_rows_equal(router.on_time.read().select("tick_id"), [(0,), (1,), (3,), (4,)])
    assert (
        sum(snapshot.summary["late_ticks"] for snapshot in router.on_time.snapshots())
        == 2
    )


@pytest.mark.parametrize("cuts", [(0, 8), (0, 2, 2, 4, 7, 8)])
def test_closed_session_is_written_once_and_evicted_from_state(feed, cuts):
    arrivals = [
        (0, 1),
        (300, 1),
        (1200, 2),
        (None, 2),
        (600, 3),
        (601, 3),
        (901, 3),
        (2100, 4),
    ]
    ticks = [
        (
            0,
            "A",
            None if second is None else timestamp_at(second),
            None,
            1.0,
            snapshot_id,
        )
        for second, snapshot_id in arrivals
    ]
    closer = feed(SessionCloser, [ticks[start:end] for start, end in pairwise(cuts)])
    sessions = closer.closed.read().select("session_start", "session_end", "tick_count")
    assert_rows_equal(
        sessions,
        [
            (timestamp_at(0), timestamp_at(300), 2),
            (timestamp_at(601), timestamp_at(1200), 3),
        ],
    )
    assert_rows_equal(
        closer.open.read().select("session_start"), [(timestamp_at(2100),)]
    )
    assert closer.open.head().summary["late_ticks"] == 1


def test_hot_keys_are_detected_with_bounded_state(feed):
    batches = [
        [(b"hot",)] * 30
        + [(f"{batch_id}-{i}".encode(),) for i in range(70)]
        + [(b"\xff",), (None,)]
        for batch_id in range(3)
    ]
    sink = feed(sinks.HotKeySink, batches, "msg_key binary", share=0.25, capacity=9)
    [hot_key] = sink.read().collect()
    assert (hot_key.key_text, hot_key.total_messages) == (
        "hot",
        300,
    ) and 60 <= hot_key.approx_messages <= 90
    assert all(snapshot.added_records <= 9 for snapshot in sink.table.snapshots())


def test_watermark_bounds_state_and_reports_dropped_rows(spark, table, tmp_path):
    topic, sink, batches = (
        FolderTopic(spark, f"{tmp_path}/topic", TICKS_SCHEMA),
        TableSink(spark, f"{tmp_path}/sink"),
        [],
    )
    for minutes in (range(20), [0, *range(20, 40)], range(40, 60)):
        topic.send(
            table(
                [
                    (minute, "A", timestamp_at(60 * minute), 1.0, 1.0, 0)
                    for minute in minutes
                ],
                TICKS_SCHEMA,
            )
        )
        bars = windows.tumbling_bars(topic.subscribe(), MINUTE, MINUTE)
        batches += monitor_progress(
            start(bars, sink, f"{tmp_path}/progress", BACKFILL_TRIGGER)
        )
    assert_rows_equal(
        sink.read().select("bar_start", "tick_count"),
        [(timestamp_at(60 * minute), 1) for minute in range(58)],
    )
    assert [batch.dropped_rows for batch in batches] == [0, 1, 0] and max(
        batch.state_rows for batch in batches
    ) <= 22
