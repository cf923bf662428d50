"""Tests for feed parsing, message decoding and market metrics. Inline symbols, payloads and bytes are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from freshet import Lake, Layers
from freshet.market.feed import (
    FeedFilter,
    encode_messages,
    get_rejected_items,
    classify_frames,
)
from freshet.market.forecast import backtest
from freshet.market.models import INTRADAY_FIGURES, PRICE_QUANTILES
from freshet.market.movers import is_mover, with_mover_metrics
from freshet.market.quarantine import validate_messages
from freshet.market.statistics import compute_intraday_metrics
from freshet.market.ticks import TICK_COLUMNS, decode_ticks, with_event_date
from freshet.operators.keys import union_all
from tests.support import assert_rows_equal, timestamp_at, data_dir

FRAMES_SCHEMA = "frame_id bigint, received_at timestamp, payload string"
MIDNIGHT_MS = int(timestamp_at(0).timestamp() * 1000)
# JSON injection attempts that close the envelope wrapped around a payload during parsing.
MALFORMED_JSON_SUFFIXES = ('],"x":[1', '],"complete":true} junk', "]} junk")


def make_ticker(*omit, **overrides):
    defaults = {
        "s": "ABCUSDT",
        "c": "2.5",
        "p": "-0.5",
        "P": "-16.7",
        "h": 3,
        "l": "2",
        "v": "1e3",
        "q": "2000000",
        "n": 7,
    }
    return {
        key: value
        for key, value in {**defaults, "E": MIDNIGHT_MS, **overrides}.items()
        if key not in omit
    }


def make_frames_df(table, payloads):
    return table(
        [
            (frame_id, timestamp_at(0), payload)
            for frame_id, payload in enumerate(payloads)
        ],
        FRAMES_SCHEMA,
    )


def test_classify_frames_assigns_first_matching_outcome(table):
    cases = [
        (make_ticker(), "published"),
        (make_ticker(q="1000000.00", n="7", E="5"), "published"),
        (make_ticker(q=999999.99), "low_volume"),
        (make_ticker("q", Q="9e9", c="n/a"), "low_volume"),
        (make_ticker(q=None), "low_volume"),
        (make_ticker(s="abcusdt", q="1"), "other_quote"),
        (make_ticker(s="ABCUSDT "), "other_quote"),
        (make_ticker("s", S="ABCUSDT"), "other_quote"),
        (make_ticker(q="2,000,000"), "invalid"),
        (make_ticker("P"), "invalid"),
        (make_ticker(n=7.5), "invalid"),
        (make_ticker(h=[3]), "invalid"),
    ]
    classified_df = classify_frames(
        make_frames_df(table, [json.dumps([item]) for item, _ in cases])
    )
    assert_rows_equal(
        classified_df.select("frame_id", "outcome"),
        enumerate(outcome for _, outcome in cases),
    )


def test_malformed_frame_is_rejected_once_with_raw_payload(table):
    valid_json = json.dumps(make_ticker())
    malformed_payloads = [
        None,
        "",
        valid_json,
        f"[{valid_json}, {valid_json[:20]}",
        f"[{valid_json}, 1]",
        f"[{valid_json}, null]",
        f"[{valid_json}] x",
        f"[[{valid_json}]]",
        "[{'s': 1}]",
        *[
            f"[{valid_json}]{suffix}"
            for suffix in (
                *MALFORMED_JSON_SUFFIXES,
                f'],"body":[[],[{valid_json}]',
                ",[]",
            )
        ],
    ]
    classified_df = classify_frames(make_frames_df(table, [*malformed_payloads, "[]"]))
    assert classified_df.count() == len(malformed_payloads)
    assert_rows_equal(
        get_rejected_items(classified_df)
        .filter("outcome = 'bad_frame'")
        .select("frame_id", "text"),
        enumerate(malformed_payloads),
    )


def test_published_messages_round_trip(table):
    payload = json.dumps(
        [make_ticker(s="ÅBCEUR", q="5", c="0.30000000000000004"), make_ticker()]
    )
    classified_df = classify_frames(
        make_frames_df(table, [payload]), FeedFilter("EUR", min_quote_volume=5)
    )
    assert_rows_equal(
        decode_ticks(encode_messages(classified_df)).select(
            "msg_key", *TICK_COLUMNS, "reason"
        ),
        [
            (
                "ÅBCEUR".encode(),
                "ÅBCEUR",
                0.1 + 0.2,
                -0.5,
                -16.7,
                3.0,
                2.0,
                1000.0,
                5.0,
                7,
                timestamp_at(0),
                None,
            )
        ],
    )


def test_decode_ticks_tolerates_invalid_input_and_preserves_valid_fields(table):
    def make_message(**fields):
        return json.dumps(
            {"symbol": "A", "last_price": 2, "event_time_ms": MIDNIGHT_MS, **fields}
        ).encode()

    null_fields = (None, None, None)
    malformed = [
        make_message()[:-1],
        make_message() + b"}",
        make_message() * 2,
        b"[" + make_message() + b"]",
        b"null",
        b" ",
        b"\xff\xfe",
    ]
    malformed += [
        make_message() + suffix.encode()
        for suffix in (*MALFORMED_JSON_SUFFIXES, ',{"_seal":"guess"}]}', ",{}")
    ]
    cases = [
        (
            make_message(extra={"deep": [1]}, high_24h=None),
            ("A", 2.0, timestamp_at(0)),
            None,
        ),
        (None, null_fields, "empty"),
        (b"", null_fields, "empty"),
        *[(value, null_fields, "malformed") for value in malformed],
        (make_message().replace(b'"A"', b'"\xc3"'), null_fields, "malformed"),
        (make_message(symbol=5), (None, 2.0, timestamp_at(0)), "no_symbol"),
        (
            make_message(symbol=None, SYMBOL="A"),
            (None, 2.0, timestamp_at(0)),
            "no_symbol",
        ),
        (make_message(event_time_ms="1"), ("A", 2.0, None), "no_event_time"),
        (make_message(event_time_ms=1.5), ("A", 2.0, None), "no_event_time"),
        (make_message(last_price="2"), ("A", None, timestamp_at(0)), "bad_measure"),
        (make_message(last_price="NaN"), ("A", None, timestamp_at(0)), "bad_measure"),
        (make_message(num_trades_24h=1.5), ("A", 2.0, timestamp_at(0)), "bad_measure"),
    ]
    decoded_df = decode_ticks(
        table(
            [(n, value) for n, (value, _, _) in enumerate(cases)],
            "n int, msg_value binary",
        )
    )
    assert_rows_equal(
        decoded_df.select("n", "symbol", "last_price", "event_time", "reason"),
        [(n, *fields, reason) for n, (_, fields, reason) in enumerate(cases)],
    )


def test_movers_must_strictly_exceed_both_thresholds(table):
    ticks_df = table(
        [
            (3.0, 2e7),
            (-3.0, 2e7),
            (9.0, 1e7),
            (None, 2e7),
            (9.0, None),
            (-3.01, 1e7 + 1),
        ],
        "price_change_pct double, quote_volume_24h double",
    )
    assert_rows_equal(ticks_df.filter(is_mover()), [(-3.01, 1e7 + 1)])


def test_mover_metrics_round_half_up_and_handle_zero_low_price(table):
    ticks_df = table(
        [(3.0, 2.0, 1_005_000.0), (0.00005, 0.0, None)],
        "high_24h double, low_24h double, quote_volume_24h double",
    )
    assert_rows_equal(
        with_mover_metrics(ticks_df).select("range_24h", "range_pct", "volume_usdt_m"),
        [(1.0, 50.0, 1.01), (0.0001, None, None)],
    )


def test_merged_price_sketches_stay_small_and_accurate(spark):
    ticks_df = spark.range(200_000).selectExpr(
        "'A' AS symbol", "double(id) AS last_price"
    )
    nan_price_df = spark.range(1).selectExpr(
        "'B' AS symbol", "double('NaN') AS last_price"
    )
    cold_df = ticks_df.filter("last_price < 150000")
    hot_df = union_all([ticks_df.filter("last_price >= 150000"), nan_price_df])
    merged_df = PRICE_QUANTILES.merge(
        PRICE_QUANTILES.build(cold_df), Layers.appended(cold_df, hot_df)
    ).current
    assert merged_df.agg(F.max(length("sketch"))).first()[0] < 30_000
    valid_row, nan_price_row = (
        PRICE_QUANTILES.present(merged_df).orderBy("symbol").collect()
    )
    assert (valid_row.p05, valid_row.p50, valid_row.p95) == pytest.approx(
        (10_000, 100_000, 190_000), abs=2_000
    )
    assert nan_price_row.p50 is None


def test_forecast_has_no_lookahead_bias(spark):
    ticks_df = Lake(spark, data_dir("sf0.01")).table("ticker")
    cutoff = timestamp_at(12 * 3600)
    is_future = col("event_time") >= cutoff + timedelta(hours=1)
    perturbed_df = ticks_df.withColumn(
        "price_change_pct", when(is_future, 0.0).otherwise(col("price_change_pct"))
    )
    baseline_forecast_df, perturbed_forecast_df = (
        backtest(df, cutoff)
        .filter(col("hour_start") == cutoff)
        .select("symbol", F.round("probability", 6))
        for df in (ticks_df, perturbed_df)
    )
    assert baseline_forecast_df.count() > 0
    assert_rows_equal(perturbed_forecast_df, baseline_forecast_df)


def test_validate_messages_writes_valid_ticks_and_preserves_rejected_bytes(
    spark, table, tmp_path
):
    valid_message = json.dumps(
        {"symbol": "A", "last_price": 2, "event_time_ms": MIDNIGHT_MS}
    ).encode()
    rejected_df = validate_messages(
        table([(valid_message,), (b"{",)], "msg_value binary"), f"{tmp_path}/out"
    )
    assert_rows_equal(rejected_df, [(b"{", "malformed")])
    accepted_df = spark.read.parquet(f"{tmp_path}/out/route=accepted")
    assert_rows_equal(
        accepted_df.select("symbol", "last_price", "event_time", "msg_value"),
        [("A", 2.0, timestamp_at(0), None)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_intraday_running_metrics_handle_nulls_and_duplicates(table):
    valid_rows = [
        (1, "A", timestamp_at(0), 5.0),
        (1, "A", timestamp_at(0), 5.0),
        (3, "A", timestamp_at(900), 7.0),
        (2, "A", timestamp_at(900), 4.0),
    ]
    rows_with_nulls = [
        (5, None, timestamp_at(0), 2.0),
        (6, None, timestamp_at(900), 1.0),
        (7, "B", None, 3.0),
        (8, "B", timestamp_at(0), None),
    ]
    schema = "tick_id bigint, symbol string, event_time timestamp, last_price double"
    ticks_df = table(
        [*valid_rows, (4, "A", timestamp_at(-1), 9.0), *rows_with_nulls], schema
    )
    output_cols = ["tick_id", "seq_no", "previous_price", "running_high"]
    expected = [
        (1, 1, None, 5.0),
        (1, 2, 5.0, 5.0),
        (2, 3, 5.0, 5.0),
        (3, 4, 4.0, 7.0),
        (4, 1, None, 9.0),
    ]
    assert_rows_equal(
        INTRADAY_FIGURES.evaluate(ticks_df).select(*output_cols), expected
    )
    assert_rows_equal(INTRADAY_FIGURES.evaluate(table([], schema)), [])
    expected += [
        (5, 1, None, 2.0),
        (6, 2, 2.0, 2.0),
        (7, 1, None, 3.0),
        (8, 1, None, None),
    ]
    assert_rows_equal(
        compute_intraday_metrics(with_event_date(ticks_df)).select(*output_cols),
        expected,
    )
