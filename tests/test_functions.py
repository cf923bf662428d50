"""Test column expressions and scratch directories."""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, timestamp_seconds, unix_date, unix_millis

from freshet.functions.clock import (
    HOUR,
    floor_time,
    from_epoch_millis,
    shift_time,
    utc_date,
    within_days,
)
from freshet.functions.money import sum_cents
from freshet.functions.parsing import parse_decimal, parse_integer
from freshet.functions.quoting import quote_name, quote_text
from freshet.parallel import run_in_parallel
from freshet.scratch import discarding_intermediates, materialize, scratch_dir
from freshet.sources import files
from tests.support import assert_rows_equal, timestamp_at


def test_day_and_hour_truncation_use_utc_before_and_after_epoch(table):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    timestamps_df = table(
        [(timestamp_at(-0.001),), (timestamp_at(0),), (before_epoch,), (None,)],
        "time timestamp",
    )
    assert_rows_equal(
        timestamps_df.select(utc_date("time"), floor_time("time", HOUR)),
        [
            (date(2026, 2, 28), timestamp_at(-3600)),
            (date(2026, 3, 1), timestamp_at(0)),
            (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
            (None, None),
        ],
    )


def test_out_of_range_epoch_millis_return_null(table):
    millis_df = table([(1500,), (2**63 - 1,), (-(2**63),)], "millis bigint")
    assert_rows_equal(
        millis_df.select(unix_millis(from_epoch_millis(col("millis")))),
        [(1500,), (None,), (None,)],
    )


def test_extreme_timestamps_are_preserved_and_do_not_overflow(table):
    max_millis = (2**63 - 1) // 1000
    millis_df = table([(5 * 10**15,), (max_millis,), (-max_millis,)], "millis bigint")
    ts = from_epoch_millis(col("millis"))
    is_ordered = (
        (floor_time(ts, HOUR) <= ts)
        & (shift_time(ts, -HOUR) < ts)
        & (ts < shift_time(ts, HOUR))
    )
    result_df = millis_df.select(unix_millis(ts), unix_date(utc_date(ts)), is_ordered)
    assert_rows_equal(
        result_df,
        [
            (millis, millis // 86_400_000, True)
            for millis in (5 * 10**15, max_millis, -max_millis)
        ],
    )


def test_within_days_filters_by_timestamp_range(table):
    seconds_df = table(
        [(seconds,) for seconds in (-1, 0, 172_799, 172_800, 345_600)], "seconds bigint"
    )
    filtered_df = seconds_df.withColumn("time", timestamp_seconds("seconds")).filter(
        within_days("time", [4, 0, 1])
    )
    assert_rows_equal(filtered_df.select("seconds"), [(0,), (172_799,), (345_600,)])


def test_numeric_parsing_is_strict(table):
    valid_cases = [
        ("12", 12.0, 12),
        ("-7", -7.0, -7),
        ("1.50", 1.5, None),
        ("2.5e+3", 2500.0, None),
        ("1" * 20, 1 / 9e-20, None),
    ]
    invalid_cases = [
        (text, None, None)
        for text in (
            "",
            " 1",
            "1\n",
            "1,000",
            "1d",
            "0x10",
            "NaN",
            "Infinity",
            "1e999",
            None,
        )
    ]
    texts_df = table([case[:1] for case in valid_cases + invalid_cases], "text string")
    assert_rows_equal(
        texts_df.select("text", parse_decimal(col("text")), parse_integer(col("text"))),
        valid_cases + invalid_cases,
    )


def test_sum_cents_preserves_precision(table):
    amounts_df = table([(1e15,), (0.01,), (-1e15,), (None,)], "amount double")
    assert amounts_df.agg(sum_cents("amount")).first()[0] == 0.01
    assert (
        amounts_df.filter("amount IS NULL").agg(sum_cents("amount")).first()[0] is None
    )


def test_sum_cents_raises_when_amount_is_too_large(table):
    with pytest.raises(SparkRuntimeException, match="too large"):
        table([(1e22,), (1.0,)], "amount double").agg(sum_cents("amount")).collect()


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a `name` with \\ and \\'"
    assert spark.sql(
        f"SELECT {quote_text(text)} AS {quote_name(text)}"
    ).first().asDict() == {text: text}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_dir(spark, "job")
    second_dir = scratch_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_deletes_only_intermediates_created_in_context(spark):
    [outer_file] = materialize(spark.range(1).coalesce(1), "earlier").inputFiles()
    with discarding_intermediates(spark):
        [inner_file] = materialize(spark.range(1).coalesce(1), "inner").inputFiles()
        assert files.exists(spark, inner_file)
    assert files.exists(spark, outer_file) and not files.exists(spark, inner_file)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])
