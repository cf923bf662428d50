"""Check approximate and implementation-dependent job outputs against exact results from the same tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from freshet.jobs import (
    analytics,
    audits,
    fresh_reads,
    history,
    ingestion,
    load_reference_sql,
    streams,
)
from freshet.lake import Lake
from freshet.streaming.replay import split_into_waves
from freshet.streaming.runner import Pace
from tests.small_lake import write_small_lake
from tests.support import data_dir, connect_duckdb, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module", params=["odd rows", "sf0.01"])
def folder(spark, request, tmp_path_factory):
    return (
        write_small_lake(tmp_path_factory.mktemp("lake"))
        if request.param == "odd rows"
        else data_dir(request.param)
    )


@pytest.fixture(scope="module")
def exact(folder):
    connection = connect_duckdb(folder)
    return lambda sql: connection.sql(sql).fetchall()


def assert_rank_within_tolerance(sorted_values, estimate, quantile, tolerance):
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - tolerance) * len(sorted_values) - 1
    )


def test_approx_distinct_merge(spark, folder, exact):
    expected = exact(
        """SELECT coalesce(strftime(paid_at, '%Y-%m'), 'all'), count(*), count(DISTINCT transaction_id)
           FROM sale_payments WHERE transaction_id IS NOT NULL AND paid_at IS NOT NULL
           GROUP BY ROLLUP (strftime(paid_at, '%Y-%m'))"""
    )
    actual = collect_sorted_rows(fresh_reads.approx_distinct_merge(spark, folder))
    for (*actual_fields, estimate), (*expected_fields, distinct_count) in zip(
        actual, sort_rows(expected), strict=True
    ):
        assert actual_fields == expected_fields
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_approx_price_quantiles_merge(spark, folder, exact):
    prices = dict(
        exact("""SELECT symbol, list(last_price ORDER BY last_price) FROM ticker
               WHERE symbol IS NOT NULL AND last_price IS NOT NULL GROUP BY symbol""")
    )
    actual = collect_sorted_rows(
        fresh_reads.approx_price_quantiles_merge(spark, folder)
    )
    assert len(actual) == len(prices)
    for symbol, count, min_price, max_price, *estimates in actual:
        assert (count, min_price, max_price) == (
            len(prices[symbol]),
            prices[symbol][0],
            prices[symbol][-1],
        )
        assert [min_price, *estimates, max_price] == sorted(
            [min_price, *estimates, max_price]
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert_rank_within_tolerance(prices[symbol], estimate, quantile, 0.02)


def test_approx_commit_delay(spark, folder, exact):
    delays = dict(
        exact(
            """SELECT committed_at::DATE, list_sort(list(epoch_ms(committed_at) - epoch_ms(event_time)))
               FROM ticker JOIN snapshot_log USING (snapshot_id) WHERE event_time IS NOT NULL GROUP BY ALL"""
        )
    )
    actual = collect_sorted_rows(history.approx_commit_delay(spark, folder))
    assert len(actual) == len(delays)
    for day, count, negative_count, max_delay, *estimates in actual:
        assert (count, negative_count, max_delay) == (
            len(delays[day]),
            bisect_left(delays[day], 0),
            delays[day][-1],
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_rank_within_tolerance(delays[day], estimate, quantile, 0.002)


def test_approx_hot_keys(spark, folder, exact):
    counts = dict(
        exact(
            """SELECT decode(msg_key, 'replace') AS text, count(*) FROM ticker_messages
               WHERE encode(text) = msg_key GROUP BY ALL"""
        )
    )
    total = sum(counts.values())
    actual = collect_sorted_rows(streams.approx_hot_keys(spark, folder))
    assert {key for key, _, _ in actual} >= {
        key for key, count in counts.items() if count >= 0.01 * total
    }
    for key, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[key] >= 0.005 * total
        assert abs(estimate - counts[key]) <= 0.005 * total


def test_symbol_bucket_skew(spark, folder, exact):
    counts = dict(
        exact(
            "SELECT symbol, count(*) FROM ticker WHERE symbol IS NOT NULL GROUP BY ALL"
        )
    )
    actual = audits.symbol_bucket_skew(spark, folder).collect()
    assert {row.symbol: row.tick_count for row in actual} == counts
    symbols_per_bucket = Counter(row.bucket for row in actual)
    assert sorted(symbols_per_bucket) == list(range(16))
    assert max(symbols_per_bucket.values()) <= len(counts) / 8
    for row in actual:
        assert row.bucket_ticks == sum(
            other.tick_count for other in actual if other.bucket == row.bucket
        )
        assert row.symbol_share == pytest.approx(row.tick_count / sum(counts.values()))
        assert row.bucket_share == pytest.approx(
            row.bucket_ticks / sum(counts.values())
        )
    ref_buckets = {
        row.symbol: row.bucket
        for row in audits.symbol_bucket_skew(spark, data_dir("sf0.001")).collect()
    }
    assert all(ref_buckets.get(row.symbol, row.bucket) == row.bucket for row in actual)


def test_salted_bucket_balance(spark, folder, exact):
    counts = dict(
        exact(
            "SELECT symbol, count(*) FROM ticker WHERE symbol IS NOT NULL GROUP BY ALL"
        )
    )
    actual = collect_sorted_rows(audits.salted_bucket_balance(spark, folder))
    assert {symbol: count for symbol, count, _, _ in actual} == counts
    for _, count, salt_count, max_rows_per_salt in actual:
        assert salt_count == math.ceil(32 * count / sum(counts.values()))
        assert (
            count / salt_count
            <= max_rows_per_salt
            <= min(count, 1.2 * count / salt_count + 20)
        )


def test_files_report(spark, folder, exact):
    actual = collect_sorted_rows(history.files_report(spark, folder))
    counts = exact(
        "SELECT snapshot_id, event_time::DATE, count(*) FROM ticker GROUP BY ALL"
    )
    assert [row[:3] for row in actual] == sort_rows(counts)
    assert all(
        1 <= file_count <= record_count and size > 0
        for _, _, record_count, file_count, size in actual
    )


@pytest.mark.parametrize("throttled", [False, True])
def test_stream_lag_monitor(spark, folder, exact, throttled):
    sent_counts = dict(
        exact("SELECT msg_partition, count(*) FROM ticker_messages GROUP BY ALL")
    )
    job_kwargs = (
        {"pace": Pace(sum(sent_counts.values()) // 4, backfill=True)}
        if throttled
        else {}
    )
    actual = (
        ingestion.stream_lag_monitor(spark, folder, **job_kwargs)
        .orderBy("batch_id")
        .collect()
    )
    batch_sizes = {row.batch_id: row.input_rows for row in actual}
    assert sum(batch_sizes.values()) == sum(sent_counts.values())
    waves = split_into_waves(Lake(spark, folder).table("ticker_messages"), "sent_at")
    backlog = Counter()
    lags_by_partition = defaultdict(list)
    for batch_id in batch_sizes:
        while not backlog.total():
            backlog.update(
                dict(waves.pop(0).groupBy("msg_partition").count().collect())
            )
        batch_rows = [row for row in actual if row.batch_id == batch_id]
        backlog.subtract({row.msg_partition: row.landed_rows for row in batch_rows})
        assert sorted((row.msg_partition, row.lag) for row in batch_rows) == sorted(
            backlog.items()
        )
        for row in batch_rows:
            assert min(row.rows_per_second, row.duration_ms) > 0 and row.state_rows == 0
            lags_by_partition[row.msg_partition].append(row.lag)
    assert lags_by_partition.keys() == sent_counts.keys()
    assert any(row.lag > 0 for row in actual) == throttled
    assert all(min(lags) == lags[-1] == 0 for lags in lags_by_partition.values())


def test_mover_forecast(spark, folder, exact):
    expected = exact("""WITH hours AS (
               SELECT symbol, date_trunc('hour', event_time) AS hour_start,
                      last(coalesce(abs(price_change_pct) > 3 AND quote_volume_24h > 1e7, false)
                           ORDER BY event_time, tick_id) AS is_mover
               FROM ticker GROUP BY ALL)
           SELECT this.*, following.is_mover FROM hours AS this JOIN hours AS following
               ON following.symbol = this.symbol AND following.hour_start = this.hour_start + INTERVAL 1 HOUR
           WHERE this.hour_start >= TIMESTAMPTZ '2026-03-01 12:00:00+00'""")
    actual = collect_sorted_rows(analytics.mover_forecast(spark, folder))
    assert [row[:4] for row in actual] == sort_rows(expected)
    assert all(0 <= probability <= 1 for *_, probability in actual)
    brier_score = fmean((probability - label) ** 2 for *_, label, probability in actual)
    persistence_brier_score = fmean(
        is_mover != label for *_, is_mover, label, _ in actual
    )
    assert brier_score <= 0.9 * persistence_brier_score


def test_sales_are_sorted_by_date(spark):
    dates = [
        row.trans_date or date.max
        for row in analytics.sales_by_date(spark, data_dir("sf0.01")).collect()
    ]
    assert dates == sorted(dates)
