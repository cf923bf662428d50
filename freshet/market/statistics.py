"""Tick-level statistics, computed without shuffling all of a symbol's ticks to a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bitwise_not,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
)

from freshet.functions.clock import MINUTE, interval_index
from freshet.functions.moments import merge_moments, moments, sample_stddev
from freshet.market.ticks import TICK_KEY
from freshet.operators.keys import (
    all_present,
    force_exchange_reuse,
    join_on_key,
    union_all,
)
from freshet.operators.ordered import (
    SlicedWindow,
    running_max,
    running_moments,
    running_sum,
)
from freshet.operators.timeseries import trailing_sums

_INTRADAY_BLOCK = 5 * MINUTE
_TOTALS_SCHEMA = """struct<
    tick_count bigint, turnover double, size double, returns struct<count bigint, mean double, squares double>
>"""


def _filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(all_present(*TICK_KEY)).filter("last_price > 0")


def trailing_vwap(ticks: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute the symbol's VWAP over the trailing ``lookback`` for each tick with a positive price and quantity."""
    trades = _filter_valid_ticks(ticks).filter("last_qty > 0")
    window_sums = trailing_sums(
        trades,
        ["symbol"],
        "event_time",
        lookback,
        window_ticks=lit(1),
        window_qty=col("last_qty"),
        turnover=col("last_price") * col("last_qty"),
    )
    return join_on_key(
        trades.select("tick_id", *TICK_KEY),
        window_sums,
        TICK_KEY,
        "inner",
        null_safe=False,
    ).selectExpr(
        "tick_id",
        *TICK_KEY,
        "window_ticks",
        "window_qty",
        "turnover / window_qty AS vwap",
    )


def volatility_so_far(ticks: DataFrame) -> DataFrame:
    """Compute each valid tick's simple return and the running sample standard deviation of its symbol's returns."""
    prices = _filter_valid_ticks(ticks).select("tick_id", *TICK_KEY, "last_price")
    windowed = (
        SlicedWindow.of(prices, ["symbol"], ["event_time", "tick_id"])
        .previous("last_price", into="previous_price")
        .with_columns(simple_return=col("last_price") / col("previous_price") - 1)
        .running(returns=running_moments(col("simple_return")))
    )
    return windowed.rows.select(
        "tick_id",
        *TICK_KEY,
        "simple_return",
        col("returns.count").alias("return_count"),
        sample_stddev(col("returns")).alias("volatility"),
    )


def compute_intraday_metrics(ticks: DataFrame, null_safe: bool = True) -> DataFrame:
    """Compute each tick's sequence number, previous price and running high within its symbol and ``event_date``.

    Pass ``null_safe=False`` if symbol, event time and event date are never null, so ticks are shuffled only once.
    """
    key = ["symbol", "event_date"]
    order_by = ["event_time", "tick_id"]
    block = interval_index("event_time", _INTRADAY_BLOCK)
    prices = force_exchange_reuse(
        ticks.select(*key, *order_by, "last_price"), by=[*key, block]
    )
    metrics = SlicedWindow.in_blocks(prices, key, order_by, block, null_safe).running(
        seq_no=running_sum(lit(1)),
        previous=running_max(struct(*order_by, "last_price"), inclusive=False),
        running_high=running_max(col("last_price")),
    )
    return metrics.rows.selectExpr(
        "tick_id",
        "symbol",
        "event_date",
        "last_price",
        "seq_no",
        "previous.last_price AS previous_price",
        "running_high",
    )


def update_running_state(state: DataFrame | None, ticks: DataFrame) -> DataFrame:
    """Update each symbol's latest tick and ``totals`` with new ticks, processed in arrival order.

    Only a tick with a later event time than all earlier arrivals becomes the latest tick and produces a
    return. The stored latest tick is prepended to the new ticks and carries the previous totals.
    """
    arrival_order = ["snapshot_id", "tick_id"]
    df = _filter_valid_ticks(ticks).select(
        *TICK_KEY,
        *arrival_order,
        "last_price",
        "last_qty",
        lit(None).cast(_TOTALS_SCHEMA).alias("totals"),
    )
    if state is not None:
        df = union_all([df, state], fill_missing=True)
    # The maximum sort key has the latest event time, with ties broken by earliest arrival.
    sort_key = struct(
        "event_time",
        *[bitwise_not(name).alias(name) for name in arrival_order],
        "last_price",
    )
    with_latest = (
        SlicedWindow.of(df, ["symbol"], arrival_order)
        .running(leader=running_max(sort_key, inclusive=False))
        .rows
    )
    simple_return = expr(
        "IF(event_time > leader.event_time, last_price / leader.last_price - 1, NULL)"
    )
    trade_size = expr("IF(last_qty > 0, last_qty, 0)")
    previous_totals = any_value("totals", True)
    deltas = {
        "tick_count": count_if(col("totals").isNull()),
        "turnover": F.sum(trade_size * col("last_price")),
        "size": F.sum(trade_size),
    }
    totals = struct(
        *[
            (coalesce(previous_totals[name], lit(0)) + delta).alias(name)
            for name, delta in deltas.items()
        ],
        merge_moments(previous_totals["returns"], moments(simple_return)).alias(
            "returns"
        ),
    )
    latest_tick = max_by(struct("event_time", *arrival_order, "last_price"), sort_key)
    new_state = with_latest.groupBy("symbol").agg(
        latest_tick.alias("tick"), totals.alias("totals")
    )
    return new_state.select("symbol", "tick.*", "totals")


def finalize_running_stats(state: DataFrame) -> DataFrame:
    """Compute per-symbol statistics from the state returned by :func:`update_running_state`."""
    return state.select(
        "symbol",
        "totals.tick_count",
        try_divide("totals.turnover", "totals.size").alias("vwap"),
        col("totals.returns.count").alias("return_count"),
        sample_stddev(col("totals.returns")).alias("volatility"),
        "last_price",
    )
