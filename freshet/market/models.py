"""Python models over the tick history. SQL models are in ``freshet/project``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
    when,
)

from freshet.functions.clock import HOUR, floor_time, utc_date
from freshet.market.bars import (
    finish_bars,
    merge_partial_bars,
    build_partial_bars,
    filter_priced_ticks,
    total_volume,
)
from freshet.market.movers import (
    MOVER_COLUMNS,
    is_mover,
    with_mover_metrics,
    rank_movers,
)
from freshet.market.statistics import compute_intraday_metrics
from freshet.market.ticks import MESSAGE_ORDER, TICK_COLUMNS, TICK_KEY, with_event_date
from freshet.operators.joins import Dimension
from freshet.operators.keys import all_present
from freshet.plans.models import (
    Grouped,
    Latest,
    Recomputed,
    RowWise,
    StarJoin,
    Summarized,
)


def _filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(all_present("event_time"))


MOVER_TICKS = RowWise(
    name="mover_ticks",
    source="ticker",
    key=["tick_id"],
    query=lambda ticks: with_mover_metrics(ticks.filter(is_mover())).select(
        "tick_id", *MOVER_COLUMNS
    ),
)

LATEST_TICKS = Latest(
    name="latest_ticks",
    source="ticker",
    key=["symbol"],
    order=["event_time", "tick_id"],
    query=lambda ticks: _filter_timestamped_ticks(ticks).select(
        "tick_id", *TICK_COLUMNS
    ),
)

CURRENT_MOVERS = Recomputed(
    name="current_movers", reads=[LATEST_TICKS.name], query=rank_movers
)

# For a table with both batch-loaded and streamed ticks. Only streamed ticks have a topic offset,
# so they take precedence when event times tie.
LATEST_QUOTES = Latest(
    name="latest_quotes",
    source="quotes",
    key=["symbol"],
    order=["event_time", *MESSAGE_ORDER, "tick_id"],
    query=_filter_timestamped_ticks,
)

TICKS_WITH_EXCHANGE = StarJoin(
    name="ticks_with_exchange",
    fact="ticker",
    key=["tick_id"],
    fact_columns=["tick_id", "symbol", "event_time", "last_price", "exchange_id"],
    dimensions=[Dimension("exchanges", "exchange_id", "id", "left", ["exchange_name"])],
)

DAILY_BARS = Summarized(
    name="ticker_bars",
    source="ticker",
    key=["symbol", "event_date"],
    query=lambda ticks: build_partial_bars(
        ticks, utc_date("event_time").alias("event_date")
    ),
    fold=lambda partials: merge_partial_bars(partials, "event_date"),
    finish=finish_bars,
)

INTRADAY_FIGURES = Grouped(
    name="intraday_figures",
    source="ticker",
    key=["tick_id"],
    group_by=["symbol", "event_date"],
    prepare=lambda ticks: with_event_date(filter_priced_ticks(ticks)),
    day_of={"event_date": "event_time"},
    query=lambda ticks: compute_intraday_metrics(ticks, null_safe=False),
)


def _aggregate_hourly_prices(partials: DataFrame) -> DataFrame:
    minute_bars = merge_partial_bars(partials, "bar_start", turnover=F.sum).withColumn(
        "active_minutes", lit(1)
    )
    hourly_bars = merge_partial_bars(
        minute_bars,
        floor_time("bar_start", HOUR).alias("hour_start"),
        turnover=F.sum,
        active_minutes=F.sum,
    )
    price_columns = [f"{name}_price" for name in ("open", "high", "low", "close")]
    vwap = try_divide("turnover", "volume").alias("vwap")
    return finish_bars(hourly_bars).select(
        "symbol",
        "hour_start",
        *price_columns,
        "tick_count",
        "active_minutes",
        "volume",
        vwap,
    )


HOURLY_PRICES = Grouped(
    name="hourly_prices",
    source="minute_bars",
    key=["symbol", "hour_start"],
    group_by=["symbol", "hour_start"],
    prepare=lambda bars: bars.withColumn("hour_start", floor_time("bar_start", HOUR)),
    query=_aggregate_hourly_prices,
)


def _aggregate_symbol_activity(ticks: DataFrame) -> DataFrame:
    return (
        ticks.filter(all_present("symbol"))
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            count("last_qty").alias("sized_ticks"),
            total_volume().alias("volume"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def _merge_symbol_activity(partials: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("tick_count", "sized_ticks", "volume")]
    return partials.groupBy("symbol").agg(
        *sums, F.max("last_event_time").alias("last_event_time")
    )


SYMBOL_ACTIVITY = Summarized(
    name="symbol_activity",
    source="ticker",
    key=["symbol"],
    query=_aggregate_symbol_activity,
    fold=_merge_symbol_activity,
)

# A KLL sketch of this size retains about 3,000 prices and has a rank error of about 0.3%.
_SKETCH_SIZE = 1024
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _build_price_sketches(ticks: DataFrame) -> DataFrame:
    return (
        ticks.filter(all_present("symbol", "last_price"))
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            F.min("last_price").alias("min_price"),
            F.max("last_price").alias("max_price"),
            kll_sketch_agg_double("last_price", _SKETCH_SIZE).alias("sketch"),
        )
    )


def _merge_price_sketches(partials: DataFrame) -> DataFrame:
    return partials.groupBy("symbol").agg(
        F.sum("tick_count").alias("tick_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )


def _extract_quantiles(sketches: DataFrame) -> DataFrame:
    # Sketches ignore NaN, so they can be empty, and querying an empty sketch raises an error.
    sketch = when(kll_sketch_get_n_double("sketch") > 0, col("sketch"))
    quantiles = {
        name: kll_sketch_get_quantile_double(sketch, lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


PRICE_QUANTILES = Summarized(
    name="price_quantiles",
    source="ticker",
    key=["symbol"],
    query=_build_price_sketches,
    fold=_merge_price_sketches,
    finish=_extract_quantiles,
)


def _aggregate_hourly_activity(ticks: DataFrame) -> DataFrame:
    turnover = coalesce(F.sum(col("last_price") * col("last_qty")), lit(0.0))
    return ticks.groupBy("symbol", "hour_start").agg(
        count("*").alias("tick_count"), turnover.alias("turnover")
    )


def _aggregate_daily_activity(hours: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("tick_count", "turnover")]
    return hours.groupBy("symbol", "event_date").agg(
        count("*").alias("active_hours"), *sums
    )


def _aggregate_sector_activity(days: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("active_hours", "tick_count", "turnover")
    ]
    return days.groupBy("sector", "event_date").agg(
        count("*").alias("symbol_count"), *sums
    )


SECTOR_ACTIVITY_CHAIN = (
    Latest(
        name="unique_ticks",
        source="ticker",
        key=TICK_KEY,
        order=["snapshot_id", "tick_id"],
        query=lambda ticks: ticks.select(
            *TICK_KEY, "last_price", "last_qty", "snapshot_id", "tick_id"
        ),
        bucketed=True,
    ),
    Grouped(
        name="hourly_activity",
        source="unique_ticks",
        key=["symbol", "hour_start"],
        group_by=["symbol", "hour_start"],
        prepare=lambda ticks: ticks.withColumn(
            "hour_start", floor_time("event_time", HOUR)
        ),
        query=_aggregate_hourly_activity,
    ),
    Grouped(
        name="daily_activity",
        source="hourly_activity",
        key=["symbol", "event_date"],
        group_by=["symbol", "event_date"],
        prepare=lambda hours: hours.withColumn("event_date", utc_date("hour_start")),
        query=_aggregate_daily_activity,
    ),
    StarJoin(
        name="listed_activity",
        fact="daily_activity",
        key=["symbol", "event_date"],
        dimensions=[Dimension("symbols_meta", "symbol", "symbol", "inner", ["sector"])],
        bucketed=False,
    ),
    Grouped(
        name="sector_activity",
        source="listed_activity",
        key=["sector", "event_date"],
        group_by=["sector", "event_date"],
        query=_aggregate_sector_activity,
    ),
)
