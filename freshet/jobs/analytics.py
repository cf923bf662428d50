"""Analytics jobs that query the source tables directly."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from freshet.functions.clock import MINUTE
from freshet.lake import Lake
from freshet.market.bars import build_price_bars
from freshet.market.forecast import backtest
from freshet.market.models import LATEST_TICKS
from freshet.market.movers import MOVER_COLUMNS, with_mover_metrics, rank_movers
from freshet.market.statistics import trailing_vwap, volatility_so_far
from freshet.operators.joins import Dimension, star_join
from freshet.retail.sales import (
    SALE_COLUMNS,
    SALES,
    item_dimension,
    store_dimension,
    with_gross_margin,
)

_FORECAST_CUTOFF = datetime(2026, 3, 1, 12, tzinfo=UTC)


def current_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current movers using each symbol's latest tick in the full history."""
    latest_ticks = LATEST_TICKS.evaluate(Lake(spark, data_dir).table("ticker"))
    return with_mover_metrics(rank_movers(latest_ticks)).select(
        "rank_no", *MOVER_COLUMNS
    )


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales with store and item details by date. The id breaks ties, so one day can span many tasks."""
    sales = _join_sales_dimensions(
        Lake(spark, data_dir),
        store_dimension("city", "region"),
        item_dimension("category", "vendor"),
    )
    projected = sales.select(
        "transaction_id",
        "trans_date",
        "sale_price",
        "city",
        "region",
        "category",
        "vendor",
    )
    return projected.orderBy(asc_nulls_last("trans_date"), "transaction_id")


def sales_with_optional_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add store, item and margin to sales, using left joins so totals reconcile with point-of-sale records."""
    sales = _join_sales_dimensions(
        Lake(spark, data_dir),
        store_dimension("region", join="left"),
        item_dimension("category", "cost", join="left"),
    )
    return with_gross_margin(sales)


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute and one-hour price bars per symbol."""
    return build_price_bars(Lake(spark, data_dir).table("ticker"))


def rolling_vwap(
    spark: SparkSession, data_dir: str, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the symbol's volume-weighted average price at each tick over the trailing ``lookback`` window."""
    return trailing_vwap(Lake(spark, data_dir).table("ticker"), lookback)


def running_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's return and the running volatility of its symbol."""
    return volatility_so_far(Lake(spark, data_dir).table("ticker"))


def mover_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = _FORECAST_CUTOFF
) -> DataFrame:
    """Backtest a one-hour-ahead mover forecast: train on ticks before ``cutoff`` and score the hours after it."""
    return backtest(Lake(spark, data_dir).table("ticker"), cutoff)


def _join_sales_dimensions(lake: Lake, *dimensions: Dimension) -> DataFrame:
    tables = {
        dimension.table: lake.current(dimension.table) for dimension in dimensions
    }
    return star_join(lake.current(SALES).select(*SALE_COLUMNS), dimensions, tables)
