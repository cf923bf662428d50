"""Movers: liquid trading pairs with a large 24-hour price change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from freshet.operators.ranking import top_k

# A mover must strictly exceed both thresholds.
MIN_CHANGE_PCT = 3.0
MIN_QUOTE_VOLUME = 1e7

RANKING_SIZE = 50
RANKING_ORDER = ("abs(price_change_pct) DESC", "symbol")
MOVER_COLUMNS = (
    "symbol",
    "last_price",
    "price_change_pct",
    "high_24h",
    "low_24h",
    "range_24h",
    "range_pct",
    "volume_usdt_m",
    "num_trades_24h",
    "event_time",
)


def is_mover(
    min_change_pct: float = MIN_CHANGE_PCT, min_quote_volume: float = MIN_QUOTE_VOLUME
) -> Column:
    """Check whether a tick exceeds both thresholds; null if missing values leave the result unknown."""
    return (F.abs("price_change_pct") > min_change_pct) & (
        col("quote_volume_24h") > min_quote_volume
    )


def with_mover_metrics(ticks: DataFrame) -> DataFrame:
    """Add the 24-hour price range, that range as a percentage of the low, and the quote volume in millions."""
    price_range = col("high_24h") - col("low_24h")
    return ticks.withColumns(
        {
            "range_24h": F.round(price_range, 4),
            "range_pct": F.round(try_divide(price_range, "low_24h") * 100, 2),
            "volume_usdt_m": F.round(col("quote_volume_24h") / 1e6, 2),
        }
    )


def rank_movers(latest_ticks: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` movers by absolute percentage price change.

    Pass every symbol's latest tick, unfiltered: a symbol that is no longer a mover must not be ranked by a
    stale tick, and the symbol at rank ``k + 1`` must be available to replace it.
    """
    return top_k(latest_ticks.filter(is_mover()), RANKING_ORDER, k)


def compare_rankings(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Full outer join two rankings on symbol, returning both ranks and the ``movement`` from old to new."""
    before = old_ranking.selectExpr(
        "symbol", "rank_no AS cold_rank", "price_change_pct AS cold_pct"
    )
    after = new_ranking.selectExpr(
        "symbol", "rank_no AS fresh_rank", "price_change_pct AS fresh_pct"
    )
    old_rank = col("cold_rank")
    new_rank = col("fresh_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return before.join(after, "symbol", "full").select(
        "symbol",
        "cold_rank",
        "fresh_rank",
        "cold_pct",
        "fresh_pct",
        movement.alias("movement"),
    )
