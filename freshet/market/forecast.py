"""Forecast which symbols will be movers an hour from now."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    log,
    nanvl,
    struct,
    tanh,
    when,
)

from freshet.functions.clock import HOUR, floor_time, shift_time
from freshet.market.movers import MIN_CHANGE_PCT, MIN_QUOTE_VOLUME, is_mover
from freshet.market.ticks import TICK_KEY
from freshet.operators.keys import all_present, latest_per_key
from freshet.scratch import materialize

_REGULARIZATION = 0.001


def build_hourly_examples(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per symbol and hour, labelled with ``next_is_mover`` if the next hour also has ticks."""
    ticks_with_hour = ticks.filter(all_present(*TICK_KEY)).withColumn(
        "hour_start", floor_time("event_time", HOUR)
    )
    hourly_ticks = latest_per_key(
        ticks_with_hour, ["symbol", "hour_start"], ["event_time", "tick_id"]
    ).select(
        "symbol",
        "hour_start",
        "price_change_pct",
        "quote_volume_24h",
        coalesce(is_mover(), lit(False)).alias("is_mover"),
    )
    # Only one row per symbol and hour remains, so heavily traded symbols do not skew the window partitions.
    next_row = lead(struct("hour_start", "is_mover")).over(
        Window.partitionBy("symbol").orderBy("hour_start")
    )
    is_next_hour = next_row["hour_start"] == shift_time("hour_start", HOUR)
    return hourly_ticks.withColumn(
        "next_is_mover", when(is_next_hour, next_row["is_mover"])
    )


def train(examples: DataFrame) -> Column:
    """Fit a logistic regression to labelled examples and return its probability as a column expression."""
    example_count, mover_count = examples.agg(
        count("*"), count_if("next_is_mover")
    ).first()
    if mover_count in (0, example_count):
        return col("is_mover").cast("double")
    features = _feature_columns()
    training_data = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("next_is_mover").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=30, tol=1e-4).fit(
        training_data
    )
    logit = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-logit))


def backtest(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours whose label was known by ``cutoff``, and return predictions and labels from then on."""
    examples = materialize(
        build_hourly_examples(ticks).filter(all_present("next_is_mover")), "examples"
    )
    probability = train(examples.filter(col("hour_start") <= cutoff - 2 * HOUR))
    return examples.filter(col("hour_start") >= cutoff).select(
        "symbol",
        "hour_start",
        "is_mover",
        "next_is_mover",
        probability.alias("probability"),
    )


def _feature_columns() -> list[Column]:
    """Build sigmoid features of the margin over each threshold, plus their interaction, at fine and coarse scales."""
    change_margin = coalesce(
        nanvl(F.abs("price_change_pct") / MIN_CHANGE_PCT - 1, lit(0.0)), lit(0.0)
    )
    volume_margin = coalesce(
        nanvl(log(col("quote_volume_24h") / MIN_QUOTE_VOLUME), lit(0.0)), lit(0.0)
    )
    features = []
    for scale in (0.2, 1.0):
        change_score, volume_score = (
            (1 + tanh(margin / scale)) / 2 for margin in (change_margin, volume_margin)
        )
        features += [change_score, volume_score, change_score * volume_score]
    return features
