"""Find the frequent items (heavy hitters) of an unbounded stream using a bounded-size sketch.

This is the mergeable form of the Misra-Gries summary; see Agarwal et al., "Mergeable Summaries", 2012.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from freshet.operators.ranking import top_k


def build_frequency_sketch(weighted_items: DataFrame, capacity: int) -> DataFrame:
    """Reduce ``(item, weight)`` rows, which may include earlier sketches, to at most ``capacity`` rows.

    After any number of merges, an item's weight never exceeds its true count and underestimates it by
    at most the total count divided by ``capacity + 1``.
    """
    counts = weighted_items.groupBy("item").agg(F.sum("weight").alias("weight"))
    top_items = top_k(counts, ["weight DESC", "item"], capacity + 1)
    decrement = F.max(when(col("rank_no") > capacity, col("weight")).otherwise(0)).over(
        Window.partitionBy()
    )
    return top_items.select("item", (col("weight") - decrement).alias("weight")).filter(
        "weight > 0"
    )


def find_frequent_items(
    sketch: DataFrame, capacity: int, total_count: int, min_support: float
) -> DataFrame:
    """Return all items reaching ``min_support`` of ``total_count``. False positives are within the sketch's error."""
    return sketch.filter(
        col("weight") >= total_count * (min_support - 1 / (capacity + 1))
    )
