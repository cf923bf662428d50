"""Join fact tables to their dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from freshet.operators.keys import (
    all_present,
    forget_partitioning,
    join_on_key,
    union_all,
)
from freshet.operators.ordered import SlicedWindow, running_max

MATCHED = "_matched"


@dataclass(frozen=True)
class Dimension:
    """Join specification for a dimension table with at most one row per ``key``.

    Attributes:
        table: name of the dimension table.
        foreign_key: join column in the fact table.
        key: join column in the dimension table.
        join: ``inner`` drops unmatched facts; ``left`` keeps them with nulls.
        columns: dimension columns to add to each fact.
    """

    table: str
    foreign_key: str
    key: str
    join: str = "inner"
    columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.join not in ("inner", "left"):
            raise ValueError(
                f"dimension {self.table}: join must be 'inner' or 'left', not {self.join!r}"
            )

    def by_foreign_key(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the key, renamed to ``foreign_key``, and ``columns`` from dimension rows with a non-null key."""
        lookup = df.filter(all_present(self.key)).select(
            col(self.key).alias(self.foreign_key), *columns
        )
        return forget_partitioning(lookup)


@dataclass(frozen=True)
class Fact:
    """One side of a fact-to-fact join: its table name, row ``key`` and join columns (``on``)."""

    table: str
    key: Sequence[str]
    on: Sequence[str]


def left_enrich(
    facts: DataFrame, dimensions: Sequence[Dimension], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join facts to their dimensions, adding a ``MATCHED`` flag that is true if all inner dimensions matched."""
    match_flags = []
    for dimension in dimensions:
        lookup = dimension.by_foreign_key(tables[dimension.table], *dimension.columns)
        if dimension.join == "inner":
            match_flags.append(f"_found_{len(match_flags)}")
            lookup = lookup.withColumn(match_flags[-1], lit(True))
        facts = join_on_key(
            facts, lookup, [dimension.foreign_key], "left", null_safe=False
        )
    return facts.withColumn(
        MATCHED, all_present(*match_flags) if match_flags else lit(True)
    ).drop(*match_flags)


def star_join(
    facts: DataFrame, dimensions: Sequence[Dimension], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join facts to each dimension using its declared join type. Null foreign keys never match."""
    return left_enrich(facts, dimensions, tables).filter(MATCHED).drop(MATCHED)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: Sequence[str], time_col: str, into: str
) -> DataFrame:
    """Add the latest version of each row's key at or before the row's ``time_col``, as the struct column ``into``.

    Versions are forward-filled in one sorted pass, which avoids joining each row to every version of its key.
    """
    value_cols = [name for name in versions.columns if name not in key]
    changes = versions.filter(all_present(*key, time_col)).select(
        *key,
        time_col,
        lit(False).alias("_is_row"),
        struct(*value_cols).alias("_version"),
    )
    timeline = union_all(
        [df.withColumn("_is_row", lit(True)), changes], fill_missing=True
    )
    # Salt with a hash so rows with the same key and time can be split across slices.
    timeline = timeline.withColumn("_spread", xxhash64(*df.columns))
    latest_version = running_max(when(~col("_is_row"), struct(time_col, "_version")))
    filled = (
        SlicedWindow.of(timeline, key, [time_col, "_is_row", "_spread"])
        .running(_newest=latest_version)
        .rows
    )
    return filled.filter("_is_row").select(
        *df.columns, col("_newest._version").alias(into)
    )
