"""Represent a table as its contents at the last refresh (cold) and the changes since then (hot)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from freshet.operators import keys

COLD = "cold"
HOT = "hot"

DataFrameFactory = Callable[[], DataFrame]


class Layers:
    """The rows of a source or model, split into kept, hot and retracted rows relative to a checkpoint.

    Merge operators take and return layers, so models can be chained. Most callers need only one or two
    parts, so each is passed as a factory and its plan is built lazily.

    Attributes:
        changed: whether the table may have changed.
        only_appends: whether all cold rows are known to still be valid.
    """

    def __init__(
        self,
        kept: DataFrameFactory,
        hot: DataFrameFactory | None = None,
        retracted: DataFrameFactory | None = None,
        stale_keys: DataFrame | None = None,
        current: DataFrameFactory | None = None,
    ) -> None:
        """``stale_keys`` and ``current`` are optional optimizations; by default they derive from the other parts."""
        self.changed = hot is not None
        self.only_appends = retracted is None
        self._kept = kept
        self._hot = hot
        self._retracted = retracted
        self._current = current
        self._stale_keys = stale_keys

    @classmethod
    def unchanged(cls, cold: DataFrame) -> Layers:
        """Create layers for a table with no changes."""
        return cls(kept=lambda: cold)

    @classmethod
    def appended(cls, cold: DataFrame, hot: DataFrame) -> Layers:
        """Create layers for an append-only change."""
        return cls(kept=lambda: cold, hot=lambda: hot)

    @classmethod
    def replaced(
        cls,
        cold: DataFrame,
        hot: DataFrame,
        stale_keys: DataFrame,
        null_safe: bool = True,
    ) -> Layers:
        """Replace rows matching ``stale_keys`` with ``hot``. A stale key without a hot row is a delete."""
        if not null_safe:
            # Spark infers this filter only for the semi join, which would stop the two joins from reusing the keys.
            stale_keys = stale_keys.filter(keys.all_present(*stale_keys.columns))
        return cls(
            kept=lambda: keys.anti_join_keys(cold, stale_keys, null_safe),
            hot=lambda: hot,
            retracted=lambda: keys.semi_join_keys(cold, stale_keys, null_safe),
            stale_keys=stale_keys,
        )

    @classmethod
    def rebuilt(cls, cold: DataFrame, current: DataFrame) -> Layers:
        """Create layers for a full refresh: all cold rows are retracted and all current rows are hot."""
        return cls(
            kept=lambda: current.filter("false"),
            hot=lambda: current,
            retracted=lambda: cold,
        )

    @classmethod
    def between(cls, cold: DataFrame, current: DataFrame) -> Layers:
        """Create layers by diffing two full snapshots."""
        cold = keys.forget_partitioning(cold)
        return cls(
            kept=lambda: cold.intersectAll(current),
            hot=lambda: current.exceptAll(cold),
            retracted=lambda: cold.exceptAll(current),
            current=lambda: current,
        )

    @cached_property
    def kept(self) -> DataFrame:
        """The cold rows that are still valid."""
        return self._kept()

    @cached_property
    def hot(self) -> DataFrame:
        """The new and replacement rows."""
        return self._hot() if self._hot else self.kept.filter("false")

    @cached_property
    def retracted(self) -> DataFrame:
        """The cold rows that were deleted or replaced."""
        return self._retracted() if self._retracted else self.kept.filter("false")

    @cached_property
    def current(self) -> DataFrame:
        """The current table contents: the union of kept and hot rows."""
        if self._current:
            return self._current()
        return keys.union_all([self.kept, self.hot]) if self.changed else self.kept

    def labelled(self, layer_col: str = "layer") -> DataFrame:
        """Return the current rows with a column identifying each row's layer."""
        cold = self.kept.withColumn(layer_col, lit(COLD))
        return (
            keys.union_all([cold, self.hot.withColumn(layer_col, lit(HOT))])
            if self.changed
            else cold
        )

    def touched(self, columns: Sequence[str]) -> DataFrame:
        """Return the distinct values of ``columns`` in changed rows, including both old and new values of updates."""
        return self.stale(columns).distinct()

    def stale(self, columns: Sequence[str]) -> DataFrame:
        """Like :meth:`touched`, but without deduplication, which saves a shuffle for semi and anti joins."""
        if self._stale_keys is not None and set(columns) == set(
            self._stale_keys.columns
        ):
            return self._stale_keys.select(*columns)
        changes = [self.hot] if self.only_appends else [self.hot, self.retracted]
        return keys.union_all(df.select(*columns) for df in changes)

    def stale_groups(self, columns: Sequence[str]) -> DataFrame:
        """Like :meth:`stale`, but cheaper for a subset of the stale key columns, where it may add unchanged groups."""
        if self._stale_keys is not None and set(columns) < set(
            self._stale_keys.columns
        ):
            return self._stale_keys.select(*columns)
        return self.stale(columns)

    def with_hot(self, hot: DataFrameFactory) -> Layers:
        """Return layers with the same kept and retracted rows but different hot rows, or ``self`` if unchanged."""
        return (
            Layers(self._kept, hot, self._retracted, self._stale_keys)
            if self.changed
            else self
        )

    def map(
        self, transform: Callable[[DataFrame], DataFrame], keeps_keys: bool = False
    ) -> Layers:
        """Apply a row-wise filter or projection to each part. Set ``keeps_keys`` if it preserves the stale keys."""
        return Layers(
            kept=lambda: transform(self.kept),
            hot=(lambda: transform(self.hot)) if self.changed else None,
            retracted=(
                None if self.only_appends else (lambda: transform(self.retracted))
            ),
            stale_keys=self._stale_keys if keeps_keys else None,
            current=lambda: transform(self.current),
        )
