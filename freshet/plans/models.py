"""Model kinds. Each kind declares the shape of a query, which determines its incremental merge strategy.

A query is a deterministic function that takes one DataFrame per input and returns a DataFrame.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, unix_date

from freshet.functions.clock import within_days
from freshet.operators import merge
from freshet.operators.joins import MATCHED, Dimension, Fact, left_enrich
from freshet.operators.keys import all_present, forget_partitioning, latest_per_key
from freshet.operators.layers import Layers
from freshet.operators.merge import Transform
from freshet.operators.ranking import parse_sort_order
from freshet.plans.limits import Limits
from freshet.sources.snapshots import CompactionPolicy
from freshet.sources.versioned import SNAPSHOT_ID

Query = Callable[..., DataFrame]

# Strategy names as they appear in run records.
APPEND_ONLY = "APPEND_ONLY"
DIMENSION_JOIN = "DIMENSION_JOIN"
DIMENSION_CHANGE = "DIMENSION_CHANGE"
GROUP_AGGREGATE = "GROUP_AGGREGATE"
FORCE_FULL = "FORCE_FULL"
ROW_BASED = "ROW_BASED"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, kw_only=True)
class Model(ABC):
    """A named query over sources and other models.

    Attributes:
        key: the columns that uniquely identify a result row, if any.
        version: change this whenever the query changes so that stored results are rebuilt.
        check_key: reject the commit if the result has duplicate keys.
        bucketed: hash-bucket the stored result by its non-null key. Merges then avoid shuffling it, and a
            refresh writes only deltas until ``compaction`` is due. Intended for large results.
    """

    merges_by_key: ClassVar[bool] = False

    name: str
    key: Sequence[str] = ()
    limits: Limits = Limits()
    version: str = ""
    check_key: bool = False
    bucketed: bool = False
    compaction: CompactionPolicy = CompactionPolicy()

    def __post_init__(self) -> None:
        if (self.merges_by_key or self.bucketed or self.check_key) and not self.key:
            raise ValueError(f"model {self.name} needs a key")

    @property
    @abstractmethod
    def inputs(self) -> Sequence[str]:
        """Names of the upstream sources and models, in the order the methods below expect them."""

    @abstractmethod
    def build(self, *inputs: DataFrame) -> DataFrame:
        """Compute the rows to store from the full inputs."""

    def merge(self, stored_df: DataFrame, *inputs: Layers) -> Layers | None:
        """Merge input changes into the stored rows, or return ``None`` if they cannot be merged incrementally."""
        return None

    def serve(self, stored_df: DataFrame, *inputs: Layers) -> Layers:
        """Compute the up-to-date result at read time, without writing anything."""
        merged = self.merge(stored_df, *inputs) or Layers.rebuilt(
            stored_df, self.build(*[layers.current for layers in inputs])
        )
        return merged.map(self.present, keeps_keys=True)

    @property
    def helpers(self) -> Sequence[Model]:
        """Auxiliary models that are stored and refreshed before this one."""
        return ()

    def strategy(self, *inputs: Layers) -> str:
        """Return the merge strategy name to record for these changes."""
        return (
            APPEND_ONLY if all(layers.only_appends for layers in inputs) else ROW_BASED
        )

    def is_listed(self) -> Column:
        """Return a predicate matching the stored rows that are part of the result."""
        return lit(True)

    def present(self, stored_df: DataFrame) -> DataFrame:
        """Apply the row-wise transformation from stored rows to the model's output."""
        return stored_df

    def evaluate(self, *inputs: DataFrame) -> DataFrame:
        """Compute the model's output from the full inputs."""
        return self.present(self.build(*inputs))

    @property
    def join_count(self) -> int:
        """The number of joins counted toward the circuit breaker's limit."""
        return len(self.inputs) - 1

    def deciding_change(self, change_pcts: Sequence[float]) -> float:
        """Return the input change rate that the circuit breaker compares with its limit."""
        return max(change_pcts)


@dataclass(frozen=True, kw_only=True)
class Recomputed(Model):
    """An arbitrary query, such as a global aggregate, served from storage and recomputed when an input changes."""

    reads: Sequence[str]
    query: Query

    @property
    def inputs(self) -> Sequence[str]:
        return self.reads

    def build(self, *inputs: DataFrame) -> DataFrame:
        return self.query(*inputs)


@dataclass(frozen=True, kw_only=True)
class _SingleSource(Model):
    source: str
    query: Transform = _identity

    @property
    def inputs(self) -> Sequence[str]:
        return [self.source]

    def build(self, source: DataFrame) -> DataFrame:
        return self.query(source)


@dataclass(frozen=True, kw_only=True)
class RowWise(_SingleSource):
    """Filters and projections. To merge updates and deletes, ``key`` must be the source key, preserved by the query."""

    def merge(self, stored_df: DataFrame, source: Layers) -> Layers | None:
        if source.only_appends:
            return merge.merge_append_only(stored_df, source.hot, self.query)
        if not self.key:
            return None
        return merge.merge_keyed_rows(
            stored_df, source, self.key, self.query, null_safe=not self.bucketed
        )


@dataclass(frozen=True, kw_only=True)
class Latest(_SingleSource):
    """A row-wise query deduplicated by non-null ``key``, keeping the row with the greatest ``order``."""

    merges_by_key = True

    order: Sequence[str]

    def build(self, source: DataFrame) -> DataFrame:
        return latest_per_key(self._candidates(source), self.key, self.order)

    def merge(self, stored_df: DataFrame, source: Layers) -> Layers | None:
        if not source.only_appends:
            return None
        return merge.merge_latest(
            stored_df, self._candidates(source.hot), self.key, self.order, self.bucketed
        )

    def strategy(self, source: Layers) -> str:
        return ROW_BASED

    def _candidates(self, rows: DataFrame) -> DataFrame:
        return self.query(rows).filter(all_present(*self.key))


@dataclass(frozen=True, kw_only=True)
class TopK(_SingleSource):
    """The top ``k`` rows of a row-wise query, sorted by ``order``, which must not have ties."""

    order: Sequence[str]
    k: int

    def build(self, source: DataFrame) -> DataFrame:
        return self.query(source).orderBy(*parse_sort_order(self.order)).limit(self.k)

    def merge(self, stored_df: DataFrame, source: Layers) -> Layers | None:
        if not source.only_appends:
            return None
        return merge.merge_top_k(stored_df, self.query(source.hot), self.order, self.k)


@dataclass(frozen=True, kw_only=True)
class Summarized(_SingleSource):
    """One aggregate per ``key``, updated incrementally without rescanning history.

    ``query`` computes partial aggregates from source rows, ``fold`` combines them into one per key, and ``finish``
    converts each aggregate to its final output.
    """

    merges_by_key = True

    fold: Transform
    finish: Transform = _identity

    def merge(self, stored_df: DataFrame, source: Layers) -> Layers | None:
        if not source.only_appends:
            return None
        return merge.merge_summaries(
            stored_df, self.query(source.hot), self.key, self.fold
        )

    def strategy(self, source: Layers) -> str:
        return GROUP_AGGREGATE

    def present(self, stored_df: DataFrame) -> DataFrame:
        return self.finish(stored_df)


@dataclass(frozen=True, kw_only=True)
class Totals(_SingleSource):
    """Additive aggregates per ``key``: a row count in the ``count`` column and any non-null integer or decimal sums."""

    merges_by_key = True

    count: str

    def merge(self, stored_df: DataFrame, source: Layers) -> Layers:
        return merge.merge_totals(stored_df, source, self.key, self.query, self.count)

    def strategy(self, source: Layers) -> str:
        return GROUP_AGGREGATE


@dataclass(frozen=True, kw_only=True)
class Grouped(_SingleSource):
    """Any aggregate, window, ranking or join that operates within ``group_by`` groups and preserves those columns.

    Attributes:
        also_reads: additional query inputs with the same grouping columns.
        prepare: a row-wise transform applied to every input before the query, used to derive grouping columns.
        day_of: maps each grouping column that is the non-null UTC date of a timestamp to that timestamp column,
            so that only the affected days are scanned.
    """

    group_by: Sequence[str]
    also_reads: Sequence[str] = ()
    prepare: Transform = _identity
    day_of: Mapping[str, str] = field(default_factory=dict)

    @property
    def inputs(self) -> Sequence[str]:
        return [self.source, *self.also_reads]

    def build(self, *sources: DataFrame) -> DataFrame:
        return self.query(*map(self.prepare, sources))

    def merge(self, stored_df: DataFrame, *sources: Layers) -> Layers:
        prepared = [
            source.map(self.prepare, keeps_keys=self.prepare is _identity)
            for source in sources
        ]
        affected_groups, current_dfs = merge.find_affected_groups(
            prepared, self.group_by
        ), [source.current for source in prepared]
        for date_col, time_col in self.day_of.items():
            days = [
                row[0]
                for row in affected_groups.select(unix_date(date_col))
                .distinct()
                .collect()
            ]
            current_dfs = [df.filter(within_days(time_col, days)) for df in current_dfs]
        return merge.merge_groups(stored_df, affected_groups, current_dfs, self.query)

    def strategy(self, *sources: Layers) -> str:
        return GROUP_AGGREGATE


@dataclass(frozen=True, kw_only=True)
class StarJoin(Model):
    """A fact table joined to its dimensions as declared, followed by a row-wise ``query``.

    Attributes:
        fact_columns: the fact columns to select, including foreign keys. Defaults to all columns.
        tiebreak: columns used to deduplicate an append-only fact table by ``key``. The row from the latest snapshot
            is kept, with ties broken by the greatest values in these columns. Rows with a null key are dropped.
    """

    merges_by_key = True

    fact: str
    dimensions: Sequence[Dimension]
    query: Query = _identity
    fact_columns: Sequence[str] = ("*",)
    tiebreak: Sequence[str] = ()
    bucketed: bool = True

    @property
    def inputs(self) -> Sequence[str]:
        return [
            self.fact,
            *dict.fromkeys(dimension.table for dimension in self.dimensions),
        ]

    @property
    def join_count(self) -> int:
        return len(self.dimensions)

    def build(self, fact: DataFrame, *dims: DataFrame) -> DataFrame:
        return self._enrich(self._facts(fact), *dims)

    def merge(self, stored_df: DataFrame, fact: Layers, *dims: Layers) -> Layers | None:
        return self._merge_by(self._enrich, stored_df, fact, *dims)

    def strategy(self, fact: Layers, *dims: Layers) -> str:
        return DIMENSION_CHANGE if any(dim.changed for dim in dims) else DIMENSION_JOIN

    def is_listed(self) -> Column:
        return col(MATCHED)

    def present(self, stored_df: DataFrame) -> DataFrame:
        return self.query(stored_df.filter(MATCHED).drop(MATCHED))

    def _merge_by(
        self,
        rebuild: Query,
        stored_df: DataFrame,
        fact: Layers,
        *dims: Layers,
        may_write: bool = False,
    ) -> Layers | None:
        if self.tiebreak and not fact.only_appends:
            return None
        facts = fact.map(self._facts, keeps_keys=True)
        dims_by_name = dict(zip(self.inputs[1:], dims))
        return merge.merge_star(
            stored_df,
            facts,
            self.key,
            self.dimensions,
            dims_by_name,
            rebuild,
            may_write,
        )

    def _facts(self, rows: DataFrame) -> DataFrame:
        rows = rows.filter(all_present(*self.key))
        if self.tiebreak:
            rows = latest_per_key(rows, self.key, [SNAPSHOT_ID, *self.tiebreak])
        return rows.select(*self.fact_columns)

    def _enrich(self, facts: DataFrame, *dims: DataFrame) -> DataFrame:
        return left_enrich(facts, self.dimensions, dict(zip(self.inputs[1:], dims)))


@dataclass(frozen=True, kw_only=True)
class StarQuery(StarJoin):
    """A star join whose ``query`` performs the declared joins, returning at most one row per fact with its key."""

    def evaluate(self, fact: DataFrame, *dims: DataFrame) -> DataFrame:
        return self._join(self._facts(fact), *dims)

    def merge(self, stored_df: DataFrame, *inputs: Layers) -> Layers | None:
        """Update the stored (fact, result) pairs, materializing the affected facts so they are computed only once."""
        return self._merge_by(self._enrich, stored_df, *inputs, may_write=True)

    def serve(self, stored_df: DataFrame, *inputs: Layers) -> Layers:
        """Run the query directly on the affected facts, since readers only need the result columns."""
        merged = self._merge_by(self._join, stored_df, *inputs)
        if merged is None:
            return Layers.rebuilt(
                self.present(stored_df),
                self.evaluate(*[layers.current for layers in inputs]),
            )
        return merged.map(self.present, keeps_keys=True).with_hot(lambda: merged.hot)

    def present(self, stored_df: DataFrame) -> DataFrame:
        names = stored_df.schema["_result"].dataType.names
        return stored_df.filter(MATCHED).select(
            *[name if name in self.key else f"_result.`{name}`" for name in names]
        )

    def _enrich(self, facts: DataFrame, *dims: DataFrame) -> DataFrame:
        results = self._join(facts, *dims).select(
            *self.key, struct("*").alias("_result")
        )
        return facts.join(results, list(self.key), "left").withColumn(
            MATCHED, all_present("_result")
        )

    def _join(self, facts: DataFrame, *dims: DataFrame) -> DataFrame:
        return self.query(facts, *map(forget_partitioning, dims))


@dataclass(frozen=True, kw_only=True)
class StarAggregate(Model):
    """A ``query`` that joins a fact table to dimensions and then aggregates by ``key``.

    ``members`` is a narrow star join, stored as a helper model, that maps each fact row to its group. Its changes
    identify the groups affected by a fact or dimension change, and only those groups are recomputed.
    """

    merges_by_key = True

    members: StarJoin
    query: Query

    @property
    def helpers(self) -> Sequence[Model]:
        return [self.members]

    @property
    def inputs(self) -> Sequence[str]:
        return [self.members.name, *self.members.inputs[1:]]

    def build(self, members: DataFrame, *dims: DataFrame) -> DataFrame:
        facts = members.drop(
            *[
                column
                for dimension in self.members.dimensions
                for column in dimension.columns
            ]
        )
        return self.query(facts, *map(forget_partitioning, dims))

    def merge(self, stored_df: DataFrame, members: Layers, *dims: Layers) -> Layers:
        if not members.changed:
            return Layers.unchanged(stored_df)
        affected_groups = merge.find_affected_groups([members], self.key)
        dim_dfs = [dim.current for dim in dims]
        return merge.merge_groups(
            stored_df,
            affected_groups,
            [members.current],
            lambda rows: self.build(rows, *dim_dfs),
        )

    def strategy(self, *inputs: Layers) -> str:
        return GROUP_AGGREGATE


@dataclass(frozen=True, kw_only=True)
class FactJoin(Model):
    """A ``query`` that inner-joins two fact tables and preserves both of their keys."""

    left: Fact
    right: Fact
    query: Query

    @property
    def inputs(self) -> Sequence[str]:
        return [self.left.table, self.right.table]

    def build(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self.query(forget_partitioning(left), forget_partitioning(right))

    def merge(self, stored_df: DataFrame, left: Layers, right: Layers) -> Layers:
        return merge.merge_fact_fact(
            stored_df, (self.left, self.right), left, right, self.build
        )

    def deciding_change(self, change_pcts: Sequence[float]) -> float:
        """Return the lower change rate, since merging is worthwhile as long as one side has few changes."""
        return min(change_pcts)
