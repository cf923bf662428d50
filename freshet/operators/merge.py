"""Incrementally update a stored result from changes to its inputs.

Each operator handles one type of model and maintains the same invariant: the ``current`` rows of its result
equal a full recomputation of the model over the current inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from freshet.functions.quoting import quote_name, quote_identifiers
from freshet.operators.joins import Dimension, Fact
from freshet.operators.keys import (
    all_present,
    anti_join_keys,
    force_exchange_reuse,
    flag_keys,
    forget_partitioning,
    latest_per_key,
    semi_join_keys,
    union_all,
    union_by_priority,
    union_keys,
)
from freshet.operators.layers import COLD, HOT, Layers
from freshet.operators.ranking import parse_sort_order
from freshet.operators.sizing import (
    try_build_key_filter,
    broadcast_if_small,
    exceeds_broadcast_threshold,
)
from freshet.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def merge_append_only(
    stored: DataFrame, hot: DataFrame, transform: Transform
) -> Layers:
    """Incrementally apply a row-wise filter or projection to an append-only source."""
    return Layers.appended(stored, transform(hot))


def merge_keyed_rows(
    stored: DataFrame,
    source: Layers,
    key: Sequence[str],
    transform: Transform,
    null_safe: bool = True,
) -> Layers:
    """Apply upserts and deletes through a row-wise filter or projection that preserves the source's unique ``key``."""
    return Layers.replaced(stored, transform(source.hot), source.stale(key), null_safe)


def merge_summaries(
    stored: DataFrame, hot: DataFrame, key: Sequence[str], combine: Transform
) -> Layers:
    """Merge stored and hot summaries into one per key using ``combine``, without reading the source history."""
    affected_keys = broadcast_if_small(hot.select(*key), stored)
    return Layers.replaced(
        stored,
        combine(union_all([semi_join_keys(stored, affected_keys), hot])),
        affected_keys,
    )


def merge_latest(
    stored: DataFrame,
    hot: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    bucketed: bool = True,
) -> Layers:
    """Upsert the latest row per non-null key, ignoring hot rows that are not newer than the stored row.

    Stored rows only pass through semi and anti joins, which avoid shuffling a bucketed base even after appends.
    For a small result that is not ``bucketed``, it is cheaper to rank the stored and hot rows together.
    """

    def join_on_rank(
        left: DataFrame, right: DataFrame, comparison: str, how: str
    ) -> DataFrame:
        key_conditions = [
            f"{quote_name(name)} = _rival_{i}" for i, name in enumerate(key)
        ]
        rank_expr = f"struct({quote_identifiers(order_by)})"
        renamed = right.selectExpr(
            *[f"{quote_name(n)} AS _rival_{i}" for i, n in enumerate(key)],
            f"{rank_expr} AS _rank",
        )
        return left.join(
            renamed,
            expr(" AND ".join([*key_conditions, f"_rank {comparison} {rank_expr}"])),
            how,
        )

    updates = force_exchange_reuse(
        latest_per_key(hot, key, order_by).select(*stored.columns)
    )
    existing = semi_join_keys(stored, updates.select(*key), null_safe=False)
    return Layers(
        kept=lambda: join_on_rank(stored, updates, ">", "anti"),
        hot=lambda: join_on_rank(updates, existing, ">=", "anti"),
        retracted=lambda: join_on_rank(stored, updates, ">", "semi"),
        current=(
            None
            if bucketed
            else lambda: union_by_priority(
                [stored, hot.select(*stored.columns)], key, order_by
            )
        ),
    )


def merge_top_k(
    stored: DataFrame, hot: DataFrame, order_by: Sequence[str], k: int
) -> Layers:
    """Update the top ``k`` rows of an append-only source. Old rows outside the stored top ``k`` cannot re-enter."""
    top_rows = (
        Layers.appended(stored, hot)
        .labelled("_from")
        .orderBy(*parse_sort_order(order_by))
        .limit(k)
    )
    shared = force_exchange_reuse(top_rows)
    kept = shared.filter(col("_from") == COLD).drop("_from")
    return Layers(
        kept=lambda: kept,
        hot=lambda: shared.filter(col("_from") == HOT).drop("_from"),
        retracted=lambda: stored.exceptAll(kept),
        current=lambda: top_rows.drop("_from"),
    )


def merge_totals(
    stored: DataFrame,
    source: Layers,
    key: Sequence[str],
    aggregate: Transform,
    count_col: str,
) -> Layers:
    """Update non-null counts and exact sums per group by adding hot rows and subtracting retracted rows.

    ``aggregate`` must group rows by ``key`` and return the row count in ``count_col``.
    """
    measures = [field for field in stored.schema if field.name not in key]
    deltas = [aggregate(source.hot)]
    if not source.only_appends:
        deltas.append(
            aggregate(source.retracted).withColumns(
                {field.name: -col(field.name) for field in measures}
            )
        )
    summed = (
        Layers.appended(stored, union_all(deltas))
        .labelled("_from")
        .groupBy(*key)
        .agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ],
            bool_or(col("_from") == HOT).alias("_touched"),
        )
    )
    totals = force_exchange_reuse(summed)
    affected_keys = totals.filter("_touched").select(*key)
    non_empty_groups = totals.filter(col(count_col) > 0)
    return Layers(
        kept=lambda: anti_join_keys(stored, affected_keys),
        hot=lambda: non_empty_groups.filter("_touched").drop("_touched"),
        retracted=lambda: semi_join_keys(stored, affected_keys),
        stale_keys=affected_keys,
        current=lambda: non_empty_groups.drop("_touched"),
    )


def find_affected_groups(sources: Sequence[Layers], key: Sequence[str]) -> DataFrame:
    """Return the keys of groups that changed in any source. A row that moves between groups affects both."""
    return union_keys(source.stale_groups(key) for source in sources if source.changed)


def merge_groups(
    stored: DataFrame,
    affected_keys: DataFrame,
    sources: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
) -> Layers:
    """Recompute a per-group aggregate, window, ranking or join for ``affected_keys`` from the current ``sources``.

    Groups with no remaining rows are deleted.
    """
    affected_keys = broadcast_if_small(affected_keys, sources[0])
    return Layers.replaced(
        stored,
        transform(*[semi_join_keys(df, affected_keys) for df in sources]),
        affected_keys,
    )


def find_affected_facts(
    facts: DataFrame, dimensions: Mapping[str, Dimension], tables: Mapping[str, Layers]
) -> DataFrame:
    """Return each fact that references an inserted, updated or deleted dimension row, exactly once.

    Each name in ``dimensions`` becomes a boolean column indicating whether that dimension affected the fact.
    """
    flagged = facts
    for flag_col, dimension in dimensions.items():
        changed_keys = dimension.by_foreign_key(
            tables[dimension.table].touched([dimension.key])
        )
        flagged = flag_keys(flagged, broadcast_if_small(changed_keys, facts), flag_col)
    return flagged.filter(" OR ".join(dimensions))


def _build_affected_facts_filter(
    facts: DataFrame, dimensions: Sequence[Dimension], tables: Mapping[str, Layers]
) -> tuple[DataFrame, Column]:
    """Return all facts and a predicate that selects those referencing a changed dimension row."""
    changed_keys = [
        dimension.by_foreign_key(tables[dimension.table].stale([dimension.key]))
        for dimension in dimensions
    ]
    if (is_affected := try_build_key_filter(changed_keys)) is not None:
        return facts, is_affected
    flagged = facts
    flag_cols = [f"_via_{i}" for i in range(len(changed_keys))]
    for keys, flag_col in zip(changed_keys, flag_cols):
        flagged = flag_keys(
            flagged,
            broadcast_if_small(forget_partitioning(keys.distinct()), facts),
            flag_col,
            False,
        )
    return flagged, expr(" OR ".join(flag_cols))


def merge_star(
    stored: DataFrame,
    facts: Layers,
    key: Sequence[str],
    dimensions: Sequence[Dimension],
    tables: Mapping[str, Layers],
    enrich: Callable[..., DataFrame],
    allow_materialize: bool = False,
) -> Layers:
    """Incrementally update a star join whose facts and dimensions may change at the same time.

    ``stored`` has one row per fact with the original fact columns, including facts that an inner join would
    drop. Dimension changes can therefore be applied from the stored rows without rereading cold facts.
    ``enrich`` builds these rows from facts and the current ``tables``. ``key`` must be unique and non-null.

    Stored rows are filtered on their own foreign keys, so the kept, rebuilt and retracted rows take one scan each.
    With ``allow_materialize``, the retracted rows and the facts to rebuild are materialized on first use. One scan
    of ``stored`` then serves both, regardless of how many jobs and joins use them.
    """
    changed_dimensions = [
        dimension for dimension in dimensions if tables[dimension.table].changed
    ]
    if not (changed_dimensions or facts.changed):
        return Layers.unchanged(stored)

    def enrich_facts(df: DataFrame) -> DataFrame:
        large_tables = [
            name
            for name, table in tables.items()
            if exceeds_broadcast_threshold(table.kept)
        ]
        df = force_exchange_reuse(df) if large_tables else df
        lookups = {name: table.current for name, table in tables.items()}
        if allow_materialize:
            df = materialize(df, "due")
        for name in large_tables:
            joins = [dimension for dimension in dimensions if dimension.table == name]
            if len(joins) == 1:
                lookups[name] = _prefilter_by_join_keys(
                    lookups[name], [joins[0].key], df, [joins[0].foreign_key]
                )
        return enrich(df, *lookups.values())

    replaced_keys = facts.stale(key).filter(all_present(*key))
    if not changed_dimensions:
        return Layers.replaced(
            stored, enrich_facts(facts.hot), replaced_keys, null_safe=False
        )

    candidates, is_affected = _build_affected_facts_filter(
        stored, changed_dimensions, tables
    )

    @cache
    def build_retracted() -> DataFrame:
        flagged = flag_keys(
            candidates, replaced_keys.distinct(), "_replaced", null_safe=False
        )
        stale = flagged.filter(is_affected | col("_replaced")).select(*stored.columns)
        return materialize(stale, "stale") if allow_materialize else stale

    def build_hot() -> DataFrame:
        stale = (
            build_retracted() if allow_materialize else candidates.filter(is_affected)
        )
        affected_facts = anti_join_keys(
            stale.select(*facts.hot.columns), replaced_keys, null_safe=False
        )
        return enrich_facts(union_all([facts.hot, affected_facts]))

    return Layers(
        kept=lambda: anti_join_keys(
            candidates.filter(~is_affected).select(*stored.columns),
            replaced_keys,
            null_safe=False,
        ),
        hot=build_hot,
        retracted=build_retracted,
        stale_keys=union_all(
            [replaced_keys, candidates.filter(is_affected).select(*key)]
        ),
    )


def merge_fact_fact(
    stored: DataFrame,
    facts: Sequence[Fact],
    left: Layers,
    right: Layers,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> Layers:
    """Incrementally update an inner ``join`` of two changing ``facts``. The join must preserve both sides' keys.

    Hot right rows are joined only to kept left rows, so pairs that are hot on both sides are not duplicated.
    """
    left_fact, right_fact = facts
    left, right = (
        side.with_hot(lambda side=side: force_exchange_reuse(side.hot))
        for side in (left, right)
    )
    join_deltas = []
    if left.changed:
        join_deltas.append(
            join(
                left.hot,
                _prefilter_by_join_keys(
                    right.current, right_fact.on, left.hot, left_fact.on
                ),
            )
        )
    if right.changed:
        join_deltas.append(
            join(
                _prefilter_by_join_keys(
                    left.kept, left_fact.on, right.hot, right_fact.on
                ),
                right.hot,
            )
        )
    if not join_deltas:
        return Layers.unchanged(stored)
    kept, retracted = stored, []
    for side, fact in zip((left, right), facts):
        if not side.only_appends:
            stale_keys = broadcast_if_small(side.stale(fact.key), stored)
            retracted.append(semi_join_keys(kept, stale_keys))
            kept = anti_join_keys(kept, stale_keys)
    return Layers(
        kept=lambda: kept,
        hot=lambda: union_all(join_deltas),
        retracted=(lambda: union_all(retracted)) if retracted else None,
    )


def _prefilter_by_join_keys(
    df: DataFrame, on: Sequence[str], hot: DataFrame, hot_on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the join keys in ``hot``. Small key sets are broadcast so unmatched rows are never shuffled."""
    return semi_join_keys(
        df,
        broadcast_if_small(hot.select(*hot_on).toDF(*on).distinct(), df),
        null_safe=False,
    )
