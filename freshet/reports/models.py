"""Status reports across all models, built from three metadata tables.

``refs_df`` lists each model's declared inputs, ``runs_df`` its run history per source, and ``snapshot_log_df``
the commits of all tables and models.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    try_divide,
    when,
)

from freshet.operators.graph import find_reachable_nodes
from freshet.operators.keys import join_on_key, union_all
from freshet.plans.limits import Limits
from freshet.reports.snapshots import rows_per_snapshot, with_row_counts
from freshet.sources.versioned import MIN_SNAPSHOT_ID, SNAPSHOT_ID, Source

logger = logging.getLogger(__name__)


def model_marks(runs_df: DataFrame) -> DataFrame:
    """Return the watermark (highest ``snapshot_id`` read) for each model and ``table_name``."""
    return runs_df.groupBy("model_name", col("source_table").alias("table_name")).agg(
        F.max("source_snapshot_id").alias(SNAPSHOT_ID)
    )


def _join_input_marks(refs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join each distinct model input to its watermark. Unread inputs get a watermark before their first snapshot."""
    inputs_df = refs_df.groupBy(
        "model_name", col("input_name").alias("table_name")
    ).agg(count("join_type").alias("joins"))
    input_marks_df = inputs_df.join(
        model_marks(runs_df), ["model_name", "table_name"], "left"
    )
    return input_marks_df.withColumns(
        {
            "never_read": col(SNAPSHOT_ID).isNull(),
            SNAPSHOT_ID: coalesce(SNAPSHOT_ID, lit(MIN_SNAPSHOT_ID)),
        }
    )


def _summarize_input_states(
    refs_df: DataFrame, runs_df: DataFrame, snapshot_log_df: DataFrame
) -> DataFrame:
    """Return each model's input and pending snapshot counts, with flags for staleness and input schema changes."""
    commits_df = snapshot_log_df.select("table_name", SNAPSHOT_ID, "schema_json")
    timeline_df = union_all(
        [_join_input_marks(refs_df, runs_df), commits_df], fill_missing=True
    )
    table_window = Window.partitionBy("table_name")
    snapshot_window = table_window.orderBy(SNAPSHOT_ID)
    schema_at_mark = F.max("schema_json").over(
        snapshot_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    latest_schema = max_by(
        "schema_json", when(col("model_name").isNull(), col(SNAPSHOT_ID))
    ).over(table_window)
    inputs_df = timeline_df.withColumns(
        {
            "pending": count("schema_json").over(table_window)
            - count("schema_json").over(snapshot_window),
            "schema_changed": coalesce(schema_at_mark != latest_schema, lit(False)),
        }
    ).filter("model_name IS NOT NULL")
    return inputs_df.groupBy("model_name").agg(
        count("*").alias("input_count"),
        F.sum("pending").alias("pending_snapshots"),
        expr("bool_or(never_read OR pending > 0)").alias("is_behind"),
        bool_or("schema_changed").alias("schema_changed"),
    )


def freshness_report(
    refs_df: DataFrame, runs_df: DataFrame, snapshot_log_df: DataFrame
) -> DataFrame:
    """Classify each model by input changes since its watermarks: ``invalid`` (schema), ``stale`` (new snapshots) or ``fresh``."""
    freshness = (
        when(col("schema_changed"), "invalid")
        .when(col("is_behind"), "stale")
        .otherwise("fresh")
    )
    last_runs_df = runs_df.groupBy("model_name").agg(
        F.max("materialized_at").alias("last_materialized_at")
    )
    return join_on_key(
        _summarize_input_states(refs_df, runs_df, snapshot_log_df),
        last_runs_df,
        ["model_name"],
        "left",
    ).select(
        "model_name",
        freshness.alias("freshness"),
        "input_count",
        "pending_snapshots",
        "last_materialized_at",
    )


def upstream_staleness(
    refs_df: DataFrame, runs_df: DataFrame, snapshot_log_df: DataFrame
) -> DataFrame:
    """Count the stale models in each model's upstream lineage, including itself, and give the distance to the nearest."""
    upstream_df = find_reachable_nodes(
        refs_df.selectExpr("model_name AS origin", "model_name AS node"),
        refs_df.selectExpr("model_name AS node", "input_name AS next"),
    )
    states_df = _summarize_input_states(refs_df, runs_df, snapshot_log_df).selectExpr(
        "model_name AS node", "is_behind"
    )
    stale_count = count_if("is_behind")
    return (
        upstream_df.join(states_df, "node")
        .groupBy(col("origin").alias("model_name"))
        .agg(
            stale_count.alias("behind_count"),
            F.min(when(col("is_behind"), col("steps")))
            .cast("int")
            .alias("nearest_behind"),
            (stale_count == 0).alias("can_skip"),
        )
    )


def _with_change_rate(marks_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    row_counts_df = with_row_counts(marks_df, rows_per_snapshot(sources))
    layer_counts_df = row_counts_df.selectExpr(
        *marks_df.columns,
        "table_records - total_records AS hot_rows",
        "total_records AS cold_rows",
    )
    return layer_counts_df.withColumn(
        "change_pct", try_divide(100 * col("hot_rows"), "cold_rows")
    )


def change_rates(runs_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return raw row counts after and up to the watermark, and their ratio, per model and each of ``sources`` it read."""
    marks_df = model_marks(runs_df).filter(
        col("table_name").isin([source.name for source in sources])
    )
    return _with_change_rate(marks_df, sources).withColumnsRenamed(
        {"table_name": "source_table", SNAPSHOT_ID: "mark_snapshot_id"}
    )


def refresh_decisions(
    refs_df: DataFrame,
    runs_df: DataFrame,
    sources: Sequence[Source],
    limits: Limits = Limits(),
    limits_by_model: Mapping[str, Limits] | None = None,
) -> DataFrame:
    """Choose a skip, incremental refresh or full recompute for each model whose inputs are all in ``sources``."""
    inputs_df = _with_change_rate(_join_input_marks(refs_df, runs_df), sources)
    rate = when(col("hot_rows") == 0, 0.0).otherwise(col("change_pct"))
    models_df = inputs_df.groupBy("model_name").agg(
        bool_and(col("table_name").isin([source.name for source in sources])).alias(
            "_measurable"
        ),
        F.sum("joins").alias("join_count"),
        when(bool_and(rate.isNotNull()), F.max(rate)).alias("source_change_pct"),
    )

    def resolve_limit(field: str) -> Column:
        overrides = [
            when(col("model_name") == name, float(getattr(model_limits, field)))
            for name, model_limits in (limits_by_model or {}).items()
        ]
        return coalesce(*overrides, lit(float(getattr(limits, field))))

    change_pct = col("source_change_pct")
    decision = (
        when(change_pct.isNull(), "full_first_run")
        .when(change_pct == 0, "skip")
        .when(col("join_count") > resolve_limit("max_joins"), "full_joins")
        .when(change_pct > resolve_limit("max_change_pct"), "full_change")
        .otherwise("incremental")
    )
    return (
        models_df.filter("_measurable")
        .drop("_measurable")
        .withColumn("decision", decision)
    )


def warn_on_full_refreshes(decisions_df: DataFrame) -> None:
    """Log one warning per model that :func:`refresh_decisions` selects for a full recompute."""
    for row in decisions_df.filter(
        col("decision").startswith("full")
    ).toLocalIterator():
        logger.warning(
            "%s needs a full recompute (%s): joins=%d, change_pct=%s",
            row.model_name,
            row.decision,
            row.join_count,
            row.source_change_pct,
        )
