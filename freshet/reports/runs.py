"""Reports on run history: consumed snapshot ranges, lineage and refresh cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
)

from freshet.operators.graph import find_reachable_nodes
from freshet.operators.keys import flag_keys, join_on_key, union_all
from freshet.sources.versioned import MIN_SNAPSHOT_ID


def consumed_ranges(runs_df: DataFrame, snapshot_log_df: DataFrame) -> DataFrame:
    """Return the previous watermark, consumed snapshot count and oldest consumed commit time per run and source.

    Range bounds are mapped to positions in the source's log, so each run joins only to the entries it consumed.
    """
    run_window = Window.partitionBy("model_name", "source_table").orderBy(
        "materialized_at", "run_id"
    )
    run_ranges_df = runs_df.withColumn(
        "previous_snapshot_id", lag("source_snapshot_id").over(run_window)
    )
    bounds = array(
        coalesce("previous_snapshot_id", lit(MIN_SNAPSHOT_ID)), "source_snapshot_id"
    )
    commits_df = snapshot_log_df.selectExpr(
        "table_name AS source_table", "snapshot_id", "committed_at"
    )
    bounds_df = run_ranges_df.select(
        "run_id", "source_table", posexplode(bounds).alias("end", "snapshot_id")
    )
    running_commit_count = count("committed_at").over(
        Window.partitionBy("source_table").orderBy("snapshot_id")
    )
    positions_df = union_all([bounds_df, commits_df], fill_missing=True).withColumn(
        "position", running_commit_count
    )
    position_ranges_df = (
        positions_df.filter("run_id IS NOT NULL")
        .groupBy("run_id", "source_table")
        .agg(
            (min_by("position", "end") + 1).alias("first"),
            max_by("position", "end").alias("last"),
        )
        .filter("first <= last")
    )
    consumed_df = (
        position_ranges_df.select(
            "run_id",
            "source_table",
            explode(sequence("first", "last")).alias("position"),
        )
        .join(
            positions_df.filter("run_id IS NULL").select(
                "source_table", "position", "committed_at"
            ),
            ["source_table", "position"],
        )
        .groupBy("run_id", "source_table")
        .agg(
            count("*").alias("snapshots_consumed"),
            F.min("committed_at").alias("oldest_change_at"),
        )
    )
    return join_on_key(
        run_ranges_df, consumed_df, ["run_id", "source_table"], "left"
    ).fillna(0, ["snapshots_consumed"])


def lineage(runs_df: DataFrame) -> DataFrame:
    """Return every snapshot that each model's latest result depends on, directly or transitively."""
    result = struct(
        col("model_name").alias("name"), col("result_snapshot_id").alias("snapshot_id")
    )
    source = struct(
        col("source_table").alias("name"),
        col("source_snapshot_id").alias("snapshot_id"),
    )
    edges_df = runs_df.select(result.alias("node"), source.alias("next"))
    is_latest = col("result_snapshot_id") == F.max("result_snapshot_id").over(
        Window.partitionBy("model_name")
    )
    direct_inputs_df = runs_df.select(
        result.alias("origin"), source.alias("node"), is_latest.alias("newest")
    ).filter("newest")
    return flag_keys(
        find_reachable_nodes(direct_inputs_df, edges_df),
        edges_df.select("node").distinct(),
        "is_result",
    ).selectExpr(
        "origin.name AS model_name",
        "node.name AS source_table",
        "node.snapshot_id AS source_snapshot_id",
        "CAST(steps + 1 AS int) AS depth",
        "NOT is_result AS is_base",
    )


def estimate_break_even(runs_df: DataFrame, min_runs: int = 5) -> DataFrame:
    """Fit a linear regression of incremental duration on change rate per model, and find its break-even with a full run."""
    run_stats_df = runs_df.groupBy("model_name", "run_id").agg(
        F.max("source_change_pct").alias("change_pct"),
        F.max("duration_ms").cast("double").alias("duration_ms"),
        bool_or(col("refresh_mode") == "full").alias("is_full"),
    )
    x = expr("IF(is_full OR duration_ms IS NULL, NULL, change_pct)")
    regressions_df = run_stats_df.groupBy("model_name").agg(
        (F.min(x) < F.max(x)).alias("_varies"),
        count(x).alias("training_runs"),
        regr_intercept("duration_ms", x).alias("intercept_ms"),
        regr_slope("duration_ms", x).alias("ms_per_pct"),
        expr("avg(IF(is_full, duration_ms, NULL))").alias("full_ms"),
    )
    valid_fits_df = regressions_df.filter(
        col("_varies") & (col("training_runs") >= min_runs)
    ).drop("_varies")
    return valid_fits_df.withColumn(
        "break_even_pct",
        expr("IF(ms_per_pct > 0, (full_ms - intercept_ms) / ms_per_pct, NULL)"),
    )
