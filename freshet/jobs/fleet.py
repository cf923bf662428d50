"""Jobs that report on all declared models using the dependency, run and snapshot metadata tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from freshet.lake import Lake
from freshet.plans.limits import Limits
from freshet.reports import models, runs
from freshet.scratch import materialize

_METADATA_TABLES = ("model_refs", "model_runs", "snapshot_log")


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model's materialized result is fresh, stale or invalid. No source rows are read."""
    return models.freshness_report(*map(Lake(spark, data_dir).table, _METADATA_TABLES))


def stale_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models are stale, including through transitive dependencies, and which can be skipped."""
    return models.upstream_staleness(
        *map(Lake(spark, data_dir).table, _METADATA_TABLES)
    )


def source_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's change rate since each model last read it."""
    lake = Lake(spark, data_dir)
    return models.change_rates(lake.table("model_runs"), lake.sources())


def refresh_circuit_breaker(
    spark: SparkSession, data_dir: str, limits: Mapping[str, Limits] | None = None
) -> DataFrame:
    """Decide whether each model is worth refreshing incrementally; ``limits`` overrides the defaults per model."""
    lake = Lake(spark, data_dir)
    decisions = models.refresh_decisions(
        lake.table("model_refs"),
        lake.table("model_runs"),
        lake.sources(),
        limits_by_model=limits,
    )
    decisions = materialize(decisions, "decisions")
    models.warn_on_full_refreshes(decisions)
    return decisions


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics and consumed snapshot range for every past run and source."""
    lake = Lake(spark, data_dir)
    return runs.consumed_ranges(lake.table("model_runs"), lake.table("snapshot_log"))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model's latest result back to all of its source snapshots."""
    return runs.lineage(Lake(spark, data_dir).table("model_runs"))


def refresh_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from each model's past runs the change rate at which incremental and full refreshes cost the same."""
    return runs.estimate_break_even(Lake(spark, data_dir).table("model_runs"))
