"""Jobs that materialize models and commit refreshed results."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from freshet.functions.money import sum_cents
from freshet.lake import Lake
from freshet.market.models import (
    CURRENT_MOVERS,
    LATEST_TICKS,
    SECTOR_ACTIVITY_CHAIN,
    SYMBOL_ACTIVITY,
)
from freshet.market.movers import MOVER_COLUMNS
from freshet.operators.keys import join_on_key, union_all
from freshet.operators.layers import HOT
from freshet.operators.ranking import top_k
from freshet.parallel import run_in_parallel
from freshet.plans.limits import UNLIMITED
from freshet.plans.runs import FULL, INCREMENTAL, SKIPPED
from freshet.plans.warehouse import Warehouse
from freshet.retail.models import CATALOGUED_SALES
from freshet.retail.sales import SALES, STAR_TABLES
from freshet.retail.tables import RetailTables
from freshet.scratch import create_scratch_namespace
from freshet.sources.local import local_rows
from freshet.sources.versioned import MIN_SNAPSHOT_ID, SNAPSHOT_ID, classify_layer

logger = logging.getLogger(__name__)

REFRESH_CADENCE = timedelta(hours=2)
_LAST_RUN = datetime(2026, 3, 2, 12, 10, tzinfo=UTC)
_FIRST_RUN = datetime(2026, 2, 26, 16, 10, tzinfo=UTC)
_CORE_MODELS = ("top_movers", "sales_view", "denorm_ticker")
_MONTH_STARTS = tuple(datetime(2026, month, 1, tzinfo=UTC) for month in (1, 2, 3))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the 50 liquid ticks with the largest 24-hour price change. A symbol may appear many times."""
    lake = Lake(spark, data_dir)
    model = lake.project.models["top_movers"]
    return top_k(_materialize(lake, model.name), model.order, model.k).select(
        "rank_no", *MOVER_COLUMNS
    )


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each sale with its store, item and gross margin."""
    return _materialize(Lake(spark, data_dir), "sales_view")


def denorm_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one tick per symbol and event time, enriched with exchange and symbol attributes."""
    return _materialize(Lake(spark, data_dir), "denorm_ticker")


def sales_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the materialized sales model, and return it with recomputed rows labelled ``hot``."""
    lake, name = Lake(spark, data_dir), "sales_view"
    warehouse = lake.warehouse_at(lake.marks(name), lake.project.models[name])
    previous_run = warehouse.last_run(name)
    warehouse.refresh(name, limits=UNLIMITED)
    return warehouse.changes(name, since=previous_run.result_snapshot_id).labelled()


def run_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three core models twice, starting from their last watermarks, and report metrics per pass."""
    lake = Lake(spark, data_dir)
    models = lake.project.with_upstream(*_CORE_MODELS)
    warehouse = lake.warehouse(*models, heed_log=False)
    watermarks = dict(
        zip(warehouse.models, run_in_parallel(spark, lake.marks, warehouse.models))
    )
    hot_counts = warehouse.count_hot_rows(watermarks)
    run_in_parallel(
        spark,
        lambda name: warehouse.refresh(name, watermarks[name], counted=hot_counts),
        warehouse.models,
    )
    report_rows = [
        (
            pass_no,
            run.model_name,
            run.refresh_mode,
            run.source_change_pct,
            run.result_rows,
        )
        for pass_no in (1, 2)
        for run in lake.warehouse(
            *models, root=warehouse.root, heed_log=False
        ).refresh_all()
    ]
    return local_rows(
        spark,
        report_rows,
        "pass_no int, model_name string, refresh_mode string, source_change_pct double, result_rows bigint",
    )


def run_model_graph(
    spark: SparkSession, data_dir: str, target: str = "outstanding_by_store"
) -> DataFrame:
    """Refresh ``target`` and its upstream dependencies from a consistent set of source snapshots.

    The default target is the outstanding balance per store and month.
    """
    lake = Lake(spark, data_dir)
    watermarks = lake.marks("sales_view") | {
        "sale_payments": lake.marks("paid_sales")["sale_payments"]
    }
    warehouse = lake.warehouse_at(watermarks, *lake.project.with_upstream(target))
    for _ in range(2):
        logger.info(
            "%s",
            {
                run.model_name: run.refresh_mode
                for run in warehouse.refresh_all(target=target)
            },
        )
    return warehouse.read(target)


def status_query_run_cycle(
    spark: SparkSession, data_dir: str, first_run: datetime = _FIRST_RUN
) -> DataFrame:
    """Report core model freshness and row counts after an initial run, after all later commits, and after a refresh."""
    lake = Lake(spark, data_dir)
    warehouse = lake.warehouse(*lake.project.with_upstream(*_CORE_MODELS))
    [initial_pins] = lake.pins_at(list(lake.project.tables), [first_run])
    latest_pins = dict.fromkeys(initial_pins, MIN_SNAPSHOT_ID) | lake.committed()

    def build_report(stage: str, pins: dict[str, int]) -> list[tuple]:
        freshness = warehouse.freshness(pins)

        def get_model_status(name: str) -> tuple:
            query_row_count = warehouse.sql(
                f"SELECT count(*) FROM {name}", pins
            ).first()[0]
            return (
                name,
                stage,
                freshness[name],
                warehouse.read(name).count(),
                query_row_count,
            )

        return run_in_parallel(spark, get_model_status, freshness)

    warehouse.refresh_all(initial_pins)
    report_rows = build_report("stored", initial_pins) + build_report(
        "changed", latest_pins
    )
    warehouse.refresh_all(latest_pins)
    schema = "model_name string, stage string, freshness string, stored_rows bigint, query_rows bigint"
    return local_rows(
        spark, report_rows + build_report("refreshed", latest_pins), schema
    )


def refresh_guarded(
    spark: SparkSession, data_dir: str, name: str = "paid_sales"
) -> DataFrame:
    """Refresh a project model from its last watermarks, subject to its circuit breaker, and return the run history."""
    lake = Lake(spark, data_dir)
    warehouse = lake.warehouse_at(lake.marks(name), *lake.project.with_upstream(name))
    warehouse.refresh_all()
    return warehouse.runs().drop(
        "run_id", "result_snapshot_id", "materialized_at", "duration_ms"
    )


def merge_dim_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only dimension deletes to a materialized join.

    Deleting a store sets its joined columns to null; deleting an item removes its sales.
    """
    lake = Lake(spark, data_dir)
    name = CATALOGUED_SALES.name
    watermarks = lake.marks("sales_view")
    sources = {
        table: lake.source(table).with_deletes_only(watermarks[table])
        for table in CATALOGUED_SALES.inputs[1:]
    }
    sources[SALES] = lake.source(SALES)
    base_warehouse = lake.warehouse_at(watermarks, CATALOGUED_SALES)
    previous_run = base_warehouse.last_run(name)
    warehouse = Warehouse(spark, base_warehouse.root, sources.get, [CATALOGUED_SALES])
    warehouse.refresh(name, {SALES: watermarks[SALES]}, UNLIMITED)
    sales = warehouse.changes(name, since=previous_run.result_snapshot_id).labelled()
    return sales.select(
        "transaction_id",
        "sale_price",
        "store_id",
        "city",
        "region",
        "category",
        (col("layer") == HOT).alias("store_deleted"),
    )


def merge_fact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales-payments join with new rows on both sides, using a full refresh if both changed by over 5%."""
    lake, name = Lake(spark, data_dir), "paid_sales"
    watermarks = lake.marks(name)
    warehouse = lake.warehouse_at(watermarks, lake.project.models[name])
    warehouse.refresh(name)
    layer_cols = {
        "sale_layer": classify_layer(watermarks[SALES], "sale_snapshot_id"),
        "payment_layer": classify_layer(
            watermarks["sale_payments"], "payment_snapshot_id"
        ),
    }
    return (
        warehouse.read(name)
        .withColumns(layer_cols)
        .drop("sale_snapshot_id", "payment_snapshot_id")
    )


def merge_chain_eager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector activity by refreshing five chained models, each from materialized upstream changes."""
    lake = Lake(spark, data_dir)
    warehouse = lake.warehouse_at(lake.marks("denorm_ticker"), *SECTOR_ACTIVITY_CHAIN)
    warehouse.refresh_all(limits=UNLIMITED)
    return warehouse.read(SECTOR_ACTIVITY_CHAIN[-1].name)


def refresh_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the changed monthly partitions of a sales table, and report the outcome for every partition."""
    lake = Lake(spark, data_dir)
    sales = lake.source(SALES)
    watermark = lake.marks("sales_view")[SALES]
    tables = RetailTables(spark, *create_scratch_namespace(spark, "retail"))
    tables.load_sales(sales.as_of(watermark))
    outcomes = local_rows(
        spark,
        list(tables.refresh_sales(sales.layers(watermark)).items()),
        "folder string, outcome string",
    )
    monthly_outcomes = outcomes.selectExpr(
        "try_cast(substring_index(folder, '=', -1) AS date) AS trans_month", "outcome"
    )
    return join_on_key(
        monthly_outcomes, tables.monthly_sales(), ["trans_month"], "left"
    ).fillna(0, ["row_count"])


def refresh_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing a refresh result and recording its run.

    Return the rows visible to readers before and after recovery.
    """
    lake = Lake(spark, data_dir)
    name = SYMBOL_ACTIVITY.name
    crashed_warehouse = lake.warehouse_at(lake.marks("ticker_bars"), SYMBOL_ACTIVITY)
    crashed_warehouse.stage(name, limits=UNLIMITED)
    restarted_warehouse = lake.warehouse(
        SYMBOL_ACTIVITY, root=crashed_warehouse.root, heed_log=False
    )
    results_by_stage = {"interrupted": restarted_warehouse.read(name)}
    restarted_warehouse.refresh(name, limits=UNLIMITED)
    results_by_stage["recovered"] = restarted_warehouse.read(name)
    return union_all(
        df.select(lit(stage).alias("stage"), "symbol", "tick_count", "last_event_time")
        for stage, df in results_by_stage.items()
    )


def refresh_after_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a model built on the oldest logged ticker schema, using a full refresh if the latest schema differs."""
    lake = Lake(spark, data_dir)
    name = SYMBOL_ACTIVITY.name
    warehouse = lake.warehouse(SYMBOL_ACTIVITY)
    oldest_snapshot_id = (
        lake.table("snapshot_log")
        .filter("table_name = 'ticker'")
        .agg(F.min(SNAPSHOT_ID))
        .first()[0]
    )
    if oldest_snapshot_id is not None:
        warehouse.refresh(name, {"ticker": oldest_snapshot_id})
    mode = (
        FULL
        if warehouse.refresh(name, limits=UNLIMITED).refresh_mode == FULL
        else INCREMENTAL
    )
    return warehouse.read(name).select(
        "symbol", "tick_count", "sized_ticks", "volume", lit(mode).alias("refresh_mode")
    )


def refresh_skip_unchanged(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = _LAST_RUN,
    num_runs: int = 19,
) -> DataFrame:
    """Backfill the sales model's two-hourly runs, skipping those where no source has a new snapshot."""
    lake = Lake(spark, data_dir)
    run_times = _get_scheduled_run_times(last_run, num_runs)
    warehouse = lake.warehouse(lake.project.models["sales_view"], heed_log=False)
    report_rows, previous_pins = [], {}
    for run_at, pins in zip(run_times, lake.pins_at(STAR_TABLES, run_times)):
        run = warehouse.refresh("sales_view", pins, UNLIMITED)
        changed_sources = sum(
            snapshot_id != previous_pins.get(table)
            for table, snapshot_id in pins.items()
        )
        report_rows.append(
            (
                run_at,
                changed_sources,
                "skipped" if run.refresh_mode == SKIPPED else "refreshed",
                run.result_rows,
            )
        )
        previous_pins = pins
    return local_rows(
        spark,
        report_rows,
        "run_at timestamp, changed_sources int, outcome string, result_rows bigint",
    )


def scheduled_movers_history(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = _LAST_RUN,
    num_runs: int = 7,
) -> DataFrame:
    """Incrementally backfill the current movers model's two-hourly runs, and return the ranking from each run."""
    lake = Lake(spark, data_dir)
    run_times = _get_scheduled_run_times(last_run, num_runs)
    warehouse = lake.warehouse(LATEST_TICKS, CURRENT_MOVERS, heed_log=False)
    pins_per_run = lake.pins_at(["ticker"], run_times)
    runs = [
        warehouse.refresh_all(pins, UNLIMITED, record_idle=True)[-1]
        for pins in pins_per_run
    ]
    return union_all(
        warehouse.read(CURRENT_MOVERS.name, run.result_snapshot_id).select(
            lit(run_at).alias("run_at"),
            "rank_no",
            "symbol",
            "last_price",
            "price_change_pct",
            "event_time",
        )
        for run_at, run in zip(run_times, runs)
    )


def sales_view_versions(
    spark: SparkSession, data_dir: str, timestamps: tuple[datetime, ...] = _MONTH_STARTS
) -> DataFrame:
    """Materialize the sales model as of each of the ascending ``timestamps``, and aggregate each version by region."""
    lake, name = Lake(spark, data_dir), "sales_view"
    warehouse = lake.warehouse(lake.project.models[name], heed_log=False)
    runs = [
        warehouse.refresh(name, pins, full=True)
        for pins in lake.pins_at(STAR_TABLES, timestamps)
    ]
    versions = union_all(
        warehouse.read(name, run.result_snapshot_id).withColumn("as_of", lit(timestamp))
        for timestamp, run in zip(timestamps, runs)
    )
    return versions.groupBy("as_of", "region").agg(
        count("*").alias("sale_count"),
        sum_cents("sale_price").alias("revenue"),
        sum_cents("gross_margin").alias("margin"),
    )


def _materialize(lake: Lake, name: str) -> DataFrame:
    return lake.warehouse_at({}, *lake.project.with_upstream(name)).read(name)


def _get_scheduled_run_times(last_run: datetime, num_runs: int) -> list[datetime]:
    return [last_run - offset * REFRESH_CADENCE for offset in reversed(range(num_runs))]
