"""Tests for physical plan properties that matter at scale, triggered here with low thresholds."""

import math
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, udf

from freshet import Dimension, Lake, Source, Warehouse
from freshet.jobs.history import ticker_hot_rows
from freshet.lake import BUILT_IN_PROJECT
from freshet.market.models import INTRADAY_FIGURES
from freshet.operators import sizing
from freshet.operators.keys import semi_join_keys, union_all
from freshet.operators.layers import Layers
from freshet.operators.merge import merge_top_k, merge_totals
from freshet.operators.sizing import broadcast_if_small
from freshet.plans.limits import UNLIMITED
from freshet.plans.models import Latest, RowWise, StarJoin, StarQuery
from freshet.retail.audits import find_excluded_sales
from freshet.retail.models import BEST_CATEGORIES_CHAIN, SALES_FIGURES
from freshet.sources.layout import write_partitioned
from freshet.sources.snapshots import CompactionPolicy, SnapshotTable
from tests.support import (
    InMemorySources,
    assert_rows_equal,
    data_dir,
    get_executed_plan,
)

FACT_ROW_COUNT = 100_000
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
SHOP_DIM = Dimension("shops", "shop", "shop_id", "inner", ["city"])
STAR_MODELS = [
    StarJoin(name="declared", fact="orders", key=["id"], dimensions=[SHOP_DIM]),
    StarQuery(
        name="written",
        fact="orders",
        key=["id"],
        dimensions=[SHOP_DIM],
        query=lambda orders, shops: orders.join(
            shops, orders.shop == shops.shop_id
        ).select("id", "city"),
    ),
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Skewed sources: one shop has half the orders. Snapshot 2 changes 1% of the orders and one small shop."""
    base_dir = tmp_path_factory.mktemp("sources")
    orders = spark.range(FACT_ROW_COUNT).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 1000) AS shop",
        "IF(id < 1000, 2L, 1L) AS snapshot_id",
    )
    shops = spark.range(1001).selectExpr(
        "least(id, 999) AS shop_id",
        "string(id) AS city",
        "'upsert' AS op",
        "IF(id = 1000, 2L, 1L) AS snapshot_id",
    )
    return {
        "orders": Source("orders", write_partitioned(orders, f"{base_dir}/orders")),
        "shops": Source(
            "shops", write_partitioned(shops, f"{base_dir}/shops"), ["shop_id"]
        ),
    }


def get_executed_plan_nodes(df):
    """Execute the query and yield its physical plan nodes. A reused exchange is counted once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        yield (node := stack.pop())
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children


def count_shuffled_rows(df):
    exchanges = [
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_scanned_paths(df):
    scans = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return [node.relation().location().rootPaths().head().toString() for node in scans]


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows read from it across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return df.filter(counting_udf()), counter


@pytest.mark.parametrize(
    ("chain", "most_scans"),
    [
        (BUILT_IN_PROJECT.with_upstream("sales_view"), 8),
        (BUILT_IN_PROJECT.with_upstream("denorm_ticker"), 8),
        (BUILT_IN_PROJECT.with_upstream("paid_sales"), 6),
        (BUILT_IN_PROJECT.with_upstream("payment_margins"), 14),
        (BEST_CATEGORIES_CHAIN[::-1], 11),
        ([INTRADAY_FIGURES], 3),
        ([SALES_FIGURES], 1),
    ],
    ids=lambda value: value if isinstance(value, int) else value[0].name,
)
def test_read_fresh_with_all_inputs_hot_limits_scans_and_writes_nothing(
    spark, monkeypatch, chain, most_scans
):
    """Disable literal inlining so that all scans appear in a single plan, as they do on large tables."""
    monkeypatch.setattr(sizing, "_MAX_LITERALS", 0)
    lake = Lake(spark, data_dir("sf0.01"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    warehouse = lake.warehouse_at(
        lake.marks("sales_view", "paid_sales", "denorm_ticker"), *chain
    )
    paths_before = set(checkpoint_dir.iterdir()), set(Path(warehouse.root).rglob("*"))
    scans = get_scanned_paths(warehouse.read_fresh(chain[0].name))
    assert (
        len(scans) <= most_scans
        and sum(f"/{chain[0].name}/data/" in path for path in scans) <= 2
    )
    assert (
        set(checkpoint_dir.iterdir()),
        set(Path(warehouse.root).rglob("*")),
    ) == paths_before
    assert warehouse.discrepancies(chain[0].name).isEmpty()


def test_intraday_figures_shuffle_each_tick_once_and_split_skewed_day(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = [
        "id AS tick_id",
        "'BUSY' AS symbol",
        "timestamp_seconds(id DIV 2) AS event_time",
        "1D AS last_price",
    ]
    ticks = write_partitioned(
        spark.range(FACT_ROW_COUNT).selectExpr(*columns), f"{tmp_path}/ticks"
    )
    result_df = INTRADAY_FIGURES.evaluate(ticks)
    assert FACT_ROW_COUNT <= count_shuffled_rows(result_df) < 1.1 * FACT_ROW_COUNT
    rows_per_task = Counter(
        row.task for row in result_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < FACT_ROW_COUNT / 4


def test_sales_figures_scan_sales_once_for_items_and_once_for_prices(spark):
    sales, rows_read = with_read_counter(
        spark.range(1000).selectExpr("id % 7 AS item_id", "id % 100 / 4 AS sale_price")
    )
    result_df = SALES_FIGURES.evaluate(sales)
    assert rows_read.value == 0
    assert_rows_equal(result_df, [(1000, 7, 12375.0, 0.0, 24.75, 12.375)])
    assert rows_read.value == 2 * 1000


@pytest.mark.parametrize(
    ("sales", "figures"),
    [
        ([], (0, 0, None, None, None, None)),
        ([(None, None), (1, None), (1, None)], (3, 1, None, None, None, None)),
        (
            [(1, 0.335)] * 3 + [(None, -2.0), (2, None)],
            (5, 2, -1.0, -2.0, 0.335, 0.335),
        ),
        (
            [(1, 1.0), (1, 1.0), (2, 2.0), (3, math.inf)],
            (4, 3, 4.0, 1.0, math.inf, 1.5),
        ),
    ],
)
def test_sales_figures_count_duplicates_and_ignore_nulls(table, sales, figures):
    assert_rows_equal(
        SALES_FIGURES.evaluate(table(sales, "item_id bigint, sale_price double")),
        [figures],
    )


def test_small_totals_are_merged_on_executors(spark, tmp_path):
    def count_by_parity(df):
        return df.selectExpr("id % 2 AS parity").groupBy("parity").count()

    count_by_parity(spark.range(4)).write.parquet(f"{tmp_path}/totals")
    stored_df = spark.read.parquet(f"{tmp_path}/totals")
    source = Layers.appended(spark.range(4), spark.range(4, 7))
    merged_df = merge_totals(
        stored_df, source, ["parity"], count_by_parity, "count"
    ).current
    assert set(merged_df.inputFiles()) == set(stored_df.inputFiles())
    assert sorted(merged_df.collect()) == [(0, 4), (1, 3)]


def test_top_k_merge_outputs_share_one_scan_of_hot_rows(table, tmp_path):
    stored_df = table([(1, 9), (1, 9), (2, 5), (3, None)], "id int, score int")
    hot_df = write_partitioned(
        table([(None, 7), (4, 6), (5, None), (6, 1)], stored_df.schema),
        f"{tmp_path}/hot",
    )
    merged = merge_top_k(stored_df, hot_df, ["score DESC", "id"], 4)
    assert_rows_equal(
        merged.labelled(),
        [(1, 9, "cold"), (1, 9, "cold"), (None, 7, "hot"), (4, 6, "hot")],
    )
    assert_rows_equal(merged.retracted, [(2, 5), (3, None)])
    assert (
        len(get_scanned_paths(union_all([merged.kept, merged.hot, merged.retracted])))
        == 1
    )


def test_repeated_merges_of_latest_model_do_not_shuffle_history(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    columns = [
        f"id % {FACT_ROW_COUNT} AS id",
        f"greatest(id DIV 500 - {FACT_ROW_COUNT // 500}, -1) AS snapshot_id",
    ]
    source = Source(
        "rows",
        write_partitioned(
            spark.range(FACT_ROW_COUNT + 1500).selectExpr(*columns), f"{tmp_path}/rows"
        ),
    )
    model = Latest(
        name="latest", source="rows", key=["id"], order=["snapshot_id"], bucketed=True
    )
    warehouse = Warehouse(spark, str(tmp_path), lambda _: source, [model])
    for snapshot_id in range(3):
        warehouse.refresh_all({"rows": snapshot_id - 1})
        assert (
            count_shuffled_rows(warehouse.read_fresh("latest", {"rows": snapshot_id}))
            < FACT_ROW_COUNT / 10
        )


@pytest.mark.usefixtures("many_partitions")
def test_audit_uses_skew_join_for_skewed_item(spark, configure):
    configure(SKEW_SETTINGS)
    cdc_columns = ["'upsert' AS op", "1L AS snapshot_id"]
    columns = [
        "id AS transaction_id",
        "1D AS sale_price",
        "IF(id % 2 = 0, 0, id) AS item_id",
        "id AS store_id",
    ]
    sales = spark.range(20_000).selectExpr(
        *columns, "DATE '2026-01-01' AS trans_date", *cdc_columns
    )
    dimensions = [
        Source(name, spark.range(20_000).selectExpr("id", *cdc_columns), ["id"])
        for name in ("stores", "items")
    ]
    marks = dict.fromkeys(["sales", "stores", "items"], 1)
    assert "skew=true" in get_executed_plan(
        find_excluded_sales(
            Source("sales", sales, ["transaction_id"]), *dimensions, marks
        )
    )


@pytest.mark.parametrize("model", STAR_MODELS, ids=lambda model: model.name)
def test_merge_shuffles_changes_but_not_stored_result(
    spark, sources, configure, tmp_path, model
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    warehouse = Warehouse(spark, str(tmp_path), sources.get, [model])
    warehouse.refresh_all({"orders": 1, "shops": 1})
    assert (
        0 < count_shuffled_rows(warehouse.read_fresh(model.name)) < FACT_ROW_COUNT / 10
    )
    warehouse.refresh(model.name, {"orders": 1}, UNLIMITED)
    assert (
        0 < count_shuffled_rows(warehouse.read_fresh(model.name)) < FACT_ROW_COUNT / 10
    )


def test_star_query_refresh_reads_stored_rows_once(sources, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    model = STAR_MODELS[1]
    inputs = [sources["orders"], sources["shops"]]
    cold_df = write_partitioned(
        model.build(*[source.as_of(1) for source in inputs]), f"{tmp_path}/cold"
    )
    stored_df, rows_read = with_read_counter(cold_df)
    merged = model.merge(stored_df, *[source.layers(1) for source in inputs])
    assert len(union_all([merged.hot, merged.retracted]).collect()) == 1000 + 2 * 99
    assert rows_read.value == FACT_ROW_COUNT - 1000


@pytest.mark.parametrize("most_literals", [0, 2000])
def test_star_query_refresh_handles_null_keys_duplicates_and_no_stale_rows(
    spark, configure, monkeypatch, tmp_path, most_literals
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(sizing, "_MAX_LITERALS", most_literals)
    tables = InMemorySources(
        spark,
        orders=("id int, shop int", ["id"]),
        shops=("shop_id int, city string", ["shop_id"]),
    )
    tables.commit(
        "orders", [(1, 1), (1, 1), (2, None), (None, 1), (3, 2), (4, 1), (5, 1)]
    )
    tables.commit("shops", [(1, "old"), (None, "nowhere")])
    warehouse = tables.warehouse(tmp_path, STAR_MODELS[1])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    warehouse.refresh("written")
    checkpoints_before = set(checkpoint_dir.iterdir())
    tables.commit("shops", [(9, "unused")])
    assert warehouse.refresh("written", limits=UNLIMITED).result_rows == 3
    tables.commit("orders", [(4, 2), (4, 2), (None, 2), (6, None)], deletes=[5])
    tables.commit("shops", [(1, None), (2, "late"), (None, "elsewhere")])
    run = warehouse.refresh("written", limits=UNLIMITED)
    assert (run.refresh_mode, run.rows_added, run.rows_updated, run.rows_excluded) == (
        "incremental",
        1,
        2,
        1,
    )
    assert_rows_equal(warehouse.read("written"), [(1, None), (3, "late"), (4, "late")])
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_models_at_different_snapshots_share_one_source_count(spark, table, tmp_path):
    snapshot_ids = [1, 1, 1, 1, 2, 4, 4, None]
    df, rows_read = with_read_counter(
        table(
            [(7, snapshot_id) for snapshot_id in snapshot_ids],
            "id int, snapshot_id bigint",
        )
    )
    pins = {"empty": {"events": 0}, "early": {"events": 1}, "late": {"events": 3}}
    models = [RowWise(name=name, source="events") for name in [*pins, "new"]]
    warehouse = Warehouse(spark, str(tmp_path), lambda name: Source(name, df), models)
    hot_row_counts = warehouse.count_hot_rows(pins)
    marks = [
        warehouse.refresh(name, pins[name], counted=hot_row_counts).marks["events"]
        for name in pins
    ]
    assert [(mark.snapshot_id, mark.rows) for mark in marks] == [(0, 0), (1, 4), (3, 5)]
    assert rows_read.value == (1 + len(pins)) * len(snapshot_ids)
    rows_read.value = 0
    runs = {run.model_name: run for run in warehouse.refresh_all()}
    assert rows_read.value == (1 + len(models)) * len(snapshot_ids)
    assert {run.marks["events"].snapshot_id for run in runs.values()} == {4}
    metrics = {
        name: (run.source_change_pct, run.marks["events"].rows)
        for name, run in runs.items()
    }
    assert metrics == {
        "empty": (None, 7),
        "early": (75.0, 7),
        "late": (40.0, 7),
        "new": (None, 8),
    }


def test_refresh_writes_only_changes_until_compaction_is_due(spark, sources, tmp_path):
    model = replace(STAR_MODELS[0], compaction=CompactionPolicy(max_snapshots=1))
    warehouse = Warehouse(spark, str(tmp_path), sources.get, [model])
    for pins in ({"orders": 1, "shops": 1}, {"orders": 1}, {}):
        warehouse.refresh_all(pins)
    rows_written = [
        snapshot.added_records
        for snapshot in SnapshotTable(spark, f"{tmp_path}/{model.name}").snapshots()
    ]
    assert rows_written == [FACT_ROW_COUNT - 1000, 2 * 99, FACT_ROW_COUNT]
    assert len(warehouse.read(model.name).inputFiles()) == 8


@pytest.mark.parametrize("model", STAR_MODELS, ids=lambda model: model.name)
def test_skewed_foreign_key_triggers_skew_join(sources, configure, model):
    configure(SKEW_SETTINGS)
    orders = sources["orders"].rows.repartition(8, "id").filter(rand() >= 0)
    assert "skew=true" in get_executed_plan(
        model.evaluate(orders, sources["shops"].as_of())
    )


@pytest.mark.parametrize(("last_id", "is_broadcast"), [(10, True), (5000, False)])
def test_keys_are_broadcast_only_if_measured_size_is_small(
    sources, configure, last_id, is_broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    orders = sources["orders"].rows
    keys = broadcast_if_small(orders.filter(col("id") < last_id).select("id"), orders)
    assert (
        "BroadcastHashJoin" in get_executed_plan(semi_join_keys(orders, keys))
    ) == is_broadcast


def test_hot_row_scan_uses_partition_pruning(spark):
    plan = get_executed_plan(ticker_hot_rows(spark, data_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_id#\w+ > \d+", plan)
