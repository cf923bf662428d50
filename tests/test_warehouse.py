"""Tests for skipped refreshes, the circuit breaker, invalidation, crash recovery and run records."""

from dataclasses import replace
from graphlib import CycleError

import pytest
from pyspark.sql.functions import col

from freshet import Dimension, Fact, Limits, Warehouse
from freshet.plans.limits import UNLIMITED
from freshet.plans.models import FactJoin, RowWise, StarJoin, Totals
from freshet.plans.results import KeyViolation
from tests.support import InMemorySources, assert_rows_equal

COPY_MODEL = RowWise(
    name="copy", source="events", key=["id"], query=lambda df: df.select("id", "kind")
)
COUNTS_MODEL = Totals(
    name="counts",
    source="copy",
    key=["kind"],
    count="count",
    query=lambda df: df.groupBy("kind").count(),
)


@pytest.fixture
def sources(spark):
    sources = InMemorySources(
        spark, events=("id int, kind int", []), kinds=("id int, label string", ["id"])
    )
    sources.commit("events", [(n, 0) for n in range(100)])
    sources.commit("kinds", [(0, "plain")])
    return sources


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_reads_and_skipped_runs_write_nothing(sources, tmp_path):
    warehouse = sources.warehouse(tmp_path, COUNTS_MODEL, COPY_MODEL)
    assert warehouse.freshness() == {"copy": "stale", "counts": "stale"}
    assert [run.model_name for run in warehouse.refresh_all()] == ["copy", "counts"]
    mtimes_before = get_file_mtimes(tmp_path)
    assert [run.refresh_mode for run in warehouse.refresh_all()] == [
        "skipped",
        "skipped",
    ]
    sources.commit("events", [(100, 0)])
    assert_rows_equal(
        warehouse.sql("SELECT count, (SELECT count(*) FROM Copy) FROM counts"),
        [(101, 101)],
    )
    assert_rows_equal(warehouse.read("counts"), [(0, 100)])
    assert warehouse.freshness() == {"copy": "stale", "counts": "stale"}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_pinned_at_watermark_does_not_scan_source(spark, sources, tmp_path):
    sources.warehouse(tmp_path, COPY_MODEL).refresh("copy", {"events": 1})
    unreadable_source = replace(
        sources.open("events"),
        rows=sources.open("events")
        .rows.repartition(2)
        .filter("raise_error('read') IS NULL"),
    )
    warehouse = Warehouse(
        spark, str(tmp_path), lambda name: unreadable_source, [COPY_MODEL]
    )
    assert warehouse.refresh("copy", {"events": 1}).refresh_mode == "skipped"
    with pytest.raises(ValueError, match="has read up to 1"):
        warehouse.refresh("copy", {"events": 0})


def test_empty_snapshot_advances_watermark_without_rewriting_data(sources, tmp_path):
    warehouse = sources.warehouse(tmp_path, COPY_MODEL)
    warehouse.refresh("copy")
    mtimes_before = get_file_mtimes(tmp_path / "copy" / "data")
    run = warehouse.refresh("copy", {"events": sources.commit("events")})
    assert (run.refresh_mode, run.marks["events"].snapshot_id, run.result_rows) == (
        "incremental",
        3,
        100,
    )
    assert get_file_mtimes(tmp_path / "copy" / "data") == mtimes_before
    assert warehouse.read("copy").count() == 100


@pytest.mark.parametrize(
    ("new_rows", "limits", "mode"),
    [
        (5, Limits(), "incremental"),
        (6, Limits(), "full"),
        (6, Limits(6), "incremental"),
    ],
)
def test_circuit_breaker_trips_only_above_change_limit(
    sources, tmp_path, caplog, new_rows, limits, mode
):
    warehouse = sources.warehouse(tmp_path, replace(COPY_MODEL, limits=limits))
    warehouse.refresh("copy")
    sources.commit("events", [(100 + n, 0) for n in range(new_rows)])
    run = warehouse.refresh("copy")
    assert (run.refresh_mode, run.source_change_pct, run.result_rows) == (
        mode,
        new_rows,
        100 + new_rows,
    )
    assert ("recomputing copy in full" in caplog.text) == (mode == "full")


@pytest.mark.parametrize(
    ("joins", "strategy"), [(3, "DIMENSION_JOIN"), (4, "FORCE_FULL")]
)
def test_circuit_breaker_trips_only_above_join_limit(
    sources, tmp_path, joins, strategy
):
    model = StarJoin(
        name="star",
        fact="events",
        key=["id"],
        dimensions=[Dimension("kinds", "kind", "id")] * joins,
    )
    warehouse = sources.warehouse(tmp_path, model)
    warehouse.refresh("star")
    sources.commit("events", [(100, 0)])
    assert warehouse.refresh("star").strategy_used == strategy


def test_fact_join_recomputes_only_when_both_sides_exceed_change_limit(
    sources, tmp_path
):
    def join_on_kind(events_df, kinds_df):
        return events_df.select("id", "kind").join(
            kinds_df.select(col("id").alias("kind"), "label"), "kind"
        )

    model = FactJoin(
        name="pairs",
        left=Fact("events", ["id"], ["kind"]),
        right=Fact("kinds", ["label"], ["id"]),
        query=join_on_kind,
    )
    warehouse = sources.warehouse(tmp_path, model)
    warehouse.refresh("pairs")
    for new_rows, mode in ((1, "incremental"), (50, "full")):
        sources.commit("events", [(1000 * new_rows + n, 0) for n in range(new_rows)])
        sources.commit("kinds", [(0, mode)])
        assert warehouse.refresh("pairs").refresh_mode == mode
        assert_rows_equal(warehouse.read("pairs"), warehouse.recompute("pairs"))


@pytest.mark.parametrize("cause", ["schema", "definition"])
def test_invalidated_result_is_not_reused(spark, sources, tmp_path, cause):
    def create_warehouse(schema, model):
        def open_source(name):
            return replace(sources.open(name), logged_schema=lambda snapshot_id: schema)

        return Warehouse(spark, str(tmp_path), open_source, [model, COUNTS_MODEL])

    create_warehouse("narrow", COPY_MODEL).refresh_all()
    sources.forget("events")
    sources.commit("events", [(7, 7)])
    args_by_cause = {
        "schema": ("wider", COPY_MODEL),
        "definition": ("narrow", replace(COPY_MODEL, version="2")),
    }
    warehouse = create_warehouse(*args_by_cause[cause])
    assert warehouse.freshness()["copy"] == "invalid"
    assert_rows_equal(warehouse.read_fresh("counts"), [(7, 1)])
    assert warehouse.refresh_all(limits=UNLIMITED)[0].refresh_mode == "full"
    assert_rows_equal(warehouse.read("counts"), [(7, 1)])
    assert set(warehouse.freshness().values()) == {"fresh"}


def test_crash_before_commit_has_no_visible_effect_and_old_results_stay_readable(
    sources, tmp_path
):
    first_run = sources.warehouse(tmp_path, COPY_MODEL).refresh("copy")
    sources.commit("events", [(100, 0)])
    uncommitted_run = sources.warehouse(tmp_path, COPY_MODEL).stage("copy")
    restarted = sources.warehouse(tmp_path, COPY_MODEL)
    assert restarted.last_run("copy") == first_run
    assert restarted.read("copy").count() == 100
    restarted.refresh("copy")
    assert (
        restarted.read("copy").count(),
        restarted.read("copy", first_run.result_snapshot_id).count(),
    ) == (101, 100)
    with pytest.raises(RuntimeError, match="another commit"):
        restarted.commit(uncommitted_run)
    assert_rows_equal(
        restarted.runs().select(
            "source_snapshot_id",
            "strategy_used",
            "refresh_mode",
            "rows_added",
            "source_change_pct",
        ),
        [
            (1, "FORCE_FULL", "full", 100, None),
            (3, "APPEND_ONLY", "incremental", 1, 1.0),
        ],
    )


def test_refresh_fails_on_concurrent_commit(spark, sources, tmp_path):
    other_warehouse = sources.warehouse(tmp_path, COPY_MODEL)
    other_warehouse.refresh("copy")
    sources.commit("events", [(100, 0)])

    def open_after_concurrent_refresh(name):
        other_warehouse.refresh("copy")
        return sources.open(name)

    with pytest.raises(RuntimeError, match="another commit"):
        Warehouse(
            spark, str(tmp_path), open_after_concurrent_refresh, [COPY_MODEL]
        ).refresh("copy")
    assert other_warehouse.read("copy").count() == 101


def test_full_recompute_reports_net_changes_and_downstream_stays_incremental(
    sources, tmp_path
):
    star_model = StarJoin(
        name="copy",
        fact="events",
        key=["id"],
        dimensions=[Dimension("kinds", "kind", "id")],
    )
    sources.commit("kinds", [(1, "rare")])
    sources.commit("events", [(100, 1)])
    warehouse = sources.warehouse(tmp_path, star_model, COUNTS_MODEL)
    warehouse.refresh_all()
    sources.commit("kinds", deletes=[1])
    runs = [
        (run.refresh_mode, run.rows_added, run.rows_excluded)
        for run in warehouse.refresh_all()
    ]
    assert runs == [("full", 0, 1), ("incremental", 0, 1)]
    assert_rows_equal(warehouse.read("counts"), [(0, 100)])


def test_definition_change_propagates_downstream_when_stored_rows_are_unchanged(
    sources, tmp_path
):
    star_model = StarJoin(name="copy", fact="events", key=["id"], dimensions=[])
    sources.warehouse(tmp_path, star_model, COUNTS_MODEL).refresh_all()
    updated_model = replace(
        star_model, version="2", query=lambda df: df.withColumn("kind", col("kind") + 1)
    )
    warehouse = sources.warehouse(tmp_path, updated_model, COUNTS_MODEL)
    warehouse.refresh_all(limits=UNLIMITED)
    assert_rows_equal(warehouse.read("counts"), [(1, 100)])


@pytest.mark.parametrize("full", [False, True])
def test_result_with_duplicate_key_is_not_published(sources, tmp_path, full):
    warehouse = sources.warehouse(tmp_path, replace(COPY_MODEL, check_key=True))
    warehouse.refresh("copy")
    sources.commit("events", [(5, 1)])
    with pytest.raises(KeyViolation, match="'id': 5"):
        warehouse.refresh("copy", full=full)
    assert warehouse.read("copy").count() == 100


def test_bucketed_result_with_null_key_is_not_published(sources, tmp_path):
    sources.commit("events", [(None, 0)])
    with pytest.raises(KeyViolation, match="null"):
        sources.warehouse(tmp_path, replace(COPY_MODEL, bucketed=True)).refresh("copy")


def test_discrepancies_detects_aggregate_declared_as_row_wise(sources, tmp_path):
    warehouse = sources.warehouse(
        tmp_path, RowWise(name="counts", source="events", query=COUNTS_MODEL.query)
    )
    warehouse.refresh_all()
    sources.commit("events", [(100, 0)])
    assert_rows_equal(
        warehouse.discrepancies("counts"), [(0, 100, 1), (0, 1, 1), (0, 101, -1)]
    )


def test_read_fresh_computes_unmaterialized_model_from_sources(sources, tmp_path):
    warehouse = sources.warehouse(tmp_path, COPY_MODEL, COUNTS_MODEL)
    assert_rows_equal(warehouse.read_fresh("counts"), [(0, 100)])
    with pytest.raises(LookupError):
        warehouse.read("counts")
    with pytest.raises(LookupError, match="refreshed first"):
        warehouse.refresh("counts")


def test_cyclic_model_dependencies_are_rejected(sources, tmp_path):
    with pytest.raises(CycleError):
        sources.warehouse(tmp_path, replace(COPY_MODEL, source="counts"), COUNTS_MODEL)


def test_target_refreshes_only_required_models_and_stays_incremental_after_full_upstream_run(
    sources, tmp_path
):
    unrelated_model = replace(COPY_MODEL, name="aside")
    warehouse = sources.warehouse(
        tmp_path,
        replace(COPY_MODEL, limits=Limits(max_change_pct=0)),
        COUNTS_MODEL,
        unrelated_model,
    )
    warehouse.refresh_all()
    sources.commit("events", [(100, 1)])
    runs = warehouse.refresh_all(target="counts")
    assert [(run.model_name, run.refresh_mode) for run in runs] == [
        ("copy", "full"),
        ("counts", "incremental"),
    ]
    assert warehouse.freshness() == {
        "copy": "fresh",
        "counts": "fresh",
        "aside": "stale",
    }
    assert [run.refresh_mode for run in warehouse.refresh_all(target="counts")] == [
        "skipped",
        "skipped",
    ]


def test_record_idle_records_every_run_when_source_is_unchanged(sources, tmp_path):
    warehouse = sources.warehouse(tmp_path, COPY_MODEL, COUNTS_MODEL)
    snapshot_ids = [
        warehouse.refresh_all(record_idle=True)[-1].result_snapshot_id for _ in range(7)
    ]
    assert (
        len(set(snapshot_ids))
        == warehouse.runs().filter("model_name = 'counts'").count()
        == 7
    )
    assert_rows_equal(warehouse.read("counts", snapshot_ids[3]), [(0, 100)])
