"""Tests for reports, using synthetic logs with gaps, cycles and boundary values."""

from freshet import Limits
from freshet.reports import models, runs, snapshots
from freshet.reports.keys import DeclaredKey, audit_keys
from freshet.reports.topics import audit_partitions
from freshet.sources.layout import write_partitioned
from freshet.sources.topics import MESSAGE_COLUMNS
from tests.support import InMemorySources, assert_rows_equal, timestamp_at

SNAPSHOT_LOG_SCHEMA = "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp, schema_json string"
MODEL_REFS_SCHEMA = "model_name string, input_name string, join_type string"
MODEL_RUNS_SCHEMA = "run_id bigint, model_name string, source_table string, source_snapshot_id bigint, materialized_at timestamp"


def test_history_skips_rolled_back_commits_and_stops_at_cycles_and_cross_table_parents(
    table,
):
    entries = [
        (1, "a", 4),
        (2, "a", 1),
        (3, "a", 1),
        (4, "a", 3),
        (5, "b", None),
        (6, "b", 2),
    ]
    log_df = table(
        [
            (*entry, timestamp_at(0), "new" if entry[0] == 4 else "old")
            for entry in entries
        ],
        SNAPSHOT_LOG_SCHEMA,
    )
    assert_rows_equal(
        snapshots.history_report(log_df).select(
            "snapshot_id", "steps_from_head", "schema_changed"
        ),
        [
            (1, 2, False),
            (2, None, False),
            (3, 1, False),
            (4, 0, True),
            (5, None, False),
            (6, 0, False),
        ],
    )


def test_reports_freshness_and_propagates_staleness_downstream(table):
    log_df = table(
        [(1, "t", None, timestamp_at(0), "old"), (3, "t", 1, timestamp_at(1), "new")],
        SNAPSHOT_LOG_SCHEMA,
    )
    marks = [
        ("fresh", "t", 3),
        ("invalid", "t", 1),
        ("expired", "t", 2),
        ("loop", "expired", 0),
        ("loop", "loop", 0),
    ]
    refs_df = table(
        [
            (model, source, None)
            for model, source, _ in [*marks, *marks, ("unrun", "nowhere", 0)]
        ],
        MODEL_REFS_SCHEMA,
    )
    runs_df = table(
        [(i, *mark, timestamp_at(i)) for i, mark in enumerate(marks)], MODEL_RUNS_SCHEMA
    )
    assert_rows_equal(
        models.freshness_report(refs_df, runs_df, log_df).select(
            "model_name", "freshness", "pending_snapshots"
        ),
        [
            ("fresh", "fresh", 0),
            ("invalid", "invalid", 1),
            ("expired", "stale", 1),
            ("loop", "fresh", 0),
            ("unrun", "stale", 0),
        ],
    )
    staleness_df = models.upstream_staleness(refs_df, runs_df, log_df).filter(
        "model_name IN ('fresh', 'loop')"
    )
    assert_rows_equal(staleness_df, [("fresh", 0, None, True), ("loop", 1, 1, False)])


def test_refresh_decisions_use_per_model_limits_and_warn_on_full_refresh(
    spark, table, caplog
):
    sources = InMemorySources(spark, t=("id int", []))
    for row_count in (99, 1, 5):
        sources.commit("t", [(0,)] * row_count)
    cases = {
        "idle": (3, 9),
        "edge": (2, 3),
        "wide": (2, 4),
        "busy": (1, 0),
        "lenient": (1, 4),
        "new": (0, 0),
    }
    refs_df = table(
        [
            (name, "t", join_type)
            for name, (_, join_count) in cases.items()
            for join_type in [None, *["LEFT"] * join_count]
        ],
        MODEL_REFS_SCHEMA,
    )
    runs_df = table(
        [
            (0, name, "t", snapshot_id, timestamp_at(0))
            for name, (snapshot_id, _) in cases.items()
        ],
        MODEL_RUNS_SCHEMA,
    )
    decisions_df = models.refresh_decisions(
        refs_df,
        runs_df,
        [sources.open("t")],
        limits_by_model={"lenient": Limits(10, 4)},
    )
    assert dict(decisions_df.select("model_name", "decision").collect()) == {
        "idle": "skip",
        "edge": "incremental",
        "wide": "full_joins",
        "busy": "full_change",
        "lenient": "incremental",
        "new": "full_first_run",
    }
    models.warn_on_full_refreshes(decisions_df)
    assert sorted(message.split()[0] for message in caplog.messages) == [
        "busy",
        "new",
        "wide",
    ]


def test_run_consumes_snapshots_logged_since_previous_run(table):
    log_df = table(
        [
            (2, "t", None, timestamp_at(5), ""),
            (4, "t", 2, timestamp_at(9), ""),
            (6, "t", 4, timestamp_at(7), ""),
        ],
        SNAPSHOT_LOG_SCHEMA,
    )
    runs_df = table(
        [
            (i, "m", "t", snapshot_id, timestamp_at(i))
            for i, snapshot_id in enumerate([3, 6, 6, 1])
        ],
        MODEL_RUNS_SCHEMA,
    )
    assert_rows_equal(
        runs.consumed_ranges(runs_df, log_df).select(
            "run_id", "previous_snapshot_id", "snapshots_consumed", "oldest_change_at"
        ),
        [
            (0, None, 1, timestamp_at(5)),
            (1, 3, 2, timestamp_at(7)),
            (2, 6, 0, None),
            (3, 6, 0, None),
        ],
    )


def test_lost_offsets_are_counted_across_bitmap_word_boundaries(table):
    partitions = {
        0: range(-70, 200),
        1: [62, 63, 65],
        2: [62, 64, 127, 10**12],
        3: [63],
    }
    rows = [
        (offset, partition, None, None, timestamp_at(0))
        for partition, offsets in partitions.items()
        for offset in offsets
    ]
    assert_rows_equal(
        audit_partitions(table(rows, MESSAGE_COLUMNS)).select(
            "msg_partition", "lost_offsets", "gap_count", "top_key_messages"
        ),
        [(0, 0, 0, 0), (1, 1, 1, 0), (2, 10**12 - 65, 3, 0), (3, 0, 0, 0)],
    )


def test_key_audit_writes_each_duplicate_key(spark, table, tmp_path):
    df = table(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "a")],
        "id int, value string",
    )
    audit_keys([DeclaredKey("rows", df, ["id"], [])], f"{tmp_path}/offenders")
    expected = [("rows", '{"id":1}', 2, False), ("rows", '{"id":2}', 3, True)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/offenders"), expected)


def test_list_files_matches_files_on_disk(table, tmp_path):
    df = write_partitioned(
        table([(1, 7), (2, 7), (3, 8)], "id int, load int"), f"{tmp_path}/rows", "load"
    )
    paths_by_load = {
        load_id: next(tmp_path.glob(f"rows/load={load_id}/*.parquet"))
        for load_id in (7, 8)
    }
    expected = [
        (f"file:{path}", path.stat().st_size, load_id, 9 - load_id)
        for load_id, path in paths_by_load.items()
    ]
    assert_rows_equal(snapshots.list_files(df, "load"), expected)
