"""Tests for models declared in SQL and TOML files and for the CLI that runs them."""

import json

import pytest

from freshet import Lake, Project
from freshet.cli import main
from freshet.plans.project import DeclarationError, Table, declare_model
from freshet.plans.sql import run_sql_model
from tests.support import assert_rows_equal, timestamp_at, data_dir

PROJECT_FILES = {
    "tables.toml": '[orders]\ncolumns = "id int, price int, op string, snapshot_id bigint"\nkey = ["id"]',
    "models/dear.sql": "SELECT id, price FROM {{ ref('orders') }} WHERE price >= 10",
    "models/dear.toml": 'kind = "row_wise"\nkey = ["id"]\nlimits = { max_change_pct = 100 }',
    "models/bands.sql": "SELECT band, count(DISTINCT price) AS prices FROM {{ ref('dear') }} GROUP BY band",
    "models/bands.toml": 'kind = "grouped"\ngroup_by = ["band"]\nderive = { band = "price DIV 10" }',
    "models/widest.sql": 'SELECT max(prices) AS prices FROM {{ref("bands")}};',
}


@pytest.fixture
def project(tmp_path):
    (tmp_path / "project" / "models").mkdir(parents=True)
    for name, text in PROJECT_FILES.items():
        (tmp_path / "project" / name).write_text(text)
    return tmp_path / "project"


def test_project_lifecycle_from_first_run_to_definition_change(
    spark, table, tmp_path, project, capsys
):
    def commit(rows):
        orders = table(rows, Project.load(project).tables["orders"].columns)
        orders.write.mode("append").partitionBy("snapshot_id").parquet(
            str(tmp_path / "orders.parquet")
        )

    def run_cli(*args):
        main(
            [
                *args,
                "--project",
                str(project),
                "--data",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "results"),
            ]
        )
        return capsys.readouterr().out

    commit([(1, 5, "upsert", 1), (2, 11, "upsert", 1), (3, 25, "upsert", 1)])
    assert "dear: stale, last materialized never" in run_cli("status")
    assert "dear: full, 2 rows" in run_cli("run")
    commit([(1, 12, "upsert", 2), (3, None, "delete", 2)])
    run_cli(
        "query",
        "SELECT band, (SELECT prices FROM widest) AS most FROM bands",
        "--output",
        str(tmp_path / "answer"),
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [(1, 2)])
    assert run_cli("verify").count(": 0 rows differ") == 3
    assert (
        run_cli("run", "--model", "dear")
        == "dear: incremental, 2 rows (1 added, 0 updated, 1 excluded)\n"
    )
    assert "ROW_BASED" in run_cli("history")
    assert "|widest|orders|1|3|true|" in run_cli("lineage").replace(" ", "")
    (project / "models" / "dear.sql").write_text(
        "SELECT id, price FROM {{ ref('orders') }}"
    )
    assert "dear: invalid" in run_cli("status")


def test_cli_publish_and_ingest_deliver_frames_to_model(spark, table, tmp_path, capsys):
    # Synthetic ticker event.
    event = {**dict.fromkeys("cpPhlvn", 1), "s": "ABCUSDT", "q": 50, "E": 0}
    frames = table(
        [(1, timestamp_at(0), json.dumps([event, event])), (2, timestamp_at(0), "[")],
        "frame_id bigint, received_at timestamp, payload string",
    )
    frames.write.parquet(f"{tmp_path}/frames")
    stream_args = f"--topic {tmp_path}/topic --backfill --checkpoint {tmp_path}"
    main(
        f"publish {stream_args}/out --frames {tmp_path}/frames --quarantine {tmp_path}/bad --min-quote-volume 50".split()
    )
    main(
        f"ingest {stream_args}/in --table from_cli.ticker --location {tmp_path}/ticker".split()
    )
    assert "batch 0: 2 messages" in capsys.readouterr().out
    assert (
        spark.table("from_cli.ticker").count(),
        spark.read.parquet(f"{tmp_path}/bad").count(),
    ) == (2, 1)
    catalog_table = Table(
        "catalog", "from_cli.ticker", derive={"snapshot_id": "commit_id"}
    )
    for source_table in (Table("commits", "ticker"), catalog_table):
        lake = Lake(spark, str(tmp_path), Project({"ticks": source_table}, {}))
        model = declare_model(
            "symbols", "SELECT DISTINCT symbol FROM {{ ref('ticks') }}", {}
        )
        assert lake.warehouse(model).refresh("symbols").result_rows == 1


def test_load_missing_from_snapshot_log_is_not_read(table, tmp_path, project, capsys):
    log_schema = "table_name string, snapshot_id bigint"
    with (project / "tables.toml").open("a") as tables_file:
        tables_file.write(f'\n[snapshot_log]\ncolumns = "{log_schema}"')
    table([("orders", 1)], log_schema).write.parquet(f"{tmp_path}/snapshot_log.parquet")
    orders = table(
        [(1, 10, "upsert", 1), (2, 10, "upsert", 2)],
        Project.load(project).tables["orders"].columns,
    )
    orders.write.parquet(f"{tmp_path}/orders.parquet")
    main(
        f"run --model dear --project {project} --data {tmp_path} --warehouse {tmp_path}/results".split()
    )
    assert "dear: full, 1 rows" in capsys.readouterr().out


def test_logged_schema_change_invalidates_model_and_forces_full_refresh(
    table, tmp_path, project, capsys
):
    log_schema = "table_name string, snapshot_id bigint, schema_json string"
    with (project / "tables.toml").open("a") as tables_file:
        tables_file.write(f'\n[snapshot_log]\ncolumns = "{log_schema}"')

    def commit_and_run_cli(snapshot_id, schema):
        order = table(
            [(snapshot_id, 10, "upsert", snapshot_id)],
            Project.load(project).tables["orders"].columns,
        )
        order.write.parquet(f"{tmp_path}/orders.parquet", mode="append")
        log_entry = table([("orders", snapshot_id, schema)], log_schema)
        log_entry.write.parquet(f"{tmp_path}/snapshot_log.parquet", mode="append")
        for command in ("status", "run"):
            main(
                f"{command} --model dear --project {project} --data {tmp_path} --warehouse {tmp_path}/results".split()
            )
        return [line.split(",")[0] for line in capsys.readouterr().out.splitlines()]

    assert commit_and_run_cli(1, "narrow") == ["dear: stale", "dear: full"]
    assert commit_and_run_cli(2, "narrow") == ["dear: stale", "dear: incremental"]
    assert commit_and_run_cli(3, "wider") == ["dear: invalid", "dear: full"]


def test_cli_runs_job(spark, capsys):
    main(["job", "row_count", "--data", data_dir("sf0.001")])
    assert (
        f"{Lake(spark, data_dir('sf0.001')).table('ticker').count()}|"
        in capsys.readouterr().out
    )


def test_sql_allows_literal_braces_and_repeated_refs(spark):
    sql = "SELECT '{a}' AS text FROM {{ ref('args') }} AS x JOIN {{ ref('args') }} AS y USING (id)"
    assert_rows_equal(run_sql_model(spark, sql, args=spark.range(1)), [("{a}",)])


@pytest.mark.parametrize(
    ("sql", "declaration", "complaint"),
    [
        ("SELECT 1", {}, "needs SQL that reads an input"),
        ("FROM {{ ref('a') }}", {"kind": "cube"}, "no kind 'cube'"),
        ("FROM {{ ref('a') }}", {"kind": "top_k", "k": 3}, "order"),
        ("FROM {{ ref('a') }}", {"kind": "row_wise", "colour": "red"}, "colour"),
        ("FROM {{ ref('a') }}", {"kind": "latest", "order": ["t"]}, "needs a key"),
        (
            "FROM {{ ref('a') }}, {{ ref('b') }}",
            {"kind": "row_wise"},
            "takes one input",
        ),
        (
            "FROM {{ ref('a') }}, {{ ref('b') }}",
            {"kind": "star_join", "fact": "a", "key": ["id"], "dimensions": []},
            "are declared",
        ),
        (None, {"kind": "star_join", "fact": "a", "dimensions": []}, "needs a key"),
        (
            None,
            {"kind": "star_join", "fact": "a", "key": ["id"]},
            "does not declare 'dimensions'",
        ),
    ],
)
def test_invalid_declaration_raises_descriptive_error(sql, declaration, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        declare_model("faulty", sql, declaration)


def test_unknown_input_is_rejected(project):
    (project / "models" / "stray.sql").write_text("SELECT * FROM {{ ref('nowhere') }}")
    with pytest.raises(DeclarationError, match="nowhere"):
        Project.load(project)


def test_changing_limits_does_not_invalidate_model():
    sql = "FROM {{ ref('a') }}"
    assert (
        declare_model("m", sql, {"limits": {"max_joins": 9}}).version
        == declare_model("m", sql, {}).version
    )
