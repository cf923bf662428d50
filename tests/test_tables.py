"""Tests for versioned sources, snapshot tables and catalog tables."""

import os
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from freshet.retail.tables import RetailTables
from freshet.scratch import create_scratch_namespace
from freshet.sources import files
from freshet.sources.iceberg import IcebergSource
from freshet.sources.layout import BucketSpec
from freshet.sources.snapshots import OVERWRITE, NamedSnapshotTable, SnapshotTable
from freshet.sources.versioned import MIN_SNAPSHOT_ID, read_as_of
from freshet.streaming.runner import exactly_once_sink
from tests.support import InMemorySources, assert_rows_equal, timestamp_at

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in range(1, 5))
DATE_SCHEMA = "id int, day date"


def test_read_as_of_accepts_snapshot_id_or_timestamp(spark, table):
    sources = InMemorySources(spark, stores=("id int, city string", ["id"]))
    sources.commit("stores", [(1, "first"), (1, "first")])
    sources.commit("stores", deletes=[1])
    sources.commit("stores", [(1, "returned")])
    log_df = table(
        [
            (1, "stores", timestamp_at(0)),
            (2, "stores", timestamp_at(10)),
            (3, "stores", timestamp_at(20)),
            (4, "other", timestamp_at(0)),
        ],
        "snapshot_id bigint, table_name string, committed_at timestamp",
    )
    for as_of, expected_cities in (
        (1, ["first"]),
        (2, []),
        (timestamp_at(-1), []),
        (timestamp_at(9), ["first"]),
        (timestamp_at(20), ["returned"]),
    ):
        assert [
            row.city
            for row in read_as_of(sources.open("stores"), as_of, log_df).collect()
        ] == expected_cities


def test_snapshots_stay_readable_after_append_and_overwrite(spark, table, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "day")
    first = snapshot_table.append(
        table([(1, JANUARY), (2, FEBRUARY), (3, None)], DATE_SCHEMA)
    )
    snapshot_table.stage(table([(99, JANUARY)], DATE_SCHEMA))
    second = snapshot_table.append(table([(4, JANUARY)], DATE_SCHEMA))
    third = snapshot_table.commit(
        snapshot_table.stage(
            table([(5, FEBRUARY)], DATE_SCHEMA),
            OVERWRITE,
            ["day=2026-01-01", "day=2026-02-01"],
        )
    )
    snapshot_table.commit(snapshot_table.stage(table([], DATE_SCHEMA), OVERWRITE))
    reopened = SnapshotTable(spark, str(tmp_path), "day")
    assert_rows_equal(
        reopened.read(second.snapshot_id),
        [(1, JANUARY), (2, FEBRUARY), (3, None), (4, JANUARY)],
    )
    assert_rows_equal(
        reopened.read(second.snapshot_id, after=first.snapshot_id), [(4, JANUARY)]
    )
    assert_rows_equal(reopened.read(third.snapshot_id), [(3, None), (5, FEBRUARY)])
    assert (
        len(
            reopened.read(
                second.snapshot_id, partitions=["day=2026-02-01"]
            ).inputFiles()
        )
        == 1
    )
    assert reopened.read().columns == ["id", "day"] and reopened.read().isEmpty()
    assert_rows_equal(
        reopened.log().select("parent_id", "added_records"),
        [
            (None, 3),
            (first.snapshot_id, 1),
            (second.snapshot_id, 1),
            (third.snapshot_id, 0),
        ],
    )


def test_columns_missing_from_commit_are_read_as_null(spark, table, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    first = snapshot_table.append(table([(1, "old")], "id int, note string"))
    second = snapshot_table.append(table([(2, MARCH)], DATE_SCHEMA))
    assert_rows_equal(
        snapshot_table.as_source("rows").rows,
        [(1, "old", None, first.snapshot_id), (2, None, MARCH, second.snapshot_id)],
    )


def test_open_table_sees_commits_from_another_writer(spark, table, tmp_path):
    reader = SnapshotTable(spark, str(tmp_path))
    writer = SnapshotTable(spark, str(tmp_path))
    for num_commits, expected_count in ((1, 1), (2, 3)):
        for _ in range(num_commits):
            writer.append(table([(1,)], "id int"))
        assert reader.read().count() == expected_count
    writer.commit(writer.stage(table([(2,)], "id int"), OVERWRITE))
    with pytest.raises(ValueError, match="overwritten"):
        reader.as_source("rows")


def test_batch_commit_reads_only_log_tail(spark, table, tmp_path, monkeypatch):
    def open_table():
        return NamedSnapshotTable(
            spark, table_name, str(tmp_path), DATE_SCHEMA, "day", ""
        )

    table_name = f"{create_scratch_namespace(spark, 'long')[0]}.rows"
    df = table([(1, JANUARY)], DATE_SCHEMA)
    writer = open_table()
    history = [
        writer.append(df),
        *[
            writer.commit(writer.stage_nothing(), batch=f"stream/{n}")
            for n in range(150)
        ],
    ]
    exactly_once_sink(writer)(df, "stream/150")
    assert (
        SnapshotTable(spark, str(tmp_path))
        .snapshots(history[-1].snapshot_id)[77]
        .summary
        == history[77].summary
    )

    opened_paths = []
    original_read_text = files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda spark, path: opened_paths.append(path)
        or original_read_text(spark, path),
    )
    monkeypatch.delattr(DataFrameReader, "text")
    reopened = open_table()
    for batch_id in ("stream/150", "stream/151"):
        exactly_once_sink(reopened)(df, batch_id)
    assert (
        reopened.read(after=history[-1].snapshot_id).count() == 2
        and len(opened_paths) <= 3
    )


def test_iceberg_source_reads_by_native_snapshot_id(spark, table, monkeypatch):
    captured_options = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    spark.range(1).createOrReplaceTempView("iceberg_rows")
    history_df = table(
        [
            (timestamp_at(0), 90, True),
            (timestamp_at(1), 50, False),
            (timestamp_at(2), 7, True),
        ],
        "made_current_at timestamp, snapshot_id bigint, is_current_ancestor boolean",
    )
    source = IcebergSource(
        "rows", spark.range(1), table="iceberg_rows", history=history_df
    )
    first_micros, last_micros = (
        int(timestamp_at(seconds).timestamp() * 1e6) for seconds in (0, 2)
    )
    assert_rows_equal(source.as_of(last_micros - 1), [(0, first_micros)])
    assert_rows_equal(source.changes(first_micros), [(0, last_micros)])
    assert (
        source.changes(last_micros).isEmpty()
        and source.changes(MIN_SNAPSHOT_ID, first_micros - 1).isEmpty()
    )
    assert captured_options == [
        {"versionAsOf": 90},
        {"start-snapshot-id": 90, "end-snapshot-id": 7},
    ]
    with pytest.raises(LookupError, match="expired"):
        source.changes(first_micros - 1)


def test_bucket_read_supports_relative_path_and_raises_on_missing_directory(
    spark, tmp_path
):
    bucket_spec = BucketSpec(["id"], 2)
    df = spark.range(10)
    path = os.path.relpath(tmp_path / "buckets")
    with pytest.raises(FileNotFoundError):
        bucket_spec.read(spark, path, df.schema)
    bucket_spec.write(bucket_spec.arrange(df), path)
    assert len(list((tmp_path / "buckets").glob("*.parquet"))) == 2
    assert_rows_equal(bucket_spec.read(spark, path, df.schema), df)


def test_bucket_count_scales_with_row_count(spark):
    bucket_counts = [
        BucketSpec.for_size(spark, ["id"], row_count).count
        for row_count in (0, 10**6, 10**12, 10**15)
    ]
    assert bucket_counts == [1, 8, 50_001, 100_000]


def test_atomic_write_does_not_overwrite_existing_log_entry(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/entry", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/entry", "second")
    assert (tmp_path / "entry").read_text() == "first"


def test_named_table_exposes_only_committed_snapshots_and_syncs_on_open(
    spark, table, tmp_path
):
    table_name = f"{create_scratch_namespace(spark, 'named')[0]}.rows"
    named_table = NamedSnapshotTable(
        spark,
        table_name,
        str(tmp_path),
        "id int COMMENT 'The id', day date",
        "day",
        "It's dated",
    )
    named_table.append(table([(1, JANUARY), (2, None)], DATE_SCHEMA))
    named_table.stage(table([(99, JANUARY)], DATE_SCHEMA))
    SnapshotTable(spark, str(tmp_path), "day").append(table([(3, MARCH)], DATE_SCHEMA))
    NamedSnapshotTable(spark, table_name, str(tmp_path), DATE_SCHEMA, "day", "ignored")
    assert_rows_equal(
        spark.sql(f"SELECT id, day FROM {table_name}"),
        [(1, JANUARY), (2, None), (3, MARCH)],
    )
    assert spark.catalog.getTable(table_name).description == "It's dated"
    assert spark.catalog.listColumns(table_name)[0].description == "The id"


@pytest.fixture
def retail(spark, tmp_path):
    return RetailTables(
        spark, create_scratch_namespace(spark, "retail")[0], str(tmp_path)
    )


@pytest.fixture
def star(spark):
    sources = InMemorySources(
        spark,
        sales=(
            "transaction_id bigint, sale_price double, item_id bigint, trans_date date, store_id bigint",
            ["transaction_id"],
        ),
        stores=(
            "id bigint, manager string, city string, state string, zip string, region string",
            ["id"],
        ),
        items=("id bigint, cost double, vendor string, category string", ["id"]),
    )
    sources.commit(
        "sales",
        [
            (n, 1.0, 1, day, 1)
            for n, day in enumerate([JANUARY, FEBRUARY, FEBRUARY, MARCH, None])
        ],
    )
    sources.commit("stores", [(1, *"abcde")])
    return sources


def test_reload_is_idempotent_and_removes_deleted_rows(retail, star):
    def load_and_count_rows():
        retail.load(*[star.open(name).as_of() for name in ("sales", "stores", "items")])
        return retail.contents().groupBy("table_name").sum("row_count")

    for _ in range(2):
        assert_rows_equal(
            load_and_count_rows(),
            [("sales_transactions", 5), ("stores", 1), ("item_catalog", 0)],
        )
    star.commit("sales", deletes=[0, 4])
    star.commit("stores", deletes=[1])
    assert_rows_equal(
        load_and_count_rows(),
        [("sales_transactions", 3), ("stores", 0), ("item_catalog", 0)],
    )


def test_in_place_refresh_does_not_rewrite_unaffected_partitions(
    spark, retail, star, tmp_path
):
    watermark = star.snapshot_id
    retail.load_sales(star.open("sales").as_of())
    january_dir = tmp_path / "sales_transactions" / "trans_month=2026-01-01"
    mtimes_before = {path: path.stat().st_mtime_ns for path in january_dir.iterdir()}
    star.commit(
        "sales", [(4, 2.0, 1, APRIL, 1), (3, 2.0, 1, FEBRUARY, 1)], deletes=[1, 77]
    )
    outcomes = retail.refresh_sales(star.open("sales").layers(watermark))
    assert [outcomes[partition] for partition in sorted(outcomes)] == [
        "kept",
        "rewritten",
        "dropped",
        "created",
        "dropped",
    ]
    retail.refresh_sales(star.open("sales").layers(watermark))
    assert_rows_equal(
        retail.monthly_sales(), [(JANUARY, 1, 1.0), (FEBRUARY, 2, 3.0), (APRIL, 1, 2.0)]
    )
    assert {
        path: path.stat().st_mtime_ns for path in january_dir.iterdir()
    } == mtimes_before
    assert_rows_equal(spark.read.parquet(str(january_dir.parent)), retail.sales.read())


def test_incremental_refresh_refuses_to_overwrite_partitions_missing_from_catalog(
    spark, retail, star, tmp_path
):
    watermark = star.snapshot_id
    retail.load_sales(star.open("sales").as_of())
    star.commit("sales", [(9, 1.0, 1, JANUARY, 1)])
    new_namespace_tables = RetailTables(
        spark, create_scratch_namespace(spark, "retail")[0], str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="load it in full first"):
        new_namespace_tables.refresh_sales(star.open("sales").layers(watermark))
