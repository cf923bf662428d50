"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freshet import Source, Warehouse
from freshet.plans.models import Model
from freshet.sources.local import local_rows

BASE_TIMESTAMP = datetime(2026, 3, 1, tzinfo=UTC)


def data_dir(name: str) -> str:
    """Return the path to a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (a fixed UTC midnight) offset by ``seconds``."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that tiny floating-point differences do not reorder them."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:9]} against {expected_rows[:9]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = pa.table(connect_duckdb(input_dir).sql(sql))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class InMemorySources:
    """In-memory versioned source tables that tests update one commit at a time."""

    def __init__(
        self, spark: SparkSession, **tables: tuple[str, Sequence[str]]
    ) -> None:
        self.spark = spark
        self.snapshot_id = 0
        self._tables = tables
        self._rows: dict[str, list[tuple]] = {name: [] for name in tables}

    def commit(
        self, name: str, rows: Iterable[tuple] = (), deletes: Iterable[object] = ()
    ) -> int:
        """Commit new rows and deletes (keyed by the first column) as one snapshot and return its ID."""
        self.snapshot_id += 1
        columns, key_columns = self._tables[name]
        null_padding = [None] * columns.count(",")
        changes = [(*row, "upsert") if key_columns else row for row in rows] + [
            (key, *null_padding, "delete") for key in deletes
        ]
        self._rows[name] += [(*change, self.snapshot_id) for change in changes]
        return self.snapshot_id

    def forget(self, name: str) -> None:
        """Drop all rows committed so far, so that any attempt to reread them shows in the result."""
        self._rows[name] = []

    def open(self, name: str) -> Source:
        """Return a ``Source`` for the table's current state."""
        columns, key_columns = self._tables[name]
        schema = (
            f"{columns}, op string, snapshot_id bigint"
            if key_columns
            else f"{columns}, snapshot_id bigint"
        )
        return Source(
            name, local_rows(self.spark, self._rows[name], schema), key_columns
        )

    def warehouse(self, root: Path, *models: Model) -> Warehouse:
        """Create a warehouse backed by these source tables."""
        return Warehouse(self.spark, str(root), self.open, models)
