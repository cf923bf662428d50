"""Predefined jobs for the built-in project.

Each job takes a session and the data directory, and returns a DataFrame. Any files a job writes go to
new directories under ``spark.checkpoint.dir``. For most jobs, ``sql/NAME.sql`` is an equivalent DuckDB
query over the full tables, which the tests use as the reference result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import (
    analytics,
    audits,
    fleet,
    fresh_reads,
    history,
    ingestion,
    refreshes,
    streams,
)
from freshet.plans.sql import replace_refs

Job = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = Path(__file__).parent / "sql"


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            streams,
            refreshes,
            fresh_reads,
            history,
            audits,
            fleet,
            analytics,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the reference query for each job with an exact SQL equivalent, expanding refs to ``sql/shared``."""
    return {
        path.stem: _expand_sql_refs(path) for path in sorted(_SQL_FOLDER.glob("*.sql"))
    }


@cache
def _expand_sql_refs(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return replace_refs(
        sql,
        lambda name: f"(\n{_expand_sql_refs(_SQL_FOLDER / 'shared' / f'{name}.sql')})",
    )
