"""Access to a directory of Parquet tables through the project that defines them."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from freshet.plans.models import Model
from freshet.plans.pinning import Pins
from freshet.plans.project import Project
from freshet.plans.sql import with_derived
from freshet.plans.warehouse import Warehouse
from freshet.scratch import scratch_dir
from freshet.sources.iceberg import iceberg_source
from freshet.sources.snapshots import SnapshotTable
from freshet.sources.versioned import MIN_SNAPSHOT_ID, Source, pins_at

BUILT_IN_PROJECT = Project.load(resources.files("freshet") / "project")


class Lake:
    """Reader for a project's tables. Each defaults to the file or directory ``NAME.parquet`` under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, project: Project = BUILT_IN_PROJECT
    ) -> None:
        self.spark = spark
        self.path = path
        self.project = project

    def table(self, name: str) -> DataFrame:
        """Read a table's raw rows and add any derived columns."""
        table_spec = self.project.tables[name]
        location = table_spec.location or f"{name}.parquet"
        path = location if "://" in location else posixpath.join(self.path, location)
        if table_spec.format in ("catalog", "iceberg"):
            df = self.spark.table(location)
        elif table_spec.format == "commits":
            df = SnapshotTable(self.spark, path).as_source(name).rows
        else:
            df = self.spark.read.schema(table_spec.columns).parquet(path)
        return with_derived(df, table_spec.derive)

    def source(self, name: str) -> Source:
        """Return a table as a snapshot-versioned source for models."""
        table_spec = self.project.tables[name]
        if table_spec.format == "iceberg":
            return iceberg_source(self.spark, name, table_spec.location)
        return Source(name, self.table(name), table_spec.key)

    def sources(self) -> list[Source]:
        """Return all versioned tables as model sources."""
        return [
            self.source(name)
            for name, table_spec in self.project.tables.items()
            if table_spec.versioned
        ]

    def current(self, name: str) -> DataFrame:
        """Return the current state of a source, with all upserts and deletes applied."""
        return self.source(name).as_of()

    def marks(self, *model_names: str) -> dict[str, int]:
        """Return each table's watermark: the highest snapshot ID read by any of these models, per ``model_runs``."""
        runs = self.table("model_runs").filter(col("model_name").isin(*model_names))
        runs_by_table = runs.filter(
            col("source_table").isin(*self.project.tables)
        ).groupBy("source_table")
        return dict.fromkeys(self.project.tables, MIN_SNAPSHOT_ID) | dict(
            runs_by_table.max("source_snapshot_id").collect()
        )

    def committed(self) -> dict[str, int]:
        """Return each table's latest committed snapshot ID from ``snapshot_log``, if the project has one.

        Pinning reads to these snapshots hides in-progress writes and allows unchanged tables to be detected
        without scanning them.
        """
        if "snapshot_log" not in self.project.tables:
            return {}
        entries = self.table("snapshot_log").filter(
            col("table_name").isin(*self.project.tables)
        )
        return dict(entries.groupBy("table_name").max("snapshot_id").collect())

    def pins_at(
        self, tables: Sequence[str], timestamps: Sequence[datetime]
    ) -> list[dict[str, int]]:
        """Return each table's latest snapshot ID as of each timestamp, according to ``snapshot_log``."""
        return pins_at(self.table("snapshot_log"), tables, timestamps)

    def logged_schema(self, table: str, snapshot_id: int) -> str | None:
        """Return a table's ``schema_json`` from ``snapshot_log`` as of ``snapshot_id``, or None if not logged."""
        snapshot_log = (
            self.table("snapshot_log")
            if "snapshot_log" in self.project.tables
            else None
        )
        if snapshot_log is None or "schema_json" not in snapshot_log.columns:
            return None
        entries = snapshot_log.filter(
            (col("table_name") == table) & (col("snapshot_id") <= snapshot_id)
        )
        latest_entry = (
            entries.orderBy(desc("snapshot_id")).select("schema_json").first()
        )
        return latest_entry and latest_entry.schema_json

    def warehouse(
        self, *models: Model, root: str | None = None, heed_log: bool = True
    ) -> Warehouse:
        """Open a warehouse for ``models`` over these tables, at ``root`` or in a new scratch directory.

        With ``heed_log``, a schema change recorded in ``snapshot_log`` between two pinned snapshots invalidates
        the materialized result.
        """

        def open_source_with_logged_schema(name: str) -> Source:
            return replace(
                self.source(name), logged_schema=partial(self.logged_schema, name)
            )

        root = root or scratch_dir(self.spark, "warehouse")
        return Warehouse(
            self.spark,
            root,
            open_source_with_logged_schema if heed_log else self.source,
            models,
        )

    def warehouse_at(self, watermarks: Pins, *models: Model) -> Warehouse:
        """Create a warehouse with ``models`` materialized as of ``watermarks``, using the current source schemas."""
        warehouse = self.warehouse(*models, heed_log=False)
        warehouse.refresh_all(watermarks)
        return warehouse
