"""External Parquet tables in the session's configured catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from freshet.functions.quoting import quote_identifiers, quote_text
from freshet.operators.keys import replace_by_key, semi_join_keys, union_all
from freshet.operators.layers import Layers
from freshet.operators.sizing import broadcast_if_small
from freshet.sources import files
from freshet.sources.layout import (
    NULL_PARTITION,
    rebalance_by_partition,
    partition_folder,
    list_partition_folders,
)


@dataclass(frozen=True)
class CatalogTable:
    """A table named ``namespace.table`` or ``catalog.namespace.table``.

    Attributes:
        location: the data directory. The table is external, so dropping it or a partition does not delete files.
        columns: the fixed schema as DDL, including column comments.
        partition_by: date or integer partition columns.
    """

    spark: SparkSession
    name: str
    location: str
    columns: str
    partition_by: Sequence[str] = ()
    comment: str = ""

    def create(self) -> CatalogTable:
        """Create the namespace and the table if they do not exist."""
        if namespace := quote_identifiers(self.name.split(".")[:-1], "."):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        files.make_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({quote_identifiers(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} ({self.columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            f"COMMENT {quote_text(self.comment)} LOCATION {quote_text(self._uri)}"
        )
        return self

    def read(self) -> DataFrame:
        """Read the table from the catalog by name."""
        return self.spark.table(self._identifier)

    def overwrite(self, df: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Target partitions that receive no rows are truncated, then dropped. Other partitions are left unchanged.
        """
        df = rebalance_by_partition(df.select(*self.read().columns), self.partition_by)
        if not self.partition_by:
            df.write.insertInto(self._identifier, overwrite=True)
            return
        target_partitions = set(self.partitions() if partitions is None else partitions)
        observation = Observation()
        written_partitions = collect_set(partition_folder(*self.partition_by)).alias(
            "folders"
        )
        df.observe(observation, written_partitions).write.insertInto(
            self._identifier, overwrite=True
        )
        for partition in target_partitions - set(observation.get["folders"]):
            self._drop_emptied(partition)

    def apply(self, changes: Layers, key: Sequence[str]) -> dict[str, str]:
        """Merge ``changes`` in place, rewriting only the old and new partitions of the changed rows.

        Returns each partition's status: ``kept``, ``rewritten``, ``created`` or ``dropped``.
        The merge is idempotent. Previous table versions are not retained.
        """
        before = set(self.partitions())
        target = self.read()
        if not before and files.list_folders(self.spark, self.location):
            raise RuntimeError(
                f"the catalog knows none of the folders of {self.name}; load it in full first"
            )
        upserts = changes.hot.select(*target.columns)
        stale_keys = broadcast_if_small(changes.touched(key), target)
        affected = list_partition_folders(
            union_all([semi_join_keys(target, stale_keys), upserts]), *self.partition_by
        )
        if affected:
            existing_rows = target.filter(
                partition_folder(*self.partition_by).isin(affected)
            )
            self.overwrite(replace_by_key(existing_rows, upserts, stale_keys), affected)
        after = set(self.partitions())
        return (
            {
                partition: "rewritten" if partition in affected else "kept"
                for partition in before & after
            }
            | dict.fromkeys(after - before, "created")
            | dict.fromkeys(before - after, "dropped")
        )

    def partitions(self, within: str | None = None) -> list[str]:
        """Folder names of the registered partitions, such as ``trans_month=2026-01-01``, or of those ``within`` one."""
        spec = _partition_spec(within) if within else ""
        return [
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._identifier} {spec}"
            ).collect()
        ]

    def add_partitions(self, partitions: Iterable[str]) -> None:
        """Register partition directories under ``location`` in the catalog."""
        uri = self._uri
        specs = [
            f"{_partition_spec(path)} LOCATION {quote_text(f'{uri}/{path}')}"
            for path in partitions
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {' '.join(specs)}"
            )

    def _drop_emptied(self, partition: str) -> None:
        """Truncate and drop a partition that received no new rows.

        Dynamic partition overwrite skips such partitions, so path-based readers would still see the old rows.
        """
        spec = _partition_spec(partition)
        data_cols = [c for c in self.read().columns if c not in self.partition_by]
        empty_query = f"SELECT {', '.join(['NULL'] * len(data_cols))} WHERE false"
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self._identifier} {spec} {empty_query}"
        )
        self.spark.sql(f"ALTER TABLE {self._identifier} DROP IF EXISTS {spec}")

    @property
    def _uri(self) -> str:
        return files.qualify_path(self.spark, self.location)

    @property
    def _identifier(self) -> str:
        return quote_identifiers(self.name.split("."), ".")


def _partition_spec(partition: str) -> str:
    values = dict(part.split("=", 1) for part in partition.split("/"))
    terms = [
        f"`{name}` = {'NULL' if value == NULL_PARTITION else quote_text(value)}"
        for name, value in values.items()
    ]
    return f"PARTITION ({', '.join(terms)})"
