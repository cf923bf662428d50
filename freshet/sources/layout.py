"""Partitioning and bucketing for Parquet datasets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from freshet.functions.quoting import quote_identifiers, quote_text
from freshet.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_ROWS_PER_BUCKET = 10_000
_MAX_ROWS_PER_BUCKET = 20_000_000


def partition_folder(*partition_by: str) -> Column:
    """Build a row's partition path, such as ``event_date=2026-03-02``, from date or integer columns."""
    segments = [
        concat(lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION)))
        for name in partition_by
    ]
    return concat_ws("/", *segments)


def list_partition_folders(df: DataFrame, *partition_by: str) -> list[str]:
    """Return the sorted, distinct partition paths of the rows in ``df``."""
    partitions = (
        df.select(*partition_by).distinct().select(partition_folder(*partition_by))
    )
    return sorted(row[0] for row in partitions.collect())


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, while splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new partitioned Parquet table and read it back."""
    rebalance_by_partition(df, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on a unique key, so that joins on that key do not shuffle the table."""

    key: Sequence[str]
    count: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, key: Sequence[str], row_count: int
    ) -> BucketSpec:
        """Use one bucket per shuffle partition, clamped by the rows-per-bucket bounds and Spark's bucket limit."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        min_buckets = row_count // _MAX_ROWS_PER_BUCKET + 1
        max_buckets = row_count // _MIN_ROWS_PER_BUCKET + 1
        return cls(
            list(key),
            min(max(shuffle_partitions, min_buckets), max_buckets, bucket_limit),
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each bucket is written by one task to one file."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new bucketed dataset. ``df`` should already be repartitioned with :meth:`arrange`."""
        with _temporary_external_table(df.sparkSession) as table_name:
            writer = (
                df.write.format("parquet")
                .bucketBy(self.count, *self.key)
                .sortBy(*self.key)
            )
            writer.option(
                "path", files.qualify_path(df.sparkSession, path)
            ).saveAsTable(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a dataset written with this bucket spec."""
        if not files.exists(spark, path):
            # A catalog table over a missing directory would read as empty.
            raise FileNotFoundError(path)
        location = quote_text(files.qualify_path(spark, path))
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quote_identifiers(self.key)}) INTO {self.count} BUCKETS LOCATION {location}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files.

    A table is required because Spark reads bucketing metadata only from the catalog.
    """
    table_name = f"spark_catalog.default.freshet_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
