"""Scratch directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from freshet.functions.quoting import quote_text
from freshet.sources.files import resolve_hadoop_path

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path that is accessible to all executors and survives executor loss."""
    base_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        base_dir = _local_temp_dir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="freshet-")


def create_scratch_namespace(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Create a catalog namespace in a new scratch directory, and return its name and location."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    location = scratch_dir(spark, prefix)
    spark.sql(f"CREATE SCHEMA {name} LOCATION {quote_text(location)}")
    return name, location


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage, freezes partitioning-dependent values, and gives Spark accurate size statistics.
    """
    path = scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    _intermediates.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("metric")), prefix)
    return materialized, observation.get["metric"]


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created inside the block.

    Use for work that writes its result before the block exits, such as a streaming micro-batch or a refresh.
    """
    created_paths: list[str] = []
    token = _intermediates.set(created_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
