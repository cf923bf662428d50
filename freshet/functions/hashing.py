"""Deterministic hash bucketing of keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def hash_bucket(num_buckets: int | Column, *key: Column | str) -> Column:
    """Hash the key to a bucket from 0 to ``num_buckets - 1``. The result is stable across runs and processes."""
    return pmod(xxhash64(*key), lit(num_buckets)).cast("int")
