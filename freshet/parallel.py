"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

_MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run ``action`` on each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action once per item so that each thread gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
