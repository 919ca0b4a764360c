"""Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items concurrently. All calls finish before the first failure is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently with :func:`map_in_parallel` and return their results in order."""
    return map_in_parallel(spark, lambda action: action(), actions)
