"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an action on each item concurrently, so small jobs can use otherwise idle task slots.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    If an action raises, those that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
