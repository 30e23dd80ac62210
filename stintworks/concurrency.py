"""Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an action on each item in the caller's job group. Wait for all to finish, then raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
