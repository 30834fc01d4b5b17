"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


class JobPool(ThreadPoolExecutor):
    """Thread pool that propagates the caller's job group, tags and scratch scope to each action."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args, **kwargs
    ) -> Future[Result]:
        thread_target = inheritable_thread_target(self._spark)(action)
        return super().submit(copy_context().run, thread_target, *args, **kwargs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently and return the results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(action, items))
