"""Run independent Spark actions concurrently so short stages do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Event
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 5,
) -> list[Result]:
    """Apply ``action`` to each item on threads that inherit the job group and scheduler pool.

    After a failure, pending items are skipped and the error is raised once running items finish.
    """
    failed, context = Event(), copy_context()

    def process_item(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return context.copy().run(action, item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all ``actions`` concurrently and return their results in input order."""
    return map_concurrently(
        spark, lambda action: action(), actions, workers=len(actions)
    )
