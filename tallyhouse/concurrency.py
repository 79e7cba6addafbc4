"""Submit independent Spark actions concurrently so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Enough to process every table in the data model at once. The threads only block on Spark.
MAX_CONCURRENT_ACTIONS = 20


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call `action` on each item concurrently and return the results keyed by item.

    Calls inherit the caller's job group, tags and context variables. Exceptions propagate only after all calls finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with `map_concurrently` and return the results in argument order."""
    return list(
        map_concurrently(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )
