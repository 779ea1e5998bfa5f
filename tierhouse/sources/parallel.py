"""Run independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run `steps` in separate threads so their Spark jobs share the cluster, and return the results in order.

    Each step inherits the caller's job group and scheduler pool. If one fails, the others still finish
    before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
