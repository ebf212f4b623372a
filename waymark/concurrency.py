"""Run independent Spark actions concurrently, since running small ones sequentially underuses the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions in a thread pool and return their results in order.

    Each action inherits the caller's job group and scratch scope. All actions finish before any exception is re-raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
