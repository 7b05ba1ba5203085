"""Concurrent execution of independent Spark actions to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently in the caller's job group; return results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
