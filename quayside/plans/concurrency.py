"""Run independent loads concurrently on the same cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Apply `func` to each item in a thread pool, under the caller's job group. Return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item so each thread gets its own copy of the local properties, where Spark tracks the running query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
