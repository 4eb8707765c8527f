"""Helpers for choosing partition counts and running independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENCY_SETTING = "spark.encore.concurrentJobs"
DEFAULT_CONCURRENCY = 6

Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(rows: int, task_rows: int) -> int:
    """Return the number of partitions needed to hold ``rows`` rows at about ``task_rows`` per partition.

    Seeded random sampling depends on the partitioning, so the count must be independent of the cluster.
    """
    return max(1, math.ceil(rows / task_rows))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` in a bounded thread pool and return their results in submission order.

    A model fit runs hundreds of short stages, between which the cluster would otherwise be idle. The jobs inherit
    the caller's job group and tags, so cancelling the caller also cancels them.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    )
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
