"""Start independent Spark jobs side by side.

A warehouse build has many small jobs that do not need each other's results.
One after the other, each would leave most of the cluster idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_together(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """The results of ``jobs`` in their order; the first failure is raised once all have ended."""
    inheriting = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        return [started.result() for started in [pool.submit(inheriting(job)) for job in jobs]]
