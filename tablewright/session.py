"""Spark session settings the jobs are tuned for, and a helper to run jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which hides hot keys from
    # skew join detection. Record the accurate size of any block over five times the median.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("tablewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in the order given.

    A load writes several small tables alongside a large one, and writing them sequentially would
    leave most of the cluster idle. The jobs inherit the caller's job group and scratch scope.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
        return [future.result() for future in futures]
