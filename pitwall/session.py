"""Spark session configuration and helpers for task sizing and concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and housekeeping. Results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
POOL_PROPERTY = "spark.scheduler.pool"

TASK_ROWS_SETTING = "spark.pitwall.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("pitwall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, total_work: int, least_per_task: int) -> int:
    """Return a task count of one per ``least_per_task`` units of work, between 1 and the shuffle partition count."""
    return max(min(total_work // least_per_task, get_shuffle_partitions(spark)), 1)


def max_rows_per_task(spark: SparkSession, copies_per_row: int = 1) -> int:
    """Return the row limit for a task that holds ``copies_per_row`` copies of each row in memory."""
    return max(
        int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        // copies_per_row,
        1,
    )


def memory_bounded_task_count(
    spark: SparkSession, row_count: int, copies_per_row: int = 1
) -> int | None:
    """Return the task count needed to stay within :func:`max_rows_per_task`, or ``None`` if one per core is enough."""
    num_tasks = math.ceil(row_count / max_rows_per_task(spark, copies_per_row))
    return (
        num_tasks
        if num_tasks
        > min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
        else None
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short ones don't leave the cluster idle.

    Results are returned in the order of ``items``. Jobs inherit the caller's job group and scheduler pool.
    If an action fails, the others still run to completion.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def in_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run this thread's jobs in the named fair scheduler pool. Each pool gets an equal share of the cores."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(POOL_PROPERTY)
    sc.setLocalProperty(POOL_PROPERTY, name)
    try:
        yield
    finally:
        sc.setLocalProperty(POOL_PROPERTY, previous_pool)


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
