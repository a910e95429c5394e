"""Helpers for sizing partitions and running Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pactmill import settings


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its file splits would leave at least half idle.

    Use on a freshly read table before expensive per-row work. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def tasks_for_calls(df: DataFrame) -> int:
    """Return the task count for per-row model calls: one per core, or more for large inputs.

    Spark sizes partitions by bytes, which would put thousands of slow calls in a single task.
    """
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_rows, num_cores), num_rows // settings.CALLS_PER_TASK.value_for(df) + 1
    )


def tasks_for_sorting(*dfs: DataFrame) -> int:
    """Return the task count for sorting ``dfs`` by key: one per core, or more for large inputs.

    With a fixed number of shuffle partitions, partition size would grow with the input.
    """
    task_counts = (df.count() // settings.SORT_ROWS.value_for(df) + 1 for df in dfs)
    return max(dfs[0].sparkSession.sparkContext.defaultParallelism, *task_counts)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, wait for all and return their results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
