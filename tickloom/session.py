"""Spark session setup and helpers for tuning parallelism."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

ONE_TASK_BYTES = "spark.tickloom.oneTaskBytes"

# Results do not depend on any of these settings.
_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_UNKNOWN_SIZE_BYTES = 2**50
_MAX_TASKS_PER_CORE = 1_000


def get_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. The deployment sets master, memory and partitions."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is very large without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(df: DataFrame, target_bytes: int) -> int:
    """Estimate the number of partitions needed for about `target_bytes` per partition.

    Falls back to `spark.sql.shuffle.partitions` if the size of `df` is unknown.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(cores, math.ceil(size_bytes / target_bytes)), cores * _MAX_TASKS_PER_CORE
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    The shuffle is worthwhile before expensive per-row work. Large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = estimate_size_bytes(df) / _MIN_SPLIT_BYTES
    return df.repartition(cores) if num_splits <= cores / 2 else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce `df` to one partition if it fits the `ONE_TASK_BYTES` setting (default 512 KiB).

    This avoids downstream shuffles, which dominate the runtime of a small micro-batch.
    """
    max_bytes = int(df.sparkSession.conf.get(ONE_TASK_BYTES, str(2**19)))
    return df.coalesce(1) if estimate_size_bytes(df) <= max_bytes else df


def use_adaptive_broadcast_only(spark: SparkSession) -> None:
    """Configure a stream's own session to auto-broadcast only from AQE runtime shuffle statistics.

    Broadcasting from a static estimate would add jobs to a batch coalesced by `coalesce_if_small`,
    which otherwise needs no exchange.
    """
    static_key, adaptive_key = (
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    )
    spark.conf.set(
        adaptive_key, spark.conf.get(adaptive_key, None) or spark.conf.get(static_key)
    )
    spark.conf.set(static_key, "-1")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all of them.

    The threads inherit the caller's job group, so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
