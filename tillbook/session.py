"""Spark session defaults tuned for these jobs, and asynchronous execution of Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A posting run generates several hundred classes, and streaming reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a few hundred day or warehouse partitions on the driver is faster than a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Above the threshold, cap the parallelism so that each task lists many directories.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BACKGROUND_EXECUTOR = ThreadPoolExecutor(max_workers=8, thread_name_prefix="tillbook")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    The defaults only affect performance; every job returns the same result without them.
    """
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def submit_in_background(
    spark: SparkSession, action: Callable, *args: object
) -> Future:
    """Submit a Spark action asynchronously in the caller's job group.

    A single action rarely saturates the cluster throughout, so independent writes run concurrently.
    """
    return _BACKGROUND_EXECUTOR.submit(inheritable_thread_target(spark)(action), *args)
