"""Spark session creation and concurrent execution of independent writes."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run has many similar stages, so cache their generated code and speed up plan construction.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("starledger")
        .config(map=merged_settings)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Call ``action`` for each name concurrently, so small tables do not leave the cluster idle.

    All calls finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
