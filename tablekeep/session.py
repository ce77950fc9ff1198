"""The SparkSession builder for the CLI, and configuration helpers for any session."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows are larger in a shuffle than in Parquet. Overestimating only makes tasks smaller.
_SHUFFLE_EXPANSION_FACTOR = 4


def session_builder(app_name: str = "tablekeep") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and shared directories to the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Lets a merge reuse the sort order of a stored bucket instead of sorting it again.
        .config("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        # Recording a Python call site for every column operation doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_partitions(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate a partition count from the data size, capped at `shuffle_partitions`.

    Use this where Spark cannot coalesce small partitions itself.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    n_partitions = math.ceil(_SHUFFLE_EXPANSION_FACTOR * stored_bytes / advisory_bytes)
    return min(shuffle_partitions(spark), max(task_slots(spark), n_partitions))


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
