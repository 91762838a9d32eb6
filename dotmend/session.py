"""Spark session setup with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Small updates still write one folder per workspace, which a single task would do serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Lets each task keep only its top N rows per job before the shuffle, even when N is a full batch.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Streams accept arbitrarily late rows and never evict keys, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a few hundred workspace partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streams plan the same few jobs for every micro-batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the active one.

    Args:
        master: The master URL. Omit under ``spark-submit``, which sets it.
        overrides: Additional Spark settings, which take precedence over ``SPARK_CONFIG``.
    """
    builder = SparkSession.builder.appName("dotmend").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
