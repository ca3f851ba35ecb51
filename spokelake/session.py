"""Spark session setup for the CLI and the tests."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

from spokelake.files import skip_local_checksum_files

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join inputs and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress well, so scale size estimates to keep broadcasts near the limit in memory.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Unlike the INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has no watermark to bound it, so it must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every Column makes wide expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that run many small plans, such as streams, would overflow the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"
_VERIFY_PAGE_CHECKSUM_KEY = "spark.hadoop.parquet.page.verify-checksum.enabled"


def get_local_spark_conf(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode, where inputs are small and file listing is cheap."""
    return {
        "spark.master": f"local[{cores}]",
        # Without native libraries Hadoop spawns a chmod process for every local file it writes.
        "spark.driver.defaultJavaOptions": (
            _VFORK_JVM_OPTION if sys.platform == "linux" else ""
        ),
        # With Parquet page checksums verified, Hadoop's .crc sidecar files are unnecessary.
        _VERIFY_PAGE_CHECKSUM_KEY: "true",
        "spark.ui.showConsoleProgress": "false",
        # Even the smallest sort or aggregation zeroes a whole memory page, up to 64 MB by default.
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def build_session(
    app_name: str = "spokelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    conf = {**_SPARK_CONF, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if conf.get(_VERIFY_PAGE_CHECKSUM_KEY) == "true":
        skip_local_checksum_files(spark)
    return spark
