"""SparkSession setup with the recommended configuration for these jobs.

The settings do not affect results, so any other session also works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions at runtime; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lower the skew thresholds: hot keys compress well, so their partition sizes are understated.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Late data is never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let identical stages, such as loop iterations, reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended defaults.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("taskfolio").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ):
        # Streaming opens one state store per partition, so the default 200 is slow in local mode.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
