"""SparkSession builder tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One scoring run overflows the default codegen cache of 100 classes, forcing the next run to recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 shuffle partitions, Spark reports average block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Sketches per product and month would otherwise trigger sort-based aggregation of the usage log at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A long-running stream would otherwise retain intermediate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of accounts, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "account_pulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
