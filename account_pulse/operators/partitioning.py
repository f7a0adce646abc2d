"""Repartitioning helpers that increase parallelism before compute-heavy steps on small inputs.

Spark sizes partitions by input bytes, so it would otherwise process a compact account list or a
small file of long texts in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def force_repartition(df: DataFrame, unique_key: str) -> DataFrame:
    """Force a shuffle that Spark will not coalesce or optimize away after an earlier shuffle on the same key."""
    return df.repartition(get_shuffle_partitions(df), xxhash64(unique_key))


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table scan that has fewer partitions than cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
