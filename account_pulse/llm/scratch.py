"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from account_pulse.sources.files import resolve_hadoop_path
from account_pulse.sources.workspace import make_unique_path

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in a scratch directory and reads it back.

    Unlike a checkpoint, such a table supports column pruning and gives the planner its actual size. The
    directory is created on entry and deleted on exit, so results must be checkpointed inside the block.
    """
    scratch_dir = make_unique_path(spark, label)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield materialize
    finally:
        file_system.delete(hadoop_path, True)
