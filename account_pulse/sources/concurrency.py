"""Run independent Spark actions concurrently, so small jobs can use cores left idle by large ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

Result = TypeVar("Result")


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Call ``action(name, df)`` for all tables concurrently. Jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(tables), 1)) as thread_pool:
        futures = {
            name: thread_pool.submit(
                inheritable_thread_target(df.sparkSession)(action), name, df
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
