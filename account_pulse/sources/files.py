"""Helpers for small files, such as completion markers and reports, on any Hadoop-compatible file system."""

from __future__ import annotations

from hashlib import sha256
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_folders_containing(
    spark: SparkSession, parent: str, pattern: str
) -> list[str]:
    """Return the sorted names of the subfolders of ``parent`` that contain an entry matching a glob pattern."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{parent}/*/{pattern}")
    return sorted(
        {
            status.getPath().getParent().getName()
            for status in file_system.globStatus(glob_path) or ()
        }
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    matches = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in matches)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a UTF-8 text file. Omit ``text`` to create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint_values(*values: object) -> str:
    """Return a short hash of the values' ``repr``, for use in file names."""
    return sha256(repr(values).encode()).hexdigest()[:32]
