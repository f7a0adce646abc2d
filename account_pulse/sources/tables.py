"""Parquet and catalog table I/O for scoring inputs and outputs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from account_pulse.sources.concurrency import for_each_table
from account_pulse.sources.files import is_folder
from account_pulse.sources.schemas import SCHEMAS

SOURCE_TABLES = (
    "csm_reps",
    "accounts",
    "contracts",
    "daily_usage_logs",
    "health_snapshots",
)


class Sources:
    """The five scoring source tables, exposed as attributes.

    Tables that are not passed in are loaded lazily through ``open_table`` on first access, so a job
    that only needs contracts never lists the usage log files.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame] | None = None, **tables: DataFrame
    ) -> None:
        if unknown := tables.keys() - SOURCE_TABLES:
            raise TypeError(f"not among the source tables: {sorted(unknown)}")
        self._open_table = open_table
        vars(self).update(tables)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SOURCE_TABLES or self._open_table is None:
            raise AttributeError(f"these sources have no table {table!r}")
        return vars(self).setdefault(table, self._open_table(table))

    def by_name(self, tables: Sequence[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        return {table: getattr(self, table) for table in tables}

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables replaced."""
        return Sources(partial(getattr, self), **tables)


def get_source_path(folder: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from a data folder using its declared schema."""
    return read_table(spark, get_source_path(folder, table), SCHEMAS[table])


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the five scoring source tables from a data folder."""
    return Sources(partial(read_source, spark, folder))


def read_catalog_sources(spark: SparkSession, database: str) -> Sources:
    """Read the five scoring source tables by name from a catalog database."""
    return Sources(lambda table: spark.table(f"{database}.{table}").to(SCHEMAS[table]))


def get_sources_version(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when any source file is added, removed or rewritten.

    Only file metadata is read, not file contents.
    """
    files_df = list_files(
        spark, [get_source_path(folder, table) for table in SOURCE_TABLES]
    )
    count, digest = files_df.agg(F.count("*"), bit_xor(xxhash64("*"))).first()
    return f"{count}x{digest}"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of every data file in ``paths``."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "length", "modificationTime").coalesce(
        spark.sparkContext.defaultParallelism
    )


def read_listed_files(
    spark: SparkSession, root: str, file_paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a subset of the Parquet files that :func:`list_files` found at ``root``."""
    # Setting basePath preserves partition columns, such as a date, when the folder is partitioned.
    options = {"basePath": root} if is_folder(spark, root) else {}
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in file_paths]
    return spark.read.schema(schema).options(**options).parquet(*escaped_paths)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns in schema order, even if it is partitioned or empty."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame of summary metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, even if the session uses dynamic partition overwrite."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def disable_dictionary_encoding(
    writer: DataFrameWriter, columns: Sequence[str]
) -> DataFrameWriter:
    """Disable Parquet dictionary encoding for ``columns``. At high cardinality it is slow and saves little space."""
    return writer.options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in columns}
    )


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` and read it back."""
    path = f"{folder}/{name}"
    get_overwrite_writer(rows).parquet(path, partitionBy=list(partition_by))
    return read_table(rows.sparkSession, path, rows.schema)


def write_sources(sources: Sources, folder: str) -> Sources:
    """Overwrite the five scoring source tables in a data folder and read them back."""
    for_each_table(
        sources.by_name(),
        lambda table, rows: rows.write.parquet(
            get_source_path(folder, table), "overwrite"
        ),
    )
    return read_sources(sources.accounts.sparkSession, folder)
