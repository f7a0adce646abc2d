"""Lossless CSV reading and writing that preserves quotes, line breaks, whitespace and microseconds.

Quoting follows RFC 4180. A null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from account_pulse.sources.concurrency import for_each_table
from account_pulse.sources.schemas import SCHEMAS
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit output file size, because a file with multiline records is read by a single task.
ROWS_PER_FILE = 2_000_000

# Spark reads empty strings as null unless nullValue is set to a sentinel that never occurs in the data.
_NULL_SENTINEL = chr(0xFFFF) + "null"

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class CsvLayout:
    """Describes how the CSV files for the five source tables differ from the declared schemas.

    ``file_names`` maps a table to its file or folder, by default ``<table>.csv``. ``headers`` maps
    a column to its CSV header, and ``absent_columns`` are read as null. ``single_line_tables`` are
    known to have no line breaks in their values, so they skip the multiline detection scan.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)
    absent_columns: tuple[str, ...] = ()
    single_line_tables: tuple[str, ...] = ()
    keeps_empty_text: bool = True


STANDARD_LAYOUT = CsvLayout()

# One file per table with abbreviated headers. Usage logs have no product ID or arrival timestamp.
COMPACT_LAYOUT = CsvLayout(
    file_names={
        "csm_reps": "CSM_rep.csv",
        "accounts": "Accounts.csv",
        "contracts": "Contracts.csv",
        "daily_usage_logs": "Daily_Usage_Logs.csv",
        "health_snapshots": "Account_Health.csv",
    },
    headers={"csm_name": "name", "usage_date": "date", "snapshot_date": "date"},
    absent_columns=("product_id", "received_at"),
    single_line_tables=("contracts", "daily_usage_logs", "health_snapshots"),
    keeps_empty_text=False,
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with the given schema, failing on a header mismatch or malformed value.

    A file is only splittable if each line is a complete record. Unless ``multi_line`` is disabled,
    a parallel text scan first detects files with multiline records, and only those files are read
    by a single task each.
    """
    multiline_files = _find_multiline_files(spark, path) if multi_line else []
    parse = partial(_parse_csv, spark, path, schema, keep_empty_text=keep_empty_text)
    if not multiline_files:
        return parse(multi_line=False)
    is_multiline_file = col("_metadata.file_path").isin(multiline_files)
    return (
        parse(multi_line=False)
        .where(~is_multiline_file)
        .union(parse(multi_line=True).where(is_multiline_file))
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    line = col("value")
    partial_records_df = spark.read.text(path).where(
        line.contains('"') & ~line.rlike(_RECORD_PATTERN)
    )
    return [
        row.file_path
        for row in partial_records_df.select("_metadata.file_path").distinct().collect()
    ]


def _parse_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool,
    keep_empty_text: bool,
) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multi_line,
        nullValue=_NULL_SENTINEL if keep_empty_text else "",
    )


def write_csv(
    rows: DataFrame, folder: str, name: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite ``<folder>/<name>.csv``, a directory of CSV files with headers, and read it back."""
    path = f"{folder}/{name}.csv"
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": rows_per_file,
    }
    rows.write.options(**_CSV_OPTIONS, **options).csv(path, mode="overwrite")
    return _parse_csv(
        rows.sparkSession, path, rows.schema, multi_line=True, keep_empty_text=True
    )


def read_csv_source(
    spark: SparkSession, folder: str, table: str, layout: CsvLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read a source table from CSV and conform it to its declared schema."""
    present_fields = [
        column for column in SCHEMAS[table] if column.name not in layout.absent_columns
    ]
    csv_fields = [
        StructField(layout.headers.get(column.name, column.name), column.dataType)
        for column in present_fields
    ]
    file_name = layout.file_names.get(table, f"{table}.csv")
    df = read_csv(
        spark,
        f"{folder}/{file_name}",
        StructType(csv_fields),
        multi_line=table not in layout.single_line_tables,
        keep_empty_text=layout.keeps_empty_text,
    )
    return df.toDF(*(column.name for column in present_fields)).to(SCHEMAS[table])


def read_csv_sources(
    spark: SparkSession, folder: str, layout: CsvLayout = STANDARD_LAYOUT
) -> Sources:
    """Read the five scoring source tables from CSV."""
    return Sources(lambda table: read_csv_source(spark, folder, table, layout))


def materialize_sources(sources: Sources, tables: Sequence[str]) -> Sources:
    """Return the sources with the given tables eagerly checkpointed, to avoid reparsing them on every use."""
    return sources.replace(
        **for_each_table(sources.by_name(tables), lambda _, df: checkpoint_eagerly(df))
    )
