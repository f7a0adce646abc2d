"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from account_pulse.sources import files
from account_pulse.sources.schemas import SCHEMAS
from account_pulse.sources.tables import SOURCE_TABLES, Sources, get_source_path

_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def month(number: int) -> str:
    """Return the first day of the given month in 2025 as an ISO date string."""
    return f"2025-{number:02}-01"


def _make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls.

    Dates, timestamps and decimals are parsed from each value's string representation.
    """

    def cast_value(value, data_type):
        parser = _PARSERS_BY_TYPE.get(type(data_type))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: cast_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_or_ddl: str, rows=()) -> DataFrame:
    """Create a DataFrame using the schema of a named input table or a DDL string."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_sources(spark: SparkSession, **rows) -> Sources:
    return Sources(
        **{
            table: make_df(spark, table, rows.pop(table, ())) for table in SOURCE_TABLES
        },
        **rows,
    )


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Tables not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, rows.pop(table, ())),
            get_source_path(str(folder), table),
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def _sort_key(row: tuple) -> list:
    """Return a sort key with doubles last, rounded to nine significant digits so float error does not reorder rows."""
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        exact_key,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    ]


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with decimals converted to floats and dates to strings."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    return sorted(
        (tuple(map(normalize_value, row)) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, and apply :func:`normalize_rows`."""
    return normalize_rows((rows.select(*columns) if columns else rows).collect())


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_commit_marker(path_part: str):
    """Return a context manager that crashes a job after it writes its data but before it writes the commit marker."""
    write_text = files.write_text

    def write_or_crash(spark, path, text=""):
        if path_part in path:
            raise SimulatedCrash(path)
        write_text(spark, path, text)

    return patch.object(files, "write_text", write_or_crash)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for every stage of the jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
