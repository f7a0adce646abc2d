"""Load raw input files into typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from account_pulse.operators.quality import USAGE_COLUMNS
from account_pulse.operators.usage_lines import OK, parse_lines
from account_pulse.sources.csv_files import STANDARD_LAYOUT, CsvLayout, read_csv_sources
from account_pulse.sources.tables import Sources, write_sources, write_table
from account_pulse.sources.workspace import cached

_LINE_KEY = ("line_id", "file_name")


def load_csv_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: CsvLayout = STANDARD_LAYOUT,
) -> Sources:
    """Overwrite the five Parquet sources in ``output_dir`` from the input CSVs, preserving every row and value."""
    return write_sources(read_csv_sources(spark, input_dir, layout), output_dir)


@dataclass(frozen=True)
class IngestResult:
    """The two tables written by an ingest: typed records, and rejected lines with their raw text and reason."""

    records: DataFrame
    rejects: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per input line with its ``outcome`` and, if it was loaded, its parsed values."""
        loaded = self.records.select(
            *_LINE_KEY, lit(OK).alias("outcome"), *USAGE_COLUMNS
        )
        return loaded.unionByName(
            self.rejects.select(*_LINE_KEY, "outcome"), allowMissingColumns=True
        )


def ingest_usage_lines(lines: DataFrame, output_dir: str) -> IngestResult:
    """Parse raw usage lines into ``usage_records`` and ``rejected_lines``. Malformed lines never fail the load."""
    is_valid = col("outcome") == OK
    with cached(
        parse_lines(lines).withColumn("line_text", when(~is_valid, col("line_text")))
    ) as parsed:
        records = parsed.where(is_valid).select(*_LINE_KEY, *USAGE_COLUMNS)
        rejects = parsed.where(~is_valid).select(*_LINE_KEY, "outcome", "line_text")
        return IngestResult(
            write_table(records, output_dir, "usage_records"),
            write_table(rejects, output_dir, "rejected_lines"),
        )
