"""Two layers of data quality checks: a validation suite for incoming data and assertions for stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_RULES, REPORTING_YEAR, Period, QualityRules
from account_pulse.operators import quality
from account_pulse.operators.verdicts import CheckResults, judge
from account_pulse.sources.csv_files import (
    STANDARD_LAYOUT,
    CsvLayout,
    materialize_sources,
    read_csv_sources,
    write_csv,
)
from account_pulse.sources.json_files import write_json_document
from account_pulse.sources.tables import Sources, write_table
from account_pulse.sources.workspace import checkpoint_eagerly

QUARANTINE_LOG = "quarantine_log"
REPORT_FILE = "quality_report.json"
FAILURES_TABLE = "assertion_failures"


@dataclass(frozen=True)
class QualityRunResult:
    """The six check results of a quality suite run, with the quarantine log and the report it wrote."""

    verdicts: CheckResults
    quarantine: DataFrame
    report: dict[str, Any]


def write_quarantine_log(
    sources: Sources,
    output_folder: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite and return the CSV quarantine log of failing rows, without computing check results."""
    usage_failures = quality.find_usage_failures(sources, period, rules)
    return write_csv(
        quality.quarantine(usage_failures, sources.contracts, period),
        output_folder,
        QUARANTINE_LOG,
    )


def run_quality_suite(
    sources: Sources,
    output_folder: str,
    run_at: datetime,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> QualityRunResult:
    """Run all six checks and overwrite the quarantine log and the JSON report in ``output_folder``."""
    usage_failures = checkpoint_eagerly(
        quality.find_usage_failures(sources, period, rules)
    )
    quarantine = write_csv(
        quality.quarantine(usage_failures, sources.contracts, period),
        output_folder,
        QUARANTINE_LOG,
    )
    check_results = judge(usage_failures, sources, period, rules)
    report = check_results.as_report(run_at)
    write_json_document(
        usage_failures.sparkSession, f"{output_folder}/{REPORT_FILE}", report
    )
    return QualityRunResult(check_results, quarantine, report)


def run_csv_quality_suite(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_at: datetime,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
    layout: CsvLayout = STANDARD_LAYOUT,
) -> QualityRunResult:
    """Validate incoming CSV files with :func:`run_quality_suite` before they are loaded."""
    sources = materialize_sources(
        read_csv_sources(spark, input_folder, layout), ("accounts", "contracts")
    )
    return run_quality_suite(sources, output_folder, run_at, period, rules)


def run_assertions(
    sources: Sources,
    output_folder: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the six warehouse assertions and return one result for each.

    Overwrites the ``assertion_failures`` table in ``output_folder`` with the failing rows and their failure reasons.
    """
    failures = quality.find_assertion_failures(
        quality.find_usage_failures(sources, period, rules), sources, period
    )
    return quality.summarize_assertions(
        write_table(failures, output_folder, FAILURES_TABLE)
    )
