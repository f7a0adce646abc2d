"""Data quality reports and source table audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_RULES, REPORTING_YEAR, Period, QualityRules
from account_pulse.operators import integrity, quality, verdicts
from account_pulse.plans import quality_runs
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_source, read_sources
from account_pulse.sources.workspace import make_unique_path


def _run_checks(
    spark: SparkSession, data_dir: str, period: Period, rules: QualityRules
) -> verdicts.CheckResults:
    sources = read_sources(spark, data_dir)
    return verdicts.judge(
        quality.find_usage_failures(sources, period, rules), sources, period, rules
    )


@report
def dq_orphaned_usage(
    spark: SparkSession, data_dir: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Find usage whose account ID is not in the accounts table, distinguishing expected from unexpected orphans."""
    sources = read_sources(spark, data_dir)
    return quality.find_orphaned_usage(
        sources.daily_usage_logs, sources.accounts, rules
    )


@report
def dq_non_growing_contracts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find contracts added during the period that are no larger than the account's previous contract."""
    return quality.find_non_growing_contracts(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def dq_unexplained_overlaps(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find contracts for accounts with multiple current contracts, none of which is an expansion."""
    return quality.find_unexplained_overlaps(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def dq_negative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage rows with negative credits."""
    return quality.find_negative_usage(read_source(spark, data_dir, "daily_usage_logs"))


@report
def dq_future_usage(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find usage rows dated after the period."""
    return quality.find_future_usage(
        read_source(spark, data_dir, "daily_usage_logs"), period
    )


@report
def dq_usage_outside_contract(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find in-period usage dated before or after the account's current contracts, or with no current contract."""
    sources = read_sources(spark, data_dir)
    return quality.find_usage_outside_contract(
        sources.daily_usage_logs, sources.contracts, period
    )


@report
def dq_null_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null account ID in the account, contract, usage and snapshot tables."""
    return quality.find_null_account_ids(read_sources(spark, data_dir))


@report
def dq_quarantine(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
    output_folder: str | None = None,
) -> DataFrame:
    """Write all failing usage and contract rows to a single CSV quarantine log for triage, and return the log."""
    folder = output_folder or make_unique_path(spark, "quarantine")
    return quality_runs.write_quarantine_log(
        read_sources(spark, data_dir), folder, period, rules
    )


@report
def dq_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
    output_folder: str | None = None,
) -> DataFrame:
    """Run the six warehouse assertions, write failing rows with reasons, and return failure counts per check."""
    folder = output_folder or make_unique_path(spark, "assertions")
    return quality_runs.run_assertions(
        read_sources(spark, data_dir), folder, period, rules
    )


@report
def dq_verdicts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run the six checks on the source tables and return each result without writing output."""
    return _run_checks(spark, data_dir, period, rules).as_table(spark)


@report
def dq_gate(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether the source tables are safe to score, with counts of passed, flagged and failed checks."""
    return _run_checks(spark, data_dir, period, rules).gate(spark)


@report
def dq_fault_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize failing rows and their dates by check, table and account."""
    sources = read_sources(spark, data_dir)
    return quality.summarize_failures(
        quality.find_usage_failures(sources, period, rules), sources, period
    )


@report
def dq_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five source tables for null, duplicate and conflicting keys and orphaned foreign keys."""
    return integrity.audit_key_integrity(read_sources(spark, data_dir))


@report
def stray_usage_counts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count usage rows that have no matching account, are dated after the period, or both."""
    sources = read_sources(spark, data_dir)
    return integrity.count_orphaned_and_future_usage(
        sources.daily_usage_logs, sources.accounts, period
    )
