"""Reports on the contracts of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import REPORTING_YEAR, Period
from account_pulse.operators import contracts
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_source


@report
def contract_months(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return one row per contract and active month, to trace a monthly baseline back to its contracts."""
    return contracts.explode_contract_months(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def contract_bounds(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the date range in which each account's usage counts as contracted."""
    return contracts.get_contract_bounds(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def contract_sequence(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Rank the current contracts of accounts that have several, pairing each with the previous contract."""
    return contracts.rank_contracts(read_source(spark, data_dir, "contracts"), period)


@report
def contracts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with two or more contracts, including expired and future ones."""
    return contracts.find_multi_contract_accounts(
        read_source(spark, data_dir, "contracts")
    )


@report
def legitimate_expansions(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return accounts that added a contract larger than their first current contract."""
    return contracts.find_valid_expansions(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def latest_contract_baseline(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each month's commitment from the latest active contract, and whether it differs from the largest."""
    return contracts.latest_contract_baseline(
        read_source(spark, data_dir, "contracts"), period
    )


@report
def contract_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's contiguous contract coverage spans, with actual overlaps and usage during coverage gaps."""
    spans = contracts.compute_coverage_spans(read_source(spark, data_dir, "contracts"))
    return contracts.with_gap_credits(
        spans, read_source(spark, data_dir, "daily_usage_logs")
    )
