"""Audit reports that profile a scoring run and identify accounts with known usage patterns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_CONFIG, REPORTING_YEAR, Period, ScoringConfig
from account_pulse.operators import cohorts, contracts, profiles, sketches, usage
from account_pulse.operators.joins import filter_known_accounts
from account_pulse.plans import audits
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.queries.report import report
from account_pulse.sources.tables import Sources, read_source, read_sources


def _compute_lifetime_usage_profile(sources: Sources, period: Period) -> DataFrame:
    return cohorts.build_usage_profile(
        usage.compute_lifetime_totals(sources.daily_usage_logs, period), period
    )


@report
def row_counts(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows in each source and scoring stage, and the usage rows excluded from scoring."""
    return audits.RowCountScoringPlan(
        read_sources(spark, data_dir), config
    ).row_counts()


@report
def status_distribution(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of scored account-months in each health status."""
    return profiles.compute_status_distribution(
        ScoringPlan(read_sources(spark, data_dir), config).account_scores
    )


@report
def score_profile(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row with account and rep score ranges, flag counts and mean revenue at risk."""
    plan = ScoringPlan(read_sources(spark, data_dir), config)
    return profiles.profile_scores(
        plan.account_scores, plan.engagement_trend, plan.rep_scores
    )


@report
def low_consumption_status(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count low-consumption account-months by status, to verify that they receive low scores."""
    return profiles.count_low_consumption_statuses(
        ScoringPlan(read_sources(spark, data_dir), config).account_scores
    )


@report
def approx_portfolio_percentiles(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate monthly percentiles of score, consumption ratio and revenue, for setting relative thresholds."""
    return sketches.estimate_portfolio_percentiles(
        ScoringPlan(read_sources(spark, data_dir), config).book
    )


@report
def shelfware_accounts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return accounts that had consumed no credits by the end of the period."""
    sources = read_sources(spark, data_dir)
    return cohorts.find_shelfware(
        _compute_lifetime_usage_profile(sources, period), sources.accounts
    )


@report
def high_value_shelfware(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the months in which a shelfware account's revenue exceeds the portfolio median."""
    sources = read_sources(spark, data_dir)
    portfolio = filter_known_accounts(
        contracts.active_contracts(sources.contracts, period), sources.accounts
    )
    shelfware = cohorts.find_shelfware(
        _compute_lifetime_usage_profile(sources, period), sources.accounts
    )
    return cohorts.find_high_value_shelfware(portfolio, shelfware)


@report
def spike_drop_accounts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return accounts whose usage in the period's first month is over 50 times that of the second."""
    totals = usage.compute_monthly_totals(
        read_source(spark, data_dir, "daily_usage_logs"), period.first_months(2)
    )
    return cohorts.find_spike_and_drop(cohorts.build_usage_profile(totals, period))


@report
def consistent_overage_accounts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """The accounts whose average month is over 120% of their largest commitment: candidates for a larger contract."""
    sources = read_sources(spark, data_dir)
    commitments = contracts.largest_commitment(sources.contracts)
    return cohorts.find_consistent_overage(
        _compute_lifetime_usage_profile(sources, period), commitments, period
    )


@report
def cohort_score_audit(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize scores for the shelfware, spike, overage and expansion cohorts, to show that scoring separates them."""
    return audits.audit_cohort_scores(read_sources(spark, data_dir), config)


@report
def token_usage_audit(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    token_share: Decimal = usage.NEGLIGIBLE_USAGE_SHARE,
) -> DataFrame:
    """Return account-months whose deployment score depends on days of negligible usage, a sign of metric gaming."""
    sources = read_sources(spark, data_dir)
    daily_totals = usage.compute_daily_totals(sources.daily_usage_logs, period)
    flagged_months = usage.find_negligible_usage(
        daily_totals, contracts.active_contracts(sources.contracts, period), token_share
    )
    return filter_known_accounts(flagged_months, sources.accounts)
