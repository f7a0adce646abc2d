"""Reports on the inputs to the score dimensions: usage trends, anomalies, product deployment and support tickets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_SEED, REPORTING_YEAR, Period
from account_pulse.operators import (
    alerts,
    anomaly,
    isolation_forest,
    signals,
    ticket_model,
    ticket_text,
    trend,
    usage,
)
from account_pulse.operators.contracts import active_contracts
from account_pulse.operators.joins import filter_known_accounts
from account_pulse.operators.partitioning import repartition_small_scan
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_source, read_sources
from account_pulse.sources.workspace import checkpoint_eagerly

# Default as-of date for the inactive accounts report.
INACTIVE_ACCOUNTS_DATE = date(2025, 10, 15)

# The ticket model is trained on tickets opened before this date and evaluated on the rest.
TICKET_CUT_OFF = date(2025, 10, 1)


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_source(spark, data_dir, "support_tickets"), "ticket_id"
    )


@report
def daily_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Fit each known account's usage trend to its individual log rows, matching the file-based run's scoring."""
    sources = read_sources(spark, data_dir)
    totals = usage.compute_monthly_totals(sources.daily_usage_logs, period)
    return filter_known_accounts(trend.fit_daily_trend(totals), sources.accounts)


@report
def trailing_trend(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    window_days: int = trend.TRAILING_DAYS,
) -> DataFrame:
    """Score the usage trend at each contracted month end over a trailing window (default 120 days, no look-ahead)."""
    sources = read_sources(spark, data_dir)
    trailing = trend.fit_trailing_usage_trend(
        sources.daily_usage_logs, period, window_days
    )
    active = active_contracts(sources.contracts, period)
    return filter_known_accounts(
        trend.score_trailing_trend(active, trailing), sources.accounts
    )


@report
def trend_method_comparison(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count accounts for each pair of scores from the monthly and daily trend methods."""
    sources = read_sources(spark, data_dir)
    totals = checkpoint_eagerly(
        usage.compute_monthly_totals(sources.daily_usage_logs, period)
    )
    monthly = trend.engagement_trend(usage.monthly_consumption(totals), period)
    return trend.compare_trend_methods(
        filter_known_accounts(monthly, sources.accounts), trend.fit_daily_trend(totals)
    )


@report
def anomaly_features(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build the anomaly model's four monthly usage features for each known account."""
    sources = read_sources(spark, data_dir)
    totals = usage.compute_monthly_totals(sources.daily_usage_logs, period)
    return filter_known_accounts(
        anomaly.build_monthly_features(totals), sources.accounts
    )


@report
def daily_anomaly_features(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build four daily usage features for each known account, including its longest inactivity streak."""
    sources = read_sources(spark, data_dir)
    features = anomaly.build_daily_features(
        usage.compute_daily_totals(sources.daily_usage_logs, period), period
    )
    return filter_known_accounts(features, sources.accounts)


@report
def isolation_forest_flags(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each account's monthly usage with an unsupervised isolation forest and flag the top 5% as anomalies."""
    return isolation_forest.flag_anomalies(
        anomaly_features(spark, data_dir, period), seed
    )


@report
def daily_forest_flags(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the isolation forest on daily features, which also detects long periods of inactivity."""
    return isolation_forest.flag_anomalies(
        daily_anomaly_features(spark, data_dir, period), seed
    )


@report
def anomaly_detector_agreement(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report whether each account with usage is flagged by the first-month spike rule, the model, both or neither."""
    sources = read_sources(spark, data_dir)
    totals = checkpoint_eagerly(
        usage.compute_monthly_totals(sources.daily_usage_logs, period).drop(
            *usage.DAY_SUMS
        )
    )
    rule_flags = filter_known_accounts(
        trend.engagement_trend(usage.monthly_consumption(totals), period),
        sources.accounts,
    )
    features = filter_known_accounts(
        anomaly.build_monthly_features(totals), sources.accounts
    )
    return anomaly.compare_detectors(
        rule_flags, isolation_forest.flag_anomalies(features, seed)
    )


@report
def dark_accounts_on_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    as_of: date = INACTIVE_ACCOUNTS_DATE,
    min_days: int = alerts.INACTIVITY_DAYS,
) -> DataFrame:
    """Find accounts active earlier in the period but inactive for at least ``min_days`` (default 30) on ``as_of``."""
    sources = read_sources(spark, data_dir)
    return alerts.find_inactive_accounts(
        sources.daily_usage_logs, sources.accounts, period.start, as_of, min_days
    )


@report
def product_deployment(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute deployment per contracted month as the share of purchased products used in the last 30 days."""
    sources = read_sources(spark, data_dir)
    purchases = read_source(spark, data_dir, "product_purchases")
    active = active_contracts(sources.contracts, period)
    return signals.product_deployment(
        active, sources.daily_usage_logs, purchases, period
    )


@report
def ticket_stability(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    baseline: int = signals.TICKET_BASELINE,
) -> DataFrame:
    """Compute stability per contracted month from support tickets open at month end, weighted by priority."""
    active = active_contracts(read_source(spark, data_dir, "contracts"), period)
    return signals.ticket_stability(
        active, read_source(spark, data_dir, "support_tickets"), period, baseline
    )


@report
def ticket_text_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sentiment, urgency and churn language from each support ticket, with the matched phrases."""
    return ticket_text.with_text_signals(_read_tickets(spark, data_dir))


@report
def ticket_signal_backtest(
    spark: SparkSession, data_dir: str, cut_off: date = TICKET_CUT_OFF
) -> DataFrame:
    """Train on labelled tickets before ``cut_off`` and return predicted signals and labels for the holdout set."""
    labelled = repartition_small_scan(
        read_source(spark, data_dir, "labelled_tickets"), "ticket_no"
    )
    return ticket_model.backtest(labelled, cut_off)


@report
def text_adjusted_stability(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    baseline: int = signals.TICKET_BASELINE,
) -> DataFrame:
    """Compute ticket stability per contracted month, with an extra penalty for urgent or churn-risk open tickets."""
    active = active_contracts(read_source(spark, data_dir, "contracts"), period)
    return ticket_text.compute_text_adjusted_stability(
        active, _read_tickets(spark, data_dir), period, baseline
    )
