"""Detectors for known account cohorts: shelfware, spike and drop, and consistent overage.

They all use the output of :func:`build_usage_profile`, so they can share a single scan of the usage log.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from account_pulse.config import Period
from account_pulse.functions.dates import month_index
from account_pulse.functions.exact import zero_if_null, ratio, sum_or_zero
from account_pulse.functions.scores import OVERAGE_RATIO
from account_pulse.operators.joins import ACCOUNT_MONTH, union_all, deduplicate_accounts
from account_pulse.operators.ranking import compute_exact_percentile

# An account is a spike and drop if its first-month usage exceeds this multiple of its second-month usage.
SPIKE_FACTOR = 50

NO_COHORT = "other"


def build_usage_profile(monthly_totals: DataFrame, period: Period) -> DataFrame:
    """Aggregate monthly totals per account, including its credits in each of the period's first two months."""

    def sum_month_credits(month_offset: int) -> Column:
        return sum_or_zero(
            when(month_index("month_start", period) == month_offset, col("credits"))
        )

    return monthly_totals.groupBy("account_id").agg(
        F.sum("log_rows").alias("usage_rows"),
        F.sum("credits").alias("credits"),
        sum_month_credits(0).alias("first_month_credits"),
        sum_month_credits(1).alias("second_month_credits"),
    )


def find_shelfware(usage_profile: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the ``accounts`` that have no usage or whose credits sum to zero."""
    return (
        deduplicate_accounts(accounts, "rep_id")
        .join(usage_profile, "account_id", "left")
        .where(zero_if_null("credits") == 0)
        .select("account_id", "rep_id", zero_if_null("usage_rows").alias("usage_rows"))
    )


def find_spike_and_drop(usage_profile: DataFrame) -> DataFrame:
    """Find accounts whose usage dropped sharply after the period's first month."""
    is_spike_and_drop = (
        col("first_month_credits") > col("second_month_credits") * SPIKE_FACTOR
    )
    return usage_profile.where(is_spike_and_drop).select(
        "account_id", "first_month_credits", "second_month_credits"
    )


def find_consistent_overage(
    usage_profile: DataFrame, commitments: DataFrame, period: Period
) -> DataFrame:
    """Find accounts whose average monthly credits over the period exceed ``OVERAGE_RATIO`` times their largest commitment."""
    credits = zero_if_null("credits")
    return (
        commitments.join(usage_profile, "account_id", "left")
        .where(
            credits > col("max_commitment") * lit(OVERAGE_RATIO * period.month_count)
        )
        .select(
            "account_id",
            ratio(credits, lit(period.month_count)).alias("avg_monthly_credits"),
            "max_commitment",
        )
    )


def find_high_value_shelfware(portfolio: DataFrame, shelfware: DataFrame) -> DataFrame:
    """Find the months in which a ``shelfware`` account's ARR exceeds the portfolio median."""
    medians = compute_exact_percentile(
        portfolio, "current_arr", Decimal("0.5"), "median_arr", within=["month_start"]
    )
    return (
        portfolio.join(shelfware, "account_id", "left_semi")
        .join(
            broadcast(medians), "month_start"
        )  # Safe to broadcast: one row per month of the period.
        .where(col("current_arr") > col("median_arr"))
        .select(*ACCOUNT_MONTH, "current_arr", "median_arr")
    )


def summarize_cohort_scores(
    scores: DataFrame, cohorts: dict[str, DataFrame]
) -> DataFrame:
    """Aggregate scores by cohort and health status. An account is counted in every cohort it belongs to."""
    memberships = union_all(
        df.select("account_id", lit(name).alias("cohort"))
        for name, df in cohorts.items()
    )
    return (
        scores.join(memberships, "account_id", "left")
        .groupBy(coalesce("cohort", lit(NO_COHORT)).alias("cohort"), "health_status")
        .agg(
            count("*").alias("account_months"),
            count_distinct("account_id").alias("account_count"),
            ratio(F.sum("health_score"), count("*")).alias("mean_score"),
            count_if("overage_flag").alias("overage_months"),
            count_if("anomaly_flag").alias("anomaly_months"),
        )
    )
