"""Aggregations of the usage log, by far the largest table.

These monthly and daily account totals feed all metrics that can be derived from them. Partial
aggregation before the shuffle prevents skew from high-volume accounts, and the accounts table is
joined to the totals rather than to the raw log.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    dayofmonth,
    lit,
    when,
)

from account_pulse.config import NOMINAL_MONTH_DAYS, Period
from account_pulse.functions import bitsets
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.dates import (
    day_index,
    days_in_month,
    in_period,
    month_index,
    month_of,
)
from account_pulse.functions.exact import sum_or_zero
from account_pulse.operators.joins import ACCOUNT_MONTH, join_aggregates

CREDITS = "compute_credits_consumed"

# Usage log columns with many distinct values.
HIGH_CARDINALITY_COLUMNS = ("log_id", "account_id", CREDITS, "received_at")

# A day's usage is negligible below this share of the daily commitment.
NEGLIGIBLE_USAGE_SHARE = Decimal("0.02")

# Regression sums in the monthly totals, used only by the daily trend.
DAY_SUMS = ("day_sum", "day_square_sum", "day_credit_sum")


def filter_usage_to_period(usage: DataFrame, period: Period) -> DataFrame:
    """Return usage rows dated in the period that have a non-null ``account_id``."""
    return usage.where(all_not_null("account_id") & in_period("usage_date", period))


def aggregate_usage_by_month(
    usage: DataFrame, period: Period, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all input rows by account, month and the ``split_by`` columns.

    ``credits`` and ``log_rows`` include duplicates and refunds. Bit ``d`` of ``day_mask`` is set if day
    ``d`` of the month has a row. ``DAY_SUMS`` use day offsets from the start of the period and provide the
    sums needed for a linear regression over the rows. Spark prunes any unused columns.
    """
    day = day_index("usage_date", period)
    return (
        usage.withColumn("month_start", month_of("usage_date"))
        .groupBy(*ACCOUNT_MONTH, *split_by)
        .agg(
            sum_or_zero(CREDITS).alias("credits"),
            count("*").alias("log_rows"),
            F.sum(day).alias("day_sum"),
            F.sum(day.cast("long") * day).alias("day_square_sum"),
            sum_or_zero(day * col(CREDITS)).alias("day_credit_sum"),
            bit_or(bitsets.bit_mask(dayofmonth("usage_date"))).alias("day_mask"),
        )
    )


def compute_monthly_totals(
    usage: DataFrame, period: Period, split_by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_usage_by_month` to the period's usage, for both known and unknown accounts."""
    # Add the null filter that downstream joins would infer, so all consumers get an identical, reusable plan.
    return aggregate_usage_by_month(
        filter_usage_to_period(usage, period), period, split_by
    ).where(all_not_null("month_start"))


def compute_lifetime_totals(usage: DataFrame, period: Period) -> DataFrame:
    """Apply :func:`aggregate_usage_by_month` to all usage through the end of the period."""
    return aggregate_usage_by_month(
        usage.where(all_not_null("account_id") & (col("usage_date") <= period.end)),
        period,
    )


def filter_totals_to_period(totals: DataFrame, period: Period) -> DataFrame:
    """Filter totals to the rows that :func:`compute_monthly_totals` would return for the period."""
    return totals.where(all_not_null("account_id") & in_period("month_start", period))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge :func:`compute_monthly_totals` results by account and month. They must cover disjoint log rows."""
    additive_fields = [
        field
        for field in totals.schema
        if field.name in ("credits", "log_rows", *DAY_SUMS)
    ]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in additive_fields
    ]
    return totals.groupBy(ACCOUNT_MONTH).agg(
        *sums, bit_or("day_mask").alias("day_mask")
    )


def monthly_consumption(totals: DataFrame) -> DataFrame:
    """Derive credits consumed and active days (days with any log row) from :func:`compute_monthly_totals`."""
    return totals.select(
        *ACCOUNT_MONTH,
        col("credits").alias("actual_credits_consumed"),
        bit_count("day_mask").cast("long").alias("active_days"),
    )


def compute_daily_totals(usage: DataFrame, period: Period) -> DataFrame:
    """Sum ``credits`` per account, known or unknown, for each day in the period that has a log row."""
    return (
        filter_usage_to_period(usage, period)
        .groupBy("account_id", "usage_date")
        .agg(sum_or_zero(CREDITS).alias("credits"))
    )


def pivot_monthly_credits(totals: DataFrame, period: Period) -> DataFrame:
    """Pivot credits to one row per account and one column per month of the period: ``m01``, ``m02`` and so on."""
    month_cols = [
        sum_or_zero(when(col("month") == month, col("credits"))).alias(
            f"m{month + 1:02}"
        )
        for month in range(period.month_count)
    ]
    return (
        totals.withColumn("month", month_index("month_start", period))
        .groupBy("account_id")
        .agg(*month_cols)
    )


def find_negligible_usage(
    daily_totals: DataFrame,
    contracted_months: DataFrame,
    min_share: Decimal = NEGLIGIBLE_USAGE_SHARE,
) -> DataFrame:
    """Find contracted months with days that count as deployed despite negligible usage.

    Any log row makes a day active, so a small number of fake events could inflate ``deployment_points``.
    """
    commitment = col("committed_monthly_credits")
    is_negligible = col("credits") * NOMINAL_MONTH_DAYS < commitment * lit(min_share)
    daily_with_month = daily_totals.withColumn("month_start", month_of("usage_date"))
    return (
        join_aggregates(
            daily_with_month, contracted_months.where(commitment > 0), how="inner"
        )
        .groupBy(ACCOUNT_MONTH)
        .agg(
            count("*").alias("active_days"), count_if(is_negligible).alias("token_days")
        )
        .where(col("token_days") > 0)
        .withColumn(
            "deployment_points", col("token_days") * 100 / days_in_month("month_start")
        )
    )
