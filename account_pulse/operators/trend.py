"""Score growth or decline in account usage with monthly, daily and trailing-window regressions.

The monthly and daily trends use the whole period and assign each account one score for all its
months. The trailing trend scores each month using only data up to the end of that month.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, date_add, explode, when

from account_pulse.config import NOMINAL_MONTH_DAYS, Period
from account_pulse.functions import bitsets, regression
from account_pulse.functions.dates import (
    day_index,
    month_index,
    month_of,
    months_ending_within,
)
from account_pulse.functions.exact import zero_if_null, ratio, ratio_above, sum_or_zero
from account_pulse.functions.scores import damped_trend, neutral_if_null
from account_pulse.operators.joins import ACCOUNT_MONTH, join_aggregates
from account_pulse.operators.usage import compute_monthly_totals

# Flag a spike when an account used more than this share of its credits in the period's first month.
SPIKE_SHARE = Decimal("0.70")

# Minimum number of log rows required for the daily trend and the anomaly model.
MIN_LOG_ROWS = 7

TRAILING_DAYS = 120


def engagement_trend(
    consumption: DataFrame, period: Period, keep_month: date | None = None
) -> DataFrame:
    """Fit and score a linear trend of each account's monthly credits, halving the score for a first-month spike.

    Months without an active day are skipped rather than treated as zero. If ``keep_month`` is set, the result
    includes that month's consumption, so scoring a single month scans the log only once.
    """
    month = month_index("month_start", period)
    credits = col("actual_credits_consumed")
    extra_cols = ("actual_credits_consumed", "active_days") if keep_month else ()
    return (
        consumption.where(col("active_days") > 0)
        .groupBy("account_id")
        .agg(
            *regression.regression_sums(month, credits),
            F.max(when(month == 0, credits).otherwise(0)).alias("opening"),
            *(
                F.max(when(col("month_start") == keep_month, col(name))).alias(name)
                for name in extra_cols
            ),
        )
        .withColumns(regression.growth_columns())
        .select(
            "account_id",
            *extra_cols,
            regression.slope().alias("slope_per_month"),
            regression.mean().alias("avg_monthly"),
            ratio(col("opening"), col("sum_y")).alias("m1_share"),
            ratio_above(col("opening"), col("sum_y"), SPIKE_SHARE).alias(
                "anomaly_flag"
            ),
            regression.trend_band().alias("raw_trend_score"),
        )
        .transform(_with_trend_score)
    )


def fit_daily_trend(totals: DataFrame) -> DataFrame:
    """Fit a linear trend to each account's individual log rows, using the sums in its monthly totals.

    The per-day slope is scored against the same bands as the monthly slope, so most scores fall in
    the two middle bands. Accounts with insufficient history are treated as flat.
    """
    slope = when(col("points") >= MIN_LOG_ROWS, regression.slope())
    has_growth_rate = slope.isNotNull() & (col("sum_y") != 0)
    column_mapping = dict(
        zip(
            ("log_rows", "day_sum", "day_square_sum", "credits", "day_credit_sum"),
            regression.REGRESSION_SUM_COLUMNS,
        )
    )
    return (
        totals.withColumnsRenamed(column_mapping)
        .groupBy("account_id")
        .agg(*regression.merge_regression_sums())
        .withColumns(regression.growth_columns())
        .select(
            "account_id",
            col("points").alias("log_rows"),
            regression.mean().alias("avg_daily"),
            zero_if_null(slope).alias("slope_per_day"),
            neutral_if_null(when(has_growth_rate, regression.trend_band())).alias(
                "raw_trend_score"
            ),
        )
    )


def with_anomaly_flags(trend: DataFrame, flags: DataFrame) -> DataFrame:
    """Rescore a trend with another detector's ``anomaly_flag``. Accounts not in ``flags`` keep their raw score."""
    flagged = trend.drop("anomaly_flag").join(
        flags.select("account_id", "anomaly_flag"), "account_id", "left"
    )
    return _with_trend_score(flagged)


def _with_trend_score(trend: DataFrame) -> DataFrame:
    return trend.withColumn(
        "trend_score", damped_trend(col("raw_trend_score"), col("anomaly_flag"))
    )


def fit_trailing_usage_trend(
    usage: DataFrame, period: Period, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Fit a linear trend per account and month to the daily totals in the ``window_days`` up to month end.

    The log is pre-aggregated into date ranges that belong to the same windows, about two per month, and
    only those aggregates are exploded across windows. The result includes each month's own consumption,
    so point-in-time scoring scans the log only once.
    """
    if window_days < 31:
        raise ValueError(
            f"the window must hold a whole month, which {window_days} days do not"
        )

    def sum_current_month(col_name: str) -> Column:
        return sum_or_zero(when(col("own_month") == col("month_start"), col(col_name)))

    usage_with_expiry = usage.withColumn(
        "expiry_month", month_of(date_add("usage_date", window_days))
    )
    return (
        compute_monthly_totals(usage_with_expiry, period, split_by=["expiry_month"])
        # Repartition first: shuffling a few aggregates per account is cheaper than shuffling the exploded rows.
        .repartition("account_id")
        .withColumns(
            {"own_month": col("month_start"), **_daily_regression_sums(period)}
        )
        .withColumn(
            "month_start",
            explode(
                months_ending_within(col("own_month"), col("expiry_month"), period)
            ),
        )
        .groupBy(ACCOUNT_MONTH)
        .agg(
            *regression.merge_regression_sums(),
            sum_current_month("sum_y").alias("actual_credits_consumed"),
            sum_current_month("points").alias("active_days"),
        )
        .withColumns(regression.growth_columns(NOMINAL_MONTH_DAYS))
        .select(
            *ACCOUNT_MONTH,
            "actual_credits_consumed",
            "active_days",
            col("points").alias("days_observed"),
            regression.mean().alias("avg_daily"),
            regression.slope().alias("slope_per_day"),
            regression.trend_band().alias("trend_score"),
        )
    )


def _daily_regression_sums(period: Period) -> dict[str, Column]:
    """Build regression sums from monthly totals, with one point per day in ``day_mask`` rather than per log row."""
    mask, days_of_month = col("day_mask"), range(32)
    points = bit_count(mask)
    day_sum = bitsets.weighted_bit_count(mask, days_of_month)
    square_sum = bitsets.weighted_bit_count(mask, [day * day for day in days_of_month])
    day_offset = day_index("month_start", period).cast("long") - 1
    return {
        "points": points,
        "sum_x": day_sum + points * day_offset,
        "sum_xx": square_sum + (2 * day_sum + points * day_offset) * day_offset,
        "sum_y": col("credits"),
        "sum_xy": col("day_credit_sum"),
    }


def score_trailing_trend(
    contracted_months: DataFrame, trailing_trend: DataFrame
) -> DataFrame:
    """Join :func:`fit_trailing_usage_trend` results to contracted months; windows without usage score neutral."""
    return join_aggregates(contracted_months, trailing_trend).select(
        *ACCOUNT_MONTH,
        zero_if_null("days_observed").alias("days_observed"),
        "avg_daily",
        "slope_per_day",
        neutral_if_null("trend_score").alias("trend_score"),
    )


def compare_trend_methods(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Count accounts for each pair of monthly and daily raw trend scores."""

    def select_score(trend: DataFrame, alias: str) -> DataFrame:
        return trend.select(
            "account_id", col("raw_trend_score").cast("long").alias(alias)
        )

    pairs = select_score(monthly, "monthly_score").join(
        select_score(daily, "daily_score"), "account_id"
    )
    counts = pairs.groupBy("monthly_score", "daily_score").agg(
        count("*").alias("account_count")
    )
    return counts.withColumn(
        "account_share",
        col("account_count") / counts.agg(F.sum("account_count")).scalar(),
    )
