"""Usage features for the anomaly model, and a comparison of its flags with the rule-based detector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, min_by, when

from account_pulse.config import Period
from account_pulse.functions import bitsets
from account_pulse.functions.choices import first_match
from account_pulse.functions.dates import day_index
from account_pulse.functions.exact import (
    zero_if_null,
    population_variance,
    ratio,
    sum_or_zero,
)
from account_pulse.operators.trend import MIN_LOG_ROWS


def _smoothed_ratio(value: Column, total: Column) -> Column:
    """Return ``value / (total + 1)``, or 0 where that is undefined."""
    return zero_if_null(ratio(value, total + 1))


def _peak_to_mean(peak: Column, total: Column, count: Column) -> Column:
    """Return ``peak / (mean + 1)``, or 0 where that is undefined."""
    return zero_if_null(ratio(peak * count, total + count))


def build_monthly_features(monthly_totals: DataFrame) -> DataFrame:
    """Compute four features from the observed monthly totals of each account with at least ``MIN_LOG_ROWS`` log rows."""
    credits = col("credits")
    month_count = F.count("*")
    return (
        monthly_totals.groupBy("account_id")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            population_variance(credits, month_count).alias("monthly_variance"),
            _peak_to_mean(F.max(credits), F.sum(credits), month_count).alias(
                "max_mean_ratio"
            ),
            _smoothed_ratio(min_by(credits, "month_start"), F.sum(credits)).alias(
                "m1_share"
            ),
            count_if(credits < 1).alias("zero_months"),
        )
        .where(col("log_rows") >= MIN_LOG_ROWS)
        .drop("log_rows")
    )


def build_daily_features(daily_totals: DataFrame, period: Period) -> DataFrame:
    """Compute four features from each account's daily series, treating days without usage as 0.

    Missing days are accounted for arithmetically and are never materialised as rows.
    """
    credits = col("credits")
    day_count = lit(period.day_count)
    peak = greatest(F.max(credits), when(F.count("*") < day_count, 0))
    first_month_credits = sum_or_zero(
        when(col("usage_date") <= Period.month_of(period.start).end, credits)
    )
    active_days = bitsets.collect(
        when(credits != 0, day_index("usage_date", period)), period.day_count
    )
    return daily_totals.groupBy("account_id").agg(
        population_variance(credits, day_count).alias("daily_variance"),
        _peak_to_mean(peak, F.sum(credits), day_count).alias("max_mean_ratio"),
        _smoothed_ratio(first_month_credits, F.sum(credits)).alias("m1_share"),
        bitsets.longest_gap(active_days, period.day_count).alias("longest_zero_run"),
    )


def compare_detectors(trend: DataFrame, forest_flags: DataFrame) -> DataFrame:
    """Compare the anomaly flags of the first-month rule and the forest model for each account with usage."""
    rule_flag = col("rule_flag")
    forest_flag = col("forest_flag")
    predictions = forest_flags.select(
        "account_id",
        lit(True).alias("eligible"),
        col("anomaly_flag").alias("forest_flag"),
    )
    return (
        trend.select("account_id", col("anomaly_flag").alias("rule_flag"))
        .join(predictions, "account_id", "left")
        .fillna(False)
        .withColumn(
            "agreement",
            first_match(
                [
                    (rule_flag & forest_flag, "both"),
                    (rule_flag, "rule_only"),
                    (forest_flag, "forest_only"),
                ],
                "neither",
            ),
        )
    )
