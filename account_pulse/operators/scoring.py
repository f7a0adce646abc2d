"""Compute each account's five dimension scores, health score and health status from its monthly facts.

Each step adds columns and preserves its input columns, so downstream steps do not need to rejoin them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from account_pulse.config import DIMENSIONS, ScoringConfig
from account_pulse.functions import scores
from account_pulse.functions.dates import days_in_month
from account_pulse.functions.exact import zero_if_null, ratio
from account_pulse.operators.joins import (
    ACCOUNT_MONTH,
    join_aggregates,
    deduplicate_accounts,
)

DIMENSION_SCORES = tuple(f"{dimension}_score" for dimension in DIMENSIONS)
FLAGS = ("overage_flag", "anomaly_flag", "contract_overlap_flag")
HEALTH = ("health_score", "health_status")

DIMENSION_COLUMNS = (*ACCOUNT_MONTH, *DIMENSION_SCORES, *FLAGS, "consumption_ratio")
ACCOUNT_SCORE_COLUMNS = (
    *ACCOUNT_MONTH,
    *HEALTH,
    *DIMENSION_SCORES,
    *FLAGS,
    "consumption_ratio",
    "industry",
    "rep_id",
)

_TREND_COLUMNS = ("raw_trend_score", "trend_score", "anomaly_flag")


def compute_non_usage_dimensions(
    active_contracts: DataFrame, stability: DataFrame
) -> DataFrame:
    """Add the two usage-independent scores, stability and expansion, to each contracted account-month."""
    return join_aggregates(active_contracts, stability).withColumns(
        {
            "has_snapshots": col("stability_score").isNotNull(),
            "stability_score": scores.neutral_if_null("stability_score"),
            "expansion_score": scores.expansion_score(
                col("current_arr"), col("original_arr")
            ),
            "contract_overlap_flag": col("has_expansion"),
        }
    )


def with_consumption(dimensions: DataFrame, consumption: DataFrame) -> DataFrame:
    """Add the consumption and deployment scores, which are derived from each month's usage."""
    return join_aggregates(dimensions, consumption).withColumns(_consumption_columns())


def with_trend(dimensions: DataFrame, trend: DataFrame) -> DataFrame:
    """Join the account's trend score and anomaly flag to each month, using neutral defaults if ``has_usage`` is false."""
    account_trends = trend.select("account_id", *_TREND_COLUMNS)
    return dimensions.join(account_trends, "account_id", "left").withColumns(
        _trend_columns()
    )


def with_month_usage(dimensions: DataFrame, usage: DataFrame) -> DataFrame:
    """Add the :func:`with_consumption` and :func:`with_trend` columns for one month, given one usage row per account."""
    usage_metrics = usage.select(
        "account_id", "actual_credits_consumed", "active_days", *_TREND_COLUMNS
    )
    return dimensions.join(usage_metrics, "account_id", "left").withColumns(
        _consumption_columns() | _trend_columns()
    )


def _consumption_columns() -> dict[str, Column]:
    credits = zero_if_null("actual_credits_consumed")
    commitment = col("committed_monthly_credits")
    return {
        "actual_credits_consumed": credits,
        "consumption_score": scores.consumption_score(credits, commitment),
        "deployment_score": scores.percent(
            col("active_days"), days_in_month("month_start")
        ),
        "overage_flag": scores.is_overage(credits, commitment),
        "consumption_ratio": ratio(credits, commitment),
    }


def _trend_columns() -> dict[str, Column]:
    return {
        "has_usage": col("trend_score").isNotNull(),
        "raw_trend_score": scores.neutral_if_null("raw_trend_score"),
        "trend_score": scores.neutral_if_null("trend_score"),
        "anomaly_flag": coalesce("anomaly_flag", lit(False)),
    }


def drop_usage_columns(scored_df: DataFrame) -> DataFrame:
    """Drop the columns joined by :func:`with_consumption` and :func:`with_trend` so other usage data can be joined."""
    return scored_df.drop("actual_credits_consumed", "active_days", *_TREND_COLUMNS)


def with_health(dimensions: DataFrame, config: ScoringConfig) -> DataFrame:
    """Add ``health_score`` and ``health_status``.

    The status is based on the unrounded score, so 79.9955 is reported as 80.00 but is not classified as healthy.
    """
    unrounded_score = col("_exact_score")
    return (
        dimensions.withColumn("_exact_score", scores.weighted_sum(config.weights))
        .withColumns(
            {
                "health_score": F.round(unrounded_score, 2).cast(scores.SCORE_TYPE),
                "health_status": scores.health_status(unrounded_score, config.bands),
            }
        )
        .drop("_exact_score")
    )


def account_scores(
    dimensions: DataFrame, accounts: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Compute monthly health scores for known accounts and add their ``industry`` and ``rep_id``."""
    return with_health(
        dimensions.join(
            deduplicate_accounts(accounts, "industry", "rep_id"), "account_id"
        ),
        config,
    )


def with_arr(account_months: DataFrame, active_contracts: DataFrame) -> DataFrame:
    """Join each month's ``current_arr`` to stored scores to produce the book used by the rollups."""
    return account_months.join(
        active_contracts.select(*ACCOUNT_MONTH, "current_arr"), ACCOUNT_MONTH
    )
