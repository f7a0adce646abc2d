"""Dashboard views of the account and rep scores.

Views are computed per month, so the same code supports single-month queries and full exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from account_pulse.config import AT_RISK, CHURNING, CRITICAL
from account_pulse.functions.exact import (
    zero_if_null,
    rounded_ratio,
    sum_or_zero,
    sum_columns,
)
from account_pulse.operators.joins import union_all, deduplicate_accounts
from account_pulse.operators.ranking import with_row_number, rank_statuses
from account_pulse.operators.rollups import is_at_risk
from account_pulse.operators.scoring import DIMENSION_SCORES, FLAGS, HEALTH
from account_pulse.sources.workspace import checkpoint_eagerly

PAGE_SIZE = 100

_MONTH = "month_start"
_POSITION = "list_position"


def _mean_score() -> Column:
    """Return an aggregate for the unweighted mean ``health_score`` to one decimal, treating nulls as 0."""
    return rounded_ratio(sum_or_zero("health_score"), count("*"), 1)


def display_name(name_column: str, fallback_column: str) -> Column:
    """Return ``name_column``, or ``fallback_column`` where the name is null or empty."""
    return coalesce(nullif(col(name_column), lit("")), fallback_column).alias(
        "display_name"
    )


def _apply_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each value that is not ``None``."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df


def account_detail(
    scores: DataFrame, accounts: DataFrame, max_contract_arr: DataFrame
) -> DataFrame:
    """Build the drill-down view: account scores with the company name and the largest contract's ARR."""
    profiles = deduplicate_accounts(accounts, "company_name").join(
        max_contract_arr, "account_id", "left"
    )
    return scores.join(profiles, "account_id").select(
        _MONTH,
        "account_id",
        "company_name",
        "industry",
        "rep_id",
        *HEALTH,
        *DIMENSION_SCORES,
        *FLAGS,
        zero_if_null("arr").alias("arr"),
    )


def rep_leaderboard(rep_scores: DataFrame) -> DataFrame:
    """Rank reps within each month by ascending health score, nulls first."""
    ranked = with_row_number(
        rep_scores,
        _POSITION,
        [asc_nulls_first("health_score"), "csm_id"],
        within=[_MONTH],
    )
    return ranked.select(_POSITION, *rep_scores.columns)


def filter_leaderboard(
    rep_scores: DataFrame, region: str | None = None, segment: str | None = None
) -> DataFrame:
    """Build the leaderboard for an optional region and segment, displaying the rep id where the name is blank."""
    leaderboard = rep_leaderboard(
        _apply_filters(rep_scores, region=region, segment=segment)
    )
    other_columns = [name for name in rep_scores.columns if name != "csm_id"]
    return leaderboard.select(
        _POSITION, "csm_id", display_name("csm_name", "csm_id"), *other_columns
    )


def portfolio_by_status(scores: DataFrame) -> DataFrame:
    """Compute account counts and the mean score per health status, ranked by descending account count."""
    status_summary = scores.groupBy(_MONTH, "health_status").agg(
        count("*").alias("total_accounts"),
        _mean_score().alias("avg_score"),
        count_if(is_at_risk()).alias("accounts_at_risk"),
        count_if(col("health_status") == CHURNING).alias("churning"),
    )
    return rank_statuses(status_summary, "total_accounts", within=[_MONTH])


def portfolio_kpis(scores: DataFrame) -> DataFrame:
    """Compute a single row of KPIs from one month's account scores.

    ``portfolio_score`` is the mean across all accounts; ``largest_status_score`` is the mean for the
    most common status.
    """
    status = col("health_status")
    account_count = col("accounts")
    status_summary = scores.groupBy(status).agg(
        count("*").alias("accounts"),
        F.sum("health_score").alias("score_sum"),
        _mean_score().alias("avg_score"),
    )
    return status_summary.agg(
        sum_or_zero(account_count).alias("total_accounts"),
        zero_if_null(rounded_ratio(F.sum("score_sum"), F.sum(account_count), 1)).alias(
            "portfolio_score"
        ),
        zero_if_null(min_by("avg_score", struct(-account_count, status))).alias(
            "largest_status_score"
        ),
        sum_or_zero(
            when(status.isin(AT_RISK, CRITICAL, CHURNING), account_count)
        ).alias("accounts_below_65"),
        sum_or_zero(when(status == CHURNING, account_count)).alias("churning_accounts"),
    )


def build_regional_summary(rep_scores: DataFrame) -> DataFrame:
    """Compute the unweighted mean rep score and totals per region, ranked by descending mean score."""
    metric_columns = (
        "total_arr",
        "arr_at_risk",
        "accounts_at_risk",
        "upsell_opportunities",
    )
    regions = rep_scores.groupBy(_MONTH, "region").agg(
        _mean_score().alias("avg_score"), *sum_columns(*metric_columns)
    )
    ranked = with_row_number(
        regions,
        _POSITION,
        [desc("avg_score"), asc_nulls_last("region")],
        within=[_MONTH],
    )
    return ranked.select(_POSITION, *regions.columns)


def filter_accounts(
    account_detail: DataFrame,
    status: str | None = None,
    industry: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of one month's :func:`account_detail`, optionally filtered by status and industry.

    Filters are applied before pagination; ``total_matches`` is the number of matching rows across all pages.
    """
    matches = checkpoint_eagerly(
        _apply_filters(account_detail, health_status=status, industry=industry).select(
            "account_id",
            display_name("company_name", "account_id"),
            "industry",
            *HEALTH,
            "consumption_score",
            "deployment_score",
            "trend_score",
            "arr",
            "overage_flag",
            "anomaly_flag",
        )
    )
    page = matches.orderBy("account_id").limit(page_size)
    return page.select(
        row_number().over(Window.orderBy("account_id")).cast("long").alias(_POSITION),
        "*",
        matches.agg(count("*")).scalar().alias("total_matches"),
    )


def get_filter_options(scores: DataFrame, rep_scores: DataFrame) -> DataFrame:
    """Return the distinct non-empty rep regions and account industries, each numbered in sort order."""
    options = union_all(
        df.select(
            _MONTH, lit(column).alias("filter_name"), col(column).alias("option_value")
        )
        for df, column in ((rep_scores, "region"), (scores, "industry"))
    )
    distinct_options = options.where(col("option_value") != "").distinct()
    return with_row_number(
        distinct_options, _POSITION, ["option_value"], within=[_MONTH, "filter_name"]
    )
