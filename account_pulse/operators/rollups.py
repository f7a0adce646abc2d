"""Rep, region and portfolio score rollups, weighted by annual recurring revenue (ARR).

A *book* (book of business) holds account scores with each month's ``current_arr``. It is aggregated by rep
before joining to the reps table, so a pooled rep with a third of all accounts does not skew the join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, when

from account_pulse.config import CHURNING, STATUSES, ScoringConfig, Weights
from account_pulse.functions.choices import map_values
from account_pulse.functions.exact import ratio, rounded_ratio, sum_or_zero, sum_columns
from account_pulse.functions.scores import (
    LOWEST_PAYOUT,
    RISK_SCORE,
    SCORE_TYPE,
    payout_pct,
)
from account_pulse.operators.scoring import with_health

REP_MONTH = ["csm_id", "month_start"]
REP_ATTRIBUTES = ("csm_name", "region", "segment")
REP_MEASURES = (
    "health_score",
    "total_accounts",
    "accounts_at_risk",
    "accounts_churning",
    "total_arr",
    "arr_at_risk",
    "upsell_opportunities",
    "anomaly_accounts",
)

# Maps Spark's grouping_id to a level name. A set bit means region (high bit) or segment (low bit) is rolled up.
_GROUPING_LEVELS = {
    0b00: "region_segment",
    0b01: "region",
    0b10: "segment",
    0b11: "all",
}


def is_at_risk() -> Column:
    """Return whether a score counts as at risk in rollups. This is stricter than the health status of the same name."""
    return col("health_score") < RISK_SCORE


def _arr_at_risk() -> Column:
    return sum_or_zero(when(is_at_risk(), col("current_arr")))


def arr_weighted_score(score_column: str, arr_column: str = "current_arr") -> Column:
    """Return an aggregate for the ARR-weighted mean score, rounded to 2 decimals, or null if there is no ARR."""
    return rounded_ratio(
        F.sum(col(score_column) * col(arr_column)), F.sum(arr_column), 2
    ).cast(SCORE_TYPE)


def aggregate_by_rep(book: DataFrame, reps: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by rep and month, then join rep attributes, dropping unknown reps."""
    return (
        book.groupBy(col("rep_id").alias("csm_id"), "month_start")
        .agg(*measures)
        .join(reps, "csm_id")
    )


def rep_scores(book: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute the ARR-weighted score (null if there is no ARR) and the risk and upsell metrics per rep and month."""
    return aggregate_by_rep(
        book,
        reps,
        arr_weighted_score("health_score").alias("health_score"),
        count("*").alias("total_accounts"),
        count_if(is_at_risk()).alias("accounts_at_risk"),
        count_if(col("health_status") == CHURNING).alias("accounts_churning"),
        F.round(F.sum("current_arr")).alias("total_arr"),
        F.round(_arr_at_risk()).alias("arr_at_risk"),
        count_if("overage_flag").alias("upsell_opportunities"),
        count_if("anomaly_flag").alias("anomaly_accounts"),
    ).select(*REP_MONTH, *REP_ATTRIBUTES, *REP_MEASURES)


def compute_regional_weighted_score(rep_scores_df: DataFrame) -> DataFrame:
    """Compute the ARR-weighted mean of :func:`rep_scores` per region and month."""
    score = col("health_score")
    arr = col("total_arr")
    return rep_scores_df.groupBy("region", "month_start").agg(
        count("*").alias("rep_count"),
        F.sum(arr).alias("total_arr"),
        ratio(F.sum(score * arr), F.sum(when(score.isNotNull(), arr))).alias(
            "weighted_score"
        ),
    )


def build_executive_summary(book: DataFrame, reps: DataFrame) -> DataFrame:
    """Compute monthly portfolio metrics for every combination of the region and segment filters."""
    status_columns = {status.lower().replace(" ", "_"): status for status in STATUSES}
    rep_totals = aggregate_by_rep(
        book,
        reps,
        count("*").alias("accounts"),
        F.sum("health_score").alias("score_sum"),
        F.sum(col("health_score") * col("current_arr")).alias("weighted_sum"),
        F.sum("current_arr").alias("total_arr"),
        _arr_at_risk().alias("arr_at_risk"),
        *(
            count_if(col("health_status") == status).alias(name)
            for name, status in status_columns.items()
        ),
    )
    grouping_sets = [
        ["month_start", *group_columns]
        for group_columns in ([], ["region"], ["segment"], ["region", "segment"])
    ]
    summary = rep_totals.groupingSets(
        grouping_sets, "month_start", "region", "segment"
    ).agg(
        map_values(grouping_id(), _GROUPING_LEVELS).alias("slice_level"),
        F.sum("accounts").alias("total_accounts"),
        ratio(F.sum("score_sum"), F.sum("accounts")).alias("mean_score"),
        ratio(F.sum("weighted_sum"), F.sum("total_arr")).alias("weighted_score"),
        *sum_columns("total_arr", "arr_at_risk", *status_columns),
    )
    leading_columns = ("month_start", "slice_level")
    return summary.select(*leading_columns, *summary.drop(*leading_columns).columns)


def assign_compensation_tiers(rep_scores_df: DataFrame) -> DataFrame:
    """Map :func:`rep_scores` to variable pay percentages and flag the lowest tier for an improvement plan."""
    payout = payout_pct(col("health_score"))
    return rep_scores_df.select(
        *REP_MONTH,
        "health_score",
        payout.alias("payout_pct"),
        (payout == LOWEST_PAYOUT).alias("improvement_plan"),
    )


def compute_arr_floor_impact(
    book: DataFrame, reps: DataFrame, arr_floor: int
) -> DataFrame:
    """Compute how excluding accounts below ``arr_floor`` would affect each rep's score, payout and at-risk count."""
    arr = col("current_arr")
    is_included = col("current_arr") >= arr_floor
    return aggregate_by_rep(
        book.withColumn("counted_arr", when(is_included, arr)),
        reps.select("csm_id"),
        count_if(~is_included).alias("excluded_accounts"),
        count_if(~is_included & is_at_risk()).alias("excluded_at_risk"),
        sum_or_zero(when(~is_included, arr)).alias("excluded_arr"),
        arr_weighted_score("health_score").alias("current_score"),
        arr_weighted_score("health_score", "counted_arr").alias("proposed_score"),
    ).select("*", *_current_and_proposed_payouts())


def _current_and_proposed_payouts() -> list[Column]:
    return [
        payout_pct(col(f"{scenario}_score")).alias(f"{scenario}_payout_pct")
        for scenario in ("current", "proposed")
    ]


def compute_weight_change_impact(
    book: DataFrame, reps: DataFrame, proposed_weights: Weights, config: ScoringConfig
) -> DataFrame:
    """Compare each rep's score and payout under the current and proposed weights in a single pass over the book."""
    baseline_book = book.withColumnsRenamed(
        {"health_score": "current_score", "health_status": "current_status"}
    )
    return aggregate_by_rep(
        with_health(baseline_book, replace(config, weights=proposed_weights)),
        reps,
        arr_weighted_score("current_score").alias("current_score"),
        arr_weighted_score("health_score").alias("proposed_score"),
        count_if(col("health_status") != col("current_status")).alias(
            "accounts_changing_status"
        ),
    ).select(
        *REP_MONTH,
        "current_score",
        "proposed_score",
        *_current_and_proposed_payouts(),
        "accounts_changing_status",
    )
