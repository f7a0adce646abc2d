"""Validation metrics for health score accuracy and impact, based on expert reviews, renewals and rep actions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    expr,
    last_day,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from account_pulse.config import AT_RISK, HEALTHY, MONITOR, Period, StatusBands
from account_pulse.functions.choices import all_not_null, map_values
from account_pulse.functions.dates import (
    month_of,
    months_ending_within,
    truncate_to_week,
)
from account_pulse.functions.exact import zero_if_null, ratio, sum_or_zero
from account_pulse.functions.scores import status_worsened
from account_pulse.operators.contracts import get_arr_on_date, month_end_arr
from account_pulse.operators.interventions import with_previous_month
from account_pulse.operators.joins import ACCOUNT_MONTH, join_aggregates, join_as_of
from account_pulse.operators.rollups import REP_MONTH, is_at_risk
from account_pulse.operators.scoring import DIMENSION_SCORES, HEALTH

# Target thresholds for the validation metrics.
MAX_DISAGREEMENT = Decimal("0.30")
MIN_PRECISION = Decimal("0.70")
MIN_LIFT_POINTS = 15
MAX_DAYS_TO_ACT = 14
MIN_ADOPTION = Decimal("0.70")

# A renewal is predicted from the score available this many days before the renewal date.
RENEWAL_LEAD_DAYS = 90

# Evaluation window, in days, for the score change after a rep inherits a book of accounts.
INHERITANCE_DAYS = 180

# Rep action types, ordered from the weakest response to the strongest.
RESPONSES = ("dismissed", "acted", "escalated")


def compute_inherited_book_delta(
    rep_scores: DataFrame,
    reps: DataFrame,
    assignments: DataFrame,
    period: Period,
    days: int = INHERITANCE_DAYS,
) -> DataFrame:
    """Compute the rep's score change over the first ``days`` after each book handover to a rep in ``reps``."""
    handover_keys = ["csm_id", "inherited_on"]
    window_start = col("inherited_on")
    window_end = date_add("inherited_on", days)
    scored_month = when(all_not_null("health_score"), col("month_start"))
    return (
        assignments.select(handover_keys)
        .where(all_not_null(*handover_keys))
        .distinct()
        .join(reps, "csm_id", "left_semi")
        .withColumn(
            "month_start",
            explode_outer(months_ending_within(window_start, window_end, period)),
        )
        .join(rep_scores, REP_MONTH, "left")
        .groupBy(handover_keys)
        .agg(
            count(scored_month).alias("months_scored"),
            F.min(scored_month).alias("first_month"),
            F.max(scored_month).alias("last_month"),
            min_by("health_score", scored_month).alias("first_score"),
            max_by("health_score", scored_month).alias("last_score"),
        )
        .withColumns(
            {
                "score_delta": when(
                    col("months_scored") > 1, col("last_score") - col("first_score")
                ),
                "window_complete": (window_start >= period.start)
                & (date_sub(window_end, 1) <= period.end),
            }
        )
    )


def compute_expert_disagreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the monthly rate at which experts and the score disagree on whether an account is at risk."""
    review_columns = ["account_id", "review_date", "expert_at_risk"]
    expert_at_risk = col("expert_at_risk")
    score_at_risk = is_at_risk()
    disagreement_count = col("expert_only") + col("score_only")
    review_count = col("review_count")
    return (
        reviews.select(review_columns)
        .where(all_not_null(*review_columns))
        .distinct()
        .withColumn("month_start", month_of("review_date"))
        .join(scores, ACCOUNT_MONTH)
        .groupBy("month_start")
        .agg(
            count("*").alias("review_count"),
            count_if(expert_at_risk & ~score_at_risk).alias("expert_only"),
            count_if(score_at_risk & ~expert_at_risk).alias("score_only"),
        )
        .withColumn("disagreement_rate", disagreement_count / review_count)
        .withColumn(
            "meets_target", disagreement_count < review_count * lit(MAX_DISAGREEMENT)
        )
    )


def join_renewal_scores(
    point_in_time_scores: DataFrame,
    renewals: DataFrame,
    lead_days: int = RENEWAL_LEAD_DAYS,
) -> DataFrame:
    """Join each decided renewal to the latest month-end score as of ``lead_days`` before the renewal date.

    Requires point-in-time scores. Standard scores use the whole period's usage, which
    would leak the outcome into the prediction.
    """
    renewal_outcomes = (
        renewals.where(all_not_null("account_id", "renewal_date", "renewed"))
        .groupBy("account_id", "renewal_date")
        .agg(bool_or("renewed").alias("renewed"))
        .withColumn("known_by", date_sub("renewal_date", lead_days))
    )
    score_history = point_in_time_scores.withColumn(
        "scored_on", last_day("month_start")
    )
    return (
        join_as_of(renewal_outcomes, score_history, "known_by", "scored_on")
        .where(all_not_null("scored_on"))
        .select(
            "account_id",
            "renewal_date",
            "renewed",
            "month_start",
            *DIMENSION_SCORES,
            *HEALTH,
        )
    )


def compute_renewal_precision(
    renewal_scores: DataFrame, bands: StatusBands
) -> DataFrame:
    """Compute a healthy score's precision in predicting renewal, as one row, from :func:`join_renewal_scores`."""
    renewed = col("renewed")
    predicted = col("health_score") >= bands.healthy
    score = col("health_score").cast("double")
    outcome = renewed.cast("double")
    true_positives = count_if(predicted & renewed)
    predicted_positives = count_if(predicted)
    both_have_variance = (F.min(score) < F.max(score)) & (
        F.min(outcome) < F.max(outcome)
    )
    correlation = try_divide(
        covar_pop(score, outcome), stddev_pop(score) * stddev_pop(outcome)
    )
    return renewal_scores.agg(
        count("*").alias("renewal_count"),
        count_if(renewed).alias("renewed_count"),
        predicted_positives.alias("predicted_count"),
        true_positives.alias("predicted_renewed"),
        ratio(true_positives, predicted_positives).alias("precision_rate"),
        when(
            predicted_positives > 0,
            true_positives >= predicted_positives * lit(MIN_PRECISION),
        ).alias("meets_target"),
        when(both_have_variance, correlation).alias("correlation"),
    )


def compute_renewal_lift(renewal_scores: DataFrame, launch_date: date) -> DataFrame:
    """Compare renewal rates before and since the score's ``launch_date``, per status in :func:`join_renewal_scores`."""
    is_post_launch = col("renewal_date") >= launch_date
    before_count = col("before_count").cast("decimal(19,0)")
    after_count = col("after_count").cast("decimal(19,0)")
    # The rate difference in percentage points, multiplied by both counts.
    scaled_lift = (
        col("after_renewed") * before_count - col("before_renewed") * after_count
    ) * 100
    has_target = (col("health_status") == AT_RISK) & (before_count * after_count > 0)
    return (
        renewal_scores.groupBy("health_status")
        .agg(
            count_if(~is_post_launch).alias("before_count"),
            count_if(is_post_launch).alias("after_count"),
            count_if(~is_post_launch & col("renewed")).alias("before_renewed"),
            count_if(is_post_launch & col("renewed")).alias("after_renewed"),
        )
        .select(
            "health_status",
            "before_count",
            "after_count",
            ratio(col("before_renewed"), before_count).alias("before_rate"),
            ratio(col("after_renewed"), after_count).alias("after_rate"),
            ratio(scaled_lift, before_count * after_count).alias("lift_points"),
            when(
                has_target, scaled_lift >= before_count * after_count * MIN_LIFT_POINTS
            ).alias("meets_target"),
        )
    )


def compute_revenue_retention(
    point_in_time_scores: DataFrame,
    contracts: DataFrame,
    period: Period,
    closing_date: date,
) -> DataFrame:
    """Compute retention and churn of paying accounts' month-end ARR as of ``closing_date``, by month and status."""
    opening_arr = col("opening")
    closing_arr = zero_if_null("closing")
    is_churned = closing_arr <= 0
    arr_decrease = opening_arr - closing_arr
    paying_accounts = (
        month_end_arr(contracts, period)
        .withColumnRenamed("arr", "opening")
        .where(opening_arr > 0)
    )
    return (
        join_aggregates(
            point_in_time_scores,
            paying_accounts.where(last_day("month_start") < closing_date),
            how="inner",
        )
        .join(
            get_arr_on_date(contracts, closing_date).withColumnRenamed(
                "arr", "closing"
            ),
            "account_id",
            "left",
        )
        .groupBy("month_start", "health_status")
        .agg(
            count("*").alias("account_count"),
            count_if(is_churned).alias("lost_accounts"),
            F.sum(opening_arr).alias("opening_arr"),
            sum_or_zero(when(arr_decrease < 0, -arr_decrease)).alias("expansion_arr"),
            sum_or_zero(when((arr_decrease > 0) & ~is_churned, arr_decrease)).alias(
                "contraction_arr"
            ),
            sum_or_zero(when(is_churned, arr_decrease)).alias("lost_arr"),
            F.sum(closing_arr).alias("closing_arr"),
            ratio(F.sum(closing_arr), F.sum(opening_arr)).alias("net_retention"),
            ratio(count_if(is_churned), count("*")).alias("churn_rate"),
        )
    )


def compute_time_to_intervention(
    transitions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Compute each rep's mean days from the month end an account fell below monitor to the next action on it."""
    low_risk_statuses = (HEALTHY, MONITOR)
    flags = transitions.where(
        col("previous_status").isin(*low_risk_statuses)
        & ~col("health_status").isin(*low_risk_statuses)
    ).select("account_id", "rep_id", last_day("month_start").alias("raised_on"))
    action_dates = (
        actions.select("account_id", "action_date")
        .where(all_not_null("account_id", "action_date"))
        .distinct()
    )
    total_wait_days = F.sum(datediff("action_date", "raised_on"))
    answered_count = count("action_date")
    return (
        join_as_of(flags, action_dates, "raised_on", "action_date", forward=True)
        .groupBy("rep_id")
        .agg(
            count("*").alias("flag_count"),
            answered_count.alias("answered_count"),
            ratio(total_wait_days, answered_count).alias("mean_days"),
            (total_wait_days < answered_count * MAX_DAYS_TO_ACT).alias("meets_target"),
        )
    )


def summarize_action_outcomes(
    point_in_time_scores: DataFrame, actions: DataFrame
) -> DataFrame:
    """Summarize month-over-month score and status changes by ``previous_status`` and rep ``response``.

    The response is the strongest action logged in the previous month, or ``none``, so it always precedes
    the change. Reps choose where to act, so the results are subject to selection bias and are not causal.
    """
    response_rank = map_values(
        col("action_type"), {response: rank for rank, response in enumerate(RESPONSES)}
    )
    responses = (
        actions.where(all_not_null("account_id", "action_date"))
        .groupBy("account_id", month_of("action_date").alias("previous_month"))
        .agg(F.max(response_rank).alias("strength"))
    )
    previous_status = col("previous_status")
    current_status = col("health_status")
    return (
        with_previous_month(point_in_time_scores)
        .where(add_months("previous_month", 1) == col("month_start"))
        .join(responses, ["account_id", "previous_month"], "left")
        .groupBy(
            previous_status,
            map_values(col("strength"), dict(enumerate(RESPONSES)), "none").alias(
                "response"
            ),
        )
        .agg(
            count("*").alias("account_months"),
            ratio(F.sum(col("health_score") - col("previous_score")), count("*")).alias(
                "mean_score_change"
            ),
            count_if(status_worsened(current_status, previous_status)).alias(
                "improved"
            ),
            count_if(status_worsened(previous_status, current_status)).alias(
                "worsened"
            ),
        )
    )


def compute_rep_adoption(
    reps: DataFrame, actions: DataFrame, period: Period
) -> DataFrame:
    """Compute the share of ``reps`` who logged an action in each week that overlaps the period."""
    first_week = truncate_to_week(lit(period.start))
    last_week = truncate_to_week(lit(period.end))
    weeks = reps.agg(count("*").alias("total_reps")).withColumn(
        "week_start", explode(sequence(first_week, last_week, expr("interval 7 days")))
    )
    active_reps_by_week = (
        actions.where(col("action_date").between(first_week, date_add(last_week, 6)))
        .select("csm_id", truncate_to_week("action_date").alias("week_start"))
        .distinct()
        .join(reps, "csm_id", "left_semi")
        .groupBy("week_start")
        .count()
    )
    active_reps = zero_if_null("count")
    total_reps = col("total_reps")
    return weeks.join(active_reps_by_week, "week_start", "left").select(
        "week_start",
        active_reps.alias("active_reps"),
        total_reps,
        ratio(active_reps, total_reps).alias("adoption_rate"),
        when(total_reps > 0, active_reps >= total_reps * lit(MIN_ADOPTION)).alias(
            "meets_target"
        ),
    )
