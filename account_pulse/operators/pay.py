"""Rep payouts and the drivers of month-over-month score changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    last_day,
    max_by,
    when,
)

from account_pulse.config import Period, Weights
from account_pulse.functions.choices import (
    label_by_threshold,
    all_not_null,
    first_match,
    map_values,
)
from account_pulse.functions.dates import months_ending_within
from account_pulse.functions.exact import rounded_ratio, sum_or_zero
from account_pulse.functions.scores import LOWEST_PAYOUT, SCORE_TYPE, payout_pct
from account_pulse.operators.rollups import (
    REP_MONTH,
    arr_weighted_score,
    aggregate_by_rep,
)
from account_pulse.operators.validation import (
    INHERITANCE_DAYS,
    compute_inherited_book_delta,
)
from account_pulse.sources.workspace import checkpoint_eagerly

FULL_PAYOUT = 100

# Weights have at most four decimal places, so this factor scales them to integers.
_WEIGHT_SCALE = 10_000


@dataclass(frozen=True)
class PayRules:
    """Settings for the two rules that protect a rep's pay from scores they could not influence.

    Shadow period: every rep gets full pay until ``shadow_days`` after ``shadow_start``.
    Inherited book: for ``inheritance_days`` after a handover, pay is based on the score change using
    ``delta_tiers``, a sequence of (minimum change, payout percentage) pairs in descending order.
    """

    shadow_start: date = date(2025, 1, 1)
    shadow_days: int = 90
    inheritance_days: int = INHERITANCE_DAYS
    delta_tiers: tuple[tuple[int, int], ...] = ((0, 100), (-5, 85), (-10, 70))


def compute_payouts(
    rep_scores: DataFrame,
    reps: DataFrame,
    assignments: DataFrame,
    period: Period,
    rules: PayRules,
) -> DataFrame:
    """Compute each rep's monthly variable pay percentage and its ``basis``: shadow, inherited or score.

    Rules are evaluated as of the last day of the month. If handovers overlap, the latest one applies.
    """
    scores = checkpoint_eagerly(rep_scores.select(*REP_MONTH, "health_score"))
    inherited_on = col("inherited_on")
    handovers = (
        compute_inherited_book_delta(
            scores, reps, assignments, period, rules.inheritance_days
        )
        .withColumn(
            "month_start",
            explode(
                months_ending_within(
                    inherited_on, inherited_on + rules.inheritance_days, period
                )
            ),
        )
        .groupBy(REP_MONTH)
        .agg(
            F.max(inherited_on).alias("inherited_on"),
            max_by("first_score", inherited_on).alias("first_score"),
        )
    )
    in_shadow_period = last_day("month_start") < rules.shadow_start + timedelta(
        rules.shadow_days
    )
    basis = first_match(
        [(in_shadow_period, "shadow"), (all_not_null("inherited_on"), "inherited")],
        "score",
    )
    tier_pct = payout_pct(col("health_score"))
    score_delta = col("health_score") - col("first_score")
    payout_overrides = {
        "shadow": FULL_PAYOUT,
        "inherited": label_by_threshold(score_delta, rules.delta_tiers, LOWEST_PAYOUT),
    }
    payout = map_values(basis, payout_overrides, tier_pct)
    return scores.join(handovers, REP_MONTH, "left").select(
        *scores.columns,
        tier_pct.alias("tier_pct"),
        basis.alias("basis"),
        inherited_on,
        score_delta.alias("score_delta"),
        payout.alias("payout_pct"),
        (payout == LOWEST_PAYOUT).alias("improvement_plan"),
    )


def compute_score_drivers(
    book: DataFrame, reps: DataFrame, weights: Weights
) -> DataFrame:
    """Break down each rep's month-over-month score change into the points contributed by each dimension.

    Contributions come from accounts present in both months, weighted by their current share of ARR. The
    residual, ``mix_points``, is the effect of accounts being added, removed or resized. The trend
    dimension is excluded because it is constant across the year.
    """
    driver_weights = {
        dimension: weight
        for dimension, weight in weights.items()
        if dimension != "trend"
    }
    change_columns = {
        f"{dimension}_change": _monthly_change(f"{dimension}_score", "account_id")
        for dimension in driver_weights
    }

    def compute_contribution(dimension: str) -> Column:
        weighted_change = sum_or_zero(
            col(f"{dimension}_change") * col("current_arr")
        ) * int(driver_weights[dimension] * _WEIGHT_SCALE)
        return (
            rounded_ratio(weighted_change, F.sum("current_arr") * _WEIGHT_SCALE, 2)
            .cast(SCORE_TYPE)
            .alias(f"{dimension}_points")
        )

    contribution_columns = [col(f"{dimension}_points") for dimension in driver_weights]
    return (
        aggregate_by_rep(
            book.withColumns(change_columns),
            reps.select("csm_id"),
            arr_weighted_score("health_score").alias("health_score"),
            count("consumption_change").alias("continuing_accounts"),
            *map(compute_contribution, driver_weights),
        )
        .withColumn("score_change", _monthly_change("health_score", "csm_id"))
        .where(all_not_null("score_change"))
        .select(
            *REP_MONTH, "score_change", "continuing_accounts", *contribution_columns
        )
        .withColumn("mix_points", col("score_change") - sum(contribution_columns))
    )


def _monthly_change(value_column: str, partition_key: str) -> Column:
    """Return the change from the previous calendar month per key, or null if that month is missing."""
    window = Window.partitionBy(partition_key).orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    return when(
        is_consecutive_month, col(value_column) - lag(value_column).over(window)
    )
