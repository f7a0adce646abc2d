"""Weekly health scores for high-value accounts that need monitoring between month ends.

A single week is noisy, so each Monday-to-Sunday week is scored over a trailing four-week window,
using the monthly formulas with a prorated commitment. Data dated after a week is excluded from its score.
The first and last weeks of a period may be partial; they are prorated by their days within the period.
"""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from account_pulse.config import NOMINAL_MONTH_DAYS, Period, ScoringConfig
from account_pulse.functions import bitsets, regression, scores
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.dates import in_period
from account_pulse.functions.exact import zero_if_null, rounded_count_ratio, sum_or_zero
from account_pulse.operators.contracts import (
    baseline_aggregates,
    filter_current_contracts,
)
from account_pulse.operators.joins import join_facts, union_all, deduplicate_accounts
from account_pulse.operators.scoring import DIMENSION_SCORES, HEALTH, with_health
from account_pulse.operators.usage import CREDITS
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly

# Weekly scoring covers accounts whose rep is in this segment, in weeks with at least this ARR.
ENTERPRISE = "Enterprise"
MIN_ARR = 1_000_000

# Lookback windows for the score and its trend. The latter is the monthly trailing trend's 120 days in whole weeks.
SCORE_WEEKS = 4
TREND_WEEKS = 17

# A drop of this many points from the previous scored week triggers a warning even if the status is unchanged.
WARNING_DROP = 5

_ACCOUNT_WEEK = ["account_id", "week"]

# Least common multiple of all possible week lengths (1 to 7 days).
_WEEK_LENGTHS_LCM = 420


class _WeekCalendar:
    """Zero-indexed Monday-to-Sunday weeks that overlap a period. Days outside the period are excluded."""

    def __init__(self, period: Period) -> None:
        self.period = period
        self.first_monday: date = period.start - timedelta(days=period.start.weekday())

    def number(self, date_column: Column | str) -> Column:
        return floor(datediff(date_column, lit(self.first_monday)) / 7).cast("int")

    def monday(self) -> Column:
        return date_add(lit(self.first_monday), col("week") * 7)

    def days_in_last(self, num_weeks: int) -> Column:
        """Count the period's days in the trailing ``num_weeks`` weeks, including the current row's week."""
        window_start = greatest(
            date_sub(self.monday(), 7 * (num_weeks - 1)), lit(self.period.start)
        )
        return (
            datediff(
                least(date_add(self.monday(), 6), lit(self.period.end)), window_start
            )
            + 1
        )

    def within(self, df: DataFrame, date_column: str) -> DataFrame:
        return df.where(
            all_not_null("account_id") & in_period(date_column, self.period)
        ).withColumn("week", self.number(date_column))


def _get_candidate_accounts(
    sources: Sources, period: Period, segment: str, min_arr: int
) -> DataFrame:
    """Return accounts of the segment's reps whose contracts would reach ``min_arr`` if all were active at once."""
    high_arr_accounts = (
        filter_current_contracts(sources.contracts, period)
        .groupBy("account_id")
        .agg(F.sum(greatest("annual_commit_dollars", lit(0))).alias("most_arr"))
        .where(col("most_arr") >= min_arr)
    )
    candidates = deduplicate_accounts(sources.accounts, "rep_id").join(
        high_arr_accounts, "account_id", "left_semi"
    )
    reps = sources.csm_reps.where(col("segment") == segment).select(
        col("csm_id").alias("rep_id")
    )
    return checkpoint_eagerly(
        join_facts(
            candidates, reps, "left_semi", spread_by="account_id", keys=["rep_id"]
        )
    )


def _build_weekly_facts(
    sources: Sources, candidates: DataFrame, calendar: _WeekCalendar
) -> DataFrame:
    """Build one row per candidate account and week with any contract, usage or snapshot."""
    first_day = greatest("start_date", lit(calendar.period.start))
    last_day = least("end_date", lit(calendar.period.end))
    weekly_contracts = (
        sources.contracts.where(
            all_not_null("account_id", "start_date", "end_date")
            & (first_day <= last_day)
        )
        .withColumn(
            "week",
            explode(sequence(calendar.number(first_day), calendar.number(last_day))),
        )
        .groupBy(_ACCOUNT_WEEK)
        .agg(*baseline_aggregates())
    )
    active_days_mask = bit_or(bitsets.bit_mask(weekday("usage_date")))
    weekly_usage = (
        calendar.within(sources.daily_usage_logs, "usage_date")
        .groupBy(_ACCOUNT_WEEK)
        .agg(
            sum_or_zero(CREDITS).alias("credits"),
            bit_count(active_days_mask).alias("active_days"),
        )
    )
    weekly_snapshots = (
        calendar.within(sources.health_snapshots, "snapshot_date")
        .groupBy(_ACCOUNT_WEEK)
        .agg(
            F.sum(scores.color_points(col("health_color"))).alias("color_points"),
            count("*").alias("snapshots"),
        )
    )
    # When the candidate accounts can be broadcast, Spark pushes these semi joins down to the scans.
    facts = union_all(
        df.join(candidates, "account_id", "left_semi")
        for df in (weekly_contracts, weekly_usage, weekly_snapshots)
    )
    measures = [
        F.max(name).alias(name) for name in facts.columns if name not in _ACCOUNT_WEEK
    ]
    return facts.repartition("account_id").groupBy(_ACCOUNT_WEEK).agg(*measures)


def _rolling_sum(num_weeks: int, value: Column) -> Column:
    """Compute a rolling sum as the difference of two cumulative sums, as Spark recomputes sliding frames per row."""

    def cumulative_sum(week_offset: int) -> Column:
        window = (
            Window.partitionBy("account_id")
            .orderBy("week")
            .rangeBetween(Window.unboundedPreceding, week_offset)
        )
        return zero_if_null(F.sum(value).over(window))

    return cumulative_sum(0) - cumulative_sum(-num_weeks)


def _with_trailing_sums(facts: DataFrame, calendar: _WeekCalendar) -> DataFrame:
    """Add rolling sums of the facts over ``SCORE_WEEKS`` and regression sums of weekly credits over ``TREND_WEEKS``."""
    # Use daily rates so partial weeks are comparable. Growth is relative, so the common factor cancels out.
    rate_factor = (_WEEK_LENGTHS_LCM / calendar.days_in_last(1)).cast("decimal(3,0)")
    has_usage = all_not_null("credits").cast("int")
    y = col("credits") * rate_factor
    x = has_usage * col("week")
    regression_terms = dict(
        zip(regression.REGRESSION_SUM_COLUMNS, (has_usage, x, x * x, y, x * y))
    )
    regression_sums = {
        name: _rolling_sum(TREND_WEEKS, term) for name, term in regression_terms.items()
    }
    metric_columns = ("credits", "active_days", "color_points", "snapshots")
    return facts.withColumns(
        regression_sums
        | {name: _rolling_sum(SCORE_WEEKS, col(name)) for name in metric_columns}
    )


def compute_weekly_scores(
    sources: Sources,
    config: ScoringConfig,
    segment: str = ENTERPRISE,
    min_arr: int = MIN_ARR,
) -> DataFrame:
    """Score each week of the period in which an account in ``segment`` has at least ``min_arr`` under contract.

    ``early_warning`` flags a worse status or a sharply negative ``score_change`` since the previous scored week.
    The trend is neutral until two weeks have usage.
    """
    calendar = _WeekCalendar(config.period)
    candidates = _get_candidate_accounts(sources, config.period, segment, min_arr)

    window_days = calendar.days_in_last(SCORE_WEEKS)
    scaled_credits = col("credits") * NOMINAL_MONTH_DAYS
    scaled_commitment = (
        col("committed_monthly_credits").cast("decimal(19,0)") * window_days
    )
    dimension_scores = (
        _with_trailing_sums(
            _build_weekly_facts(sources, candidates, calendar), calendar
        )
        .where(col("current_arr") >= min_arr)
        .withColumns(regression.growth_columns(Fraction(NOMINAL_MONTH_DAYS, 7)))
        .withColumns(
            {
                "consumption_score": scores.consumption_score(
                    scaled_credits, scaled_commitment
                ),
                "deployment_score": scores.percent(col("active_days"), window_days),
                "stability_score": scores.neutral_if_null(
                    rounded_count_ratio(col("color_points"), col("snapshots"))
                ),
                "expansion_score": scores.expansion_score(
                    col("current_arr"), col("original_arr")
                ),
                "trend_score": scores.neutral_if_null(
                    when(col("points") > 1, regression.trend_band())
                ),
            }
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("week")
    score_change = col("health_score") - lag("health_score").over(account_window)
    has_worsened = scores.status_worsened(
        lag("health_status").over(account_window), col("health_status")
    )
    return (
        with_health(dimension_scores, config)
        .join(candidates, "account_id")
        .select(
            "account_id",
            calendar.monday().alias("week_start"),
            "rep_id",
            "current_arr",
            *DIMENSION_SCORES,
            *HEALTH,
            score_change.alias("score_change"),
            coalesce(has_worsened | (score_change <= -WARNING_DROP), lit(False)).alias(
                "early_warning"
            ),
        )
    )
