"""Reports on rep interventions, score validation and calibration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_CONFIG, REPORTING_YEAR, Period, ScoringConfig
from account_pulse.operators import calibration, interventions, validation
from account_pulse.plans.score_variants import compute_point_in_time_scores
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_source, read_sources

# Date the score became visible to reps.
LAUNCH_DATE = date(2025, 10, 1)

# The backtest trains on renewals before this date and evaluates on the rest.
BACKTEST_CUT_OFF = date(2026, 1, 1)


def _compute_account_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig
) -> DataFrame:
    return ScoringPlan(read_sources(spark, data_dir), config).account_scores


def _load_labelled_renewals(
    spark: SparkSession, data_dir: str, config: ScoringConfig
) -> DataFrame:
    scores = compute_point_in_time_scores(read_sources(spark, data_dir), config)
    return validation.join_renewal_scores(
        scores, read_source(spark, data_dir, "renewals")
    )


@report
def attention_queue(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each rep's monthly queue of accounts rated below healthy, with risk, next step and weakest dimension."""
    return interventions.build_attention_queue(
        _compute_account_scores(spark, data_dir, config), config.weights
    )


@report
def status_transitions(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly account status changes, which trigger interventions."""
    return interventions.find_status_transitions(
        _compute_account_scores(spark, data_dir, config)
    )


@report
def health_narratives(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a plain-language explanation and an outreach brief for each account-month scoring below 80."""
    sources = read_sources(spark, data_dir)
    return interventions.build_health_narratives(
        ScoringPlan(sources, config).book, sources.accounts, config
    )


@report
def inherited_book_delta(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a book's score change in a rep's first 180 days with it, a fairer measure than the inherited score."""
    sources = read_sources(spark, data_dir)
    assignments = read_source(spark, data_dir, "book_assignments")
    rep_scores = ScoringPlan(sources, config).rep_scores
    return validation.compute_inherited_book_delta(
        rep_scores, sources.csm_reps, assignments, config.period
    )


@report
def expert_disagreement(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly disagreement rate between scores and blind expert reviews (target: under 30%)."""
    reviews = read_source(spark, data_dir, "expert_reviews")
    return validation.compute_expert_disagreement(
        _compute_account_scores(spark, data_dir, config), reviews
    )


@report
def renewal_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each decided renewal to its score as of 90 days earlier, producing labelled data for calibration."""
    return _load_labelled_renewals(spark, data_dir, config)


@report
def renewal_precision(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the precision of a healthy score in predicting renewal 90 days ahead (target: 70%)."""
    return validation.compute_renewal_precision(
        _load_labelled_renewals(spark, data_dir, config), config.bands
    )


@report
def renewal_lift(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    launch: date = LAUNCH_DATE,
) -> DataFrame:
    """Compare renewal rates by status before and after launch (target: a 15-point lift for at-risk accounts)."""
    return validation.compute_renewal_lift(
        _load_labelled_renewals(spark, data_dir, config), launch
    )


@report
def revenue_retention_by_status(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    closing_day: date | None = None,
) -> DataFrame:
    """Compute retained, expansion and lost revenue by status through ``closing_day`` (default: period end)."""
    sources = read_sources(spark, data_dir)
    scores = compute_point_in_time_scores(sources, config)
    return validation.compute_revenue_retention(
        scores, sources.contracts, config.period, closing_day or config.period.end
    )


@report
def time_to_intervention(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each rep's mean days from an account becoming at risk to the next logged action (target: under 14)."""
    transitions = interventions.find_status_transitions(
        _compute_account_scores(spark, data_dir, config)
    )
    return validation.compute_time_to_intervention(
        transitions, read_source(spark, data_dir, "csm_actions")
    )


@report
def action_outcomes(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize next-month score changes by status and rep response (escalated, acted on, dismissed or ignored)."""
    scores = compute_point_in_time_scores(read_sources(spark, data_dir), config)
    return validation.summarize_action_outcomes(
        scores, read_source(spark, data_dir, "csm_actions")
    )


@report
def rep_adoption(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute the share of reps who log an action each week (target: 70%)."""
    reps = read_source(spark, data_dir, "csm_reps")
    actions = read_source(spark, data_dir, "csm_actions")
    return validation.compute_rep_adoption(reps, actions, period)


@report
def calibrate_weights(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refit the five dimension weights to renewal outcomes using logistic regression."""
    return calibration.calibrate_weights(
        _load_labelled_renewals(spark, data_dir, config), config.weights
    )


@report
def calibration_backtest(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    cut_off: date = BACKTEST_CUT_OFF,
) -> DataFrame:
    """Train a model on renewals before ``cut_off`` and compare it with the current score on the holdout set."""
    return calibration.backtest(
        _load_labelled_renewals(spark, data_dir, config), cut_off
    )


@report
def calibrate_healthy_threshold(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate how well each candidate healthy threshold from 0 to 100 separates renewed from churned accounts."""
    return calibration.evaluate_healthy_thresholds(
        _load_labelled_renewals(spark, data_dir, config)
    )
