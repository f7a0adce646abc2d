"""Reports for the scoring stages, rollups and scoring variants."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import DEFAULT_CONFIG, ScoringConfig, Weights
from account_pulse.operators import pay, rollups, weekly
from account_pulse.plans import score_variants, warehouse_run
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_source, read_sources, write_table
from account_pulse.sources.workspace import make_unique_path

# Proposed weighting that doubles the trend weight.
TREND_HEAVY_WEIGHTS = Weights(
    Decimal("0.20"), Decimal("0.20"), Decimal("0.15"), Decimal("0.15"), Decimal("0.30")
)

# Proposed minimum ARR for an account to count towards its rep's score.
PROPOSED_ARR_FLOOR = 250_000


@report
def active_contracts_monthly(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 1: Compute each account's committed credits and recurring revenue per contracted month."""
    return ScoringPlan(read_sources(spark, data_dir), config).active_contracts


@report
def monthly_consumption(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 2: Aggregate credits used and active days per known account and month."""
    return ScoringPlan(read_sources(spark, data_dir), config).monthly_consumption


@report
def engagement_trend(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 3: Score each account's usage trend, halving the score for a first-month spike."""
    return ScoringPlan(read_sources(spark, data_dir), config).engagement_trend


@report
def dimension_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 4: Compute consumption, deployment, stability, expansion and trend scores per contracted month."""
    return ScoringPlan(read_sources(spark, data_dir), config).dimension_scores


@report
def account_scores_monthly(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 5 (main output): Compute each known account's health score and status per contracted month."""
    return ScoringPlan(read_sources(spark, data_dir), config).account_scores


@report
def rep_scores_monthly(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 6: Compute each rep's monthly revenue-weighted score, with accounts and revenue at risk."""
    return ScoringPlan(read_sources(spark, data_dir), config).rep_scores


@report
def warehouse_scoring_run(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    output_folder: str | None = None,
) -> DataFrame:
    """Materialize all six stages as tables, resuming any interrupted run, and return control totals per table."""
    folder = output_folder or make_unique_path(spark, "warehouse")
    return warehouse_run.control_totals(
        warehouse_run.run_warehouse_scoring(spark, data_dir, folder, config)
    )


@report
def regional_weighted_score(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each region's monthly score, weighting reps by book revenue."""
    return rollups.compute_regional_weighted_score(
        ScoringPlan(read_sources(spark, data_dir), config).rep_scores
    )


@report
def executive_summary(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize monthly portfolio score, revenue at risk and status counts, overall and by region, segment and both."""
    sources = read_sources(spark, data_dir)
    return rollups.build_executive_summary(
        ScoringPlan(sources, config).book, sources.csm_reps
    )


@report
def compensation_tier(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each rep's monthly score to the share of variable pay earned."""
    return rollups.assign_compensation_tiers(
        ScoringPlan(read_sources(spark, data_dir), config).rep_scores
    )


@report
def rep_payout_run(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    pay_rules: pay.PayRules = pay.PayRules(),
    shadow_start: date | None = None,
    output_folder: str | None = None,
) -> DataFrame:
    """Write each rep's monthly share of variable pay, adjusted for the shadow period and inherited books."""
    sources = read_sources(spark, data_dir)
    assignments = read_source(spark, data_dir, "book_assignments")
    pay_rules = replace(pay_rules, shadow_start=shadow_start or pay_rules.shadow_start)
    payouts = pay.compute_payouts(
        ScoringPlan(sources, config).rep_scores,
        sources.csm_reps,
        assignments,
        config.period,
        pay_rules,
    )
    return write_table(
        payouts, output_folder or make_unique_path(spark, "payouts"), "rep_payouts"
    )


@report
def rep_score_drivers(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each rep's month-over-month score change to dimensions and changes in book composition."""
    sources = read_sources(spark, data_dir)
    return pay.compute_score_drivers(
        ScoringPlan(sources, config).book, sources.csm_reps, config.weights
    )


@report
def weight_change_impact(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    proposed: Weights = TREND_HEAVY_WEIGHTS,
) -> DataFrame:
    """Preview the impact of proposed dimension weights on each rep's score and pay."""
    sources = read_sources(spark, data_dir)
    return rollups.compute_weight_change_impact(
        ScoringPlan(sources, config).book, sources.csm_reps, proposed, config
    )


@report
def arr_floor_impact(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    floor: int = PROPOSED_ARR_FLOOR,
) -> DataFrame:
    """Preview how excluding accounts below the ARR floor changes each rep's score and pay, and what risk it hides."""
    sources = read_sources(spark, data_dir)
    return rollups.compute_arr_floor_impact(
        ScoringPlan(sources, config).book, sources.csm_reps, floor
    )


@report
def point_in_time_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly account scores using only data up to each month end, for backtests and calibration."""
    return score_variants.compute_point_in_time_scores(
        read_sources(spark, data_dir), config
    )


@report
def full_signal_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score accounts using products, tickets, trailing trend and latest contract, alongside the standard score."""
    purchases = read_source(spark, data_dir, "product_purchases")
    tickets = read_source(spark, data_dir, "support_tickets")
    return score_variants.compute_full_signal_scores(
        read_sources(spark, data_dir), purchases, tickets, config
    )


@report
def expansion_reset_scores(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score accounts with the commitment reset on each new contract's start date, alongside the standard score."""
    return score_variants.compute_expansion_reset_scores(
        read_sources(spark, data_dir), config
    )


@report
def strict_cleaning_impact(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the scores that would change if negative and out-of-contract usage were filtered out before scoring."""
    return score_variants.compute_strict_cleaning_impact(
        read_sources(spark, data_dir), config
    )


@report
def weekly_enterprise_scores(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    min_arr: int = weekly.MIN_ARR,
) -> DataFrame:
    """Compute weekly scores for large enterprise accounts, flagging drops ahead of the monthly run."""
    return weekly.compute_weekly_scores(
        read_sources(spark, data_dir), config, min_arr=min_arr
    )
