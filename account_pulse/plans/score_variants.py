"""Scoring variants: point-in-time trends, additional signals, prorated commitments and strict cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from account_pulse.config import DEFAULT_CONFIG, ScoringConfig
from account_pulse.functions import scores
from account_pulse.functions.exact import ratio
from account_pulse.operators import contracts, quality, scoring, signals, trend, usage
from account_pulse.operators.joins import (
    ACCOUNT_MONTH,
    get_distinct_account_ids,
    join_aggregates,
    join_facts,
    filter_known_accounts,
)
from account_pulse.operators.scoring import DIMENSION_SCORES, HEALTH
from account_pulse.plans.scoring import ScoringPlan, prune_totals_columns, rescore
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly


def compute_point_in_time_scores(
    sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute account scores using only the data available at each month's end.

    Standard scoring applies the full period's trend and anomaly flag to every month. This variant uses
    a trailing trend and no anomaly flag.
    """
    trailing_trend = trend.fit_trailing_usage_trend(
        sources.daily_usage_logs, config.period
    )
    dimensions = scoring.with_consumption(
        ScoringPlan(sources, config).standing, trailing_trend
    )
    scored = scoring.with_health(
        dimensions.withColumn("trend_score", scores.neutral_if_null("trend_score")),
        config,
    )
    return filter_known_accounts(
        scored.select(*ACCOUNT_MONTH, *DIMENSION_SCORES, *HEALTH), sources.accounts
    )


def compute_full_signal_scores(
    sources: Sources,
    purchases: DataFrame,
    tickets: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute account scores from product deployment, tickets, the trailing trend and the latest contract.

    ``standard_score`` holds the same month's score under the standard methods.
    """
    period = config.period
    plan = ScoringPlan(sources, config)
    trailing_trend = checkpoint_eagerly(
        trend.fit_trailing_usage_trend(sources.daily_usage_logs, period).select(
            *ACCOUNT_MONTH,
            "actual_credits_consumed",
            "active_days",
            col("trend_score").alias("trailing_score"),
        )
    )
    deployment = signals.product_deployment(
        plan.active_contracts, sources.daily_usage_logs, purchases, period
    )
    stability = signals.ticket_stability(plan.active_contracts, tickets, period)

    account_months = scoring.with_consumption(plan.standing, trailing_trend)
    for signal in (
        contracts.latest_contract_baseline(sources.contracts, period).select(
            *ACCOUNT_MONTH, "latest_commitment"
        ),
        deployment.select(
            *ACCOUNT_MONTH, col("deployment_score").alias("product_score")
        ),
        stability.select(*ACCOUNT_MONTH, col("stability_score").alias("ticket_score")),
    ):
        account_months = join_aggregates(account_months, signal)
    # The standard trend reuses the checkpointed monthly aggregates; other methods must rescan the usage log.
    trends = (
        trend.engagement_trend(trailing_trend, period)
        if config.uses_standard_methods
        else plan.engagement_trend
    )
    standard_scores = scoring.account_scores(
        scoring.with_trend(account_months, trends), sources.accounts, config
    )

    dimensions = standard_scores.withColumns(
        {
            "standard_score": col("health_score"),
            "consumption_score": scores.consumption_score(
                col("actual_credits_consumed"), col("latest_commitment")
            ),
            "deployment_score": col("product_score"),
            "stability_score": col("ticket_score"),
            "trend_score": scores.damped_trend(
                scores.neutral_if_null("trailing_score"), col("anomaly_flag")
            ),
        }
    )
    return scoring.with_health(dimensions, config).select(
        *ACCOUNT_MONTH, *DIMENSION_SCORES, *HEALTH, "standard_score"
    )


def compute_expansion_reset_scores(
    sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score accounts against each month's mean daily commitment, with ``standard_score`` for comparison.

    Standard scoring applies the largest contract to the whole month, even if it started on the last day.
    """
    daily_commitments = contracts.daily_commitments(sources.contracts, config.period)
    covered_days = coalesce("covered_days", lit(1))
    # Scale both credits and commitment by the covered days to avoid rounding the mean.
    scaled_credits = col("actual_credits_consumed") * covered_days
    scaled_commitment = coalesce("commitment_days", "committed_monthly_credits")
    prorated_columns = {
        "committed_credits": ratio(scaled_commitment, covered_days),
        "consumption_ratio": ratio(scaled_credits, scaled_commitment),
        "overage_flag": scores.is_overage(scaled_credits, scaled_commitment),
        "consumption_score": scores.consumption_score(
            scaled_credits, scaled_commitment
        ),
    }
    standard_scores = ScoringPlan(sources, config).book.withColumnRenamed(
        "health_score", "standard_score"
    )
    rescored = scoring.with_health(
        join_aggregates(standard_scores, daily_commitments).withColumns(
            prorated_columns
        ),
        config,
    )
    return rescored.select(*ACCOUNT_MONTH, *prorated_columns, *HEALTH, "standard_score")


def compute_strict_cleaning_impact(
    sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the account-months whose score or status changes when usage that fails strict checks is excluded.

    Accepted and rejected rows are aggregated separately in a single scan of the usage log. Only accounts
    with rejected rows are then scored both ways.
    """
    period = config.period
    checked_usage = quality.with_check_outcome(
        usage.filter_usage_to_period(sources.daily_usage_logs, period),
        sources.accounts,
        sources.contracts,
        period,
    ).withColumn("kept", col("outcome") == quality.ACCEPTED)
    totals = checkpoint_eagerly(
        prune_totals_columns(
            usage.compute_monthly_totals(checked_usage, period, split_by=["kept"]),
            config,
        )
    )
    affected_accounts = get_distinct_account_ids(totals.where(~col("kept")))
    totals = totals.join(affected_accounts, "account_id", "left_semi")

    affected_contracts = join_facts(
        sources.contracts, affected_accounts, "left_semi", spread_by="contract_id"
    )
    affected_sources = sources.replace(contracts=affected_contracts)
    standard_scores = ScoringPlan(
        affected_sources, config, usage_totals=usage.merge_totals(totals)
    ).book
    comparison = rescore(
        standard_scores.withColumnsRenamed(
            {"health_score": "standard_score", "health_status": "standard_status"}
        ),
        totals.where("kept"),
        config,
    ).withColumnsRenamed(
        {"health_score": "strict_score", "health_status": "strict_status"}
    )
    has_changed = (col("standard_score") != col("strict_score")) | (
        col("standard_status") != col("strict_status")
    )
    return comparison.where(has_changed).select(
        *ACCOUNT_MONTH,
        "standard_score",
        "strict_score",
        "standard_status",
        "strict_status",
    )
