"""The six scoring stages, from the source tables to rep scores, as one lazy Spark plan."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from account_pulse.config import DEFAULT_CONFIG, Period, ScoringConfig
from account_pulse.operators import (
    anomaly,
    contracts,
    isolation_forest,
    rollups,
    scoring,
    snapshots,
    trend,
    usage,
)
from account_pulse.operators.joins import filter_known_accounts
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly


def prune_totals_columns(totals: DataFrame, config: ScoringConfig) -> DataFrame:
    """Prepare monthly totals for storage by dropping the columns that the configured methods do not use."""
    return totals if config.trend == "daily" else totals.drop(*usage.DAY_SUMS)


def compute_account_trend(totals: DataFrame, config: ScoringConfig) -> DataFrame:
    """Compute each account's trend score and anomaly flag from its monthly totals, using the configured methods."""
    monthly_trend = trend.engagement_trend(
        usage.monthly_consumption(totals), config.period
    )
    if config.uses_standard_methods:
        return monthly_trend
    fitted_trend = (
        trend.fit_daily_trend(totals) if config.trend == "daily" else monthly_trend
    )
    if config.anomaly == "rule":
        return trend.with_anomaly_flags(fitted_trend, monthly_trend)
    anomaly_flags = isolation_forest.flag_anomalies(
        anomaly.build_monthly_features(totals), config.seed
    )
    return trend.with_anomaly_flags(fitted_trend, anomaly_flags)


def rescore(
    account_scores: DataFrame, totals: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Recompute account-month scores from new monthly ``totals``, leaving non-usage inputs unchanged."""
    if config.anomaly == "forest":
        raise ValueError(
            "the forest compares all accounts with each other, so it cannot rescore only some"
        )
    dimensions = scoring.with_consumption(
        scoring.drop_usage_columns(account_scores), usage.monthly_consumption(totals)
    )
    return scoring.with_health(
        scoring.with_trend(dimensions, compute_account_trend(totals, config)), config
    )


class ScoringPlan:
    """The scoring stages as DataFrames, each built lazily on first access.

    ``month`` limits the output to one month and reads only that month's contracts and snapshots;
    the trend still spans the full period. ``usage_totals`` supplies precomputed monthly totals for
    the period to avoid rescanning the usage log.
    """

    def __init__(
        self,
        sources: Sources,
        config: ScoringConfig = DEFAULT_CONFIG,
        month: date | None = None,
        usage_totals: DataFrame | None = None,
    ) -> None:
        if month is not None and month not in config.period:
            raise ValueError(
                f"{month} is outside the period {config.period.start} to {config.period.end}"
            )
        self.sources = sources
        self.config = config
        self._scored_months = config.period if month is None else Period.month_of(month)
        self._given_totals = usage_totals

    @cached_property
    def usage_totals(self) -> DataFrame:
        """Usage aggregated by account and month, including unknown accounts."""
        if self._given_totals is not None:
            return self._given_totals
        totals = usage.compute_monthly_totals(
            self.sources.daily_usage_logs, self.config.period
        )
        # Standard methods read the same columns and reuse one shuffle; others need a checkpoint to avoid a rescan.
        return (
            totals
            if self.config.uses_standard_methods
            else checkpoint_eagerly(prune_totals_columns(totals, self.config))
        )

    @cached_property
    def active_contracts(self) -> DataFrame:
        """Stage 1: commitment and revenue per account and month."""
        return contracts.active_contracts(self.sources.contracts, self._scored_months)

    @cached_property
    def monthly_consumption(self) -> DataFrame:
        """Stage 2: credits and active days per known account and month."""
        return self._known(self._consumption)

    @cached_property
    def engagement_trend(self) -> DataFrame:
        """Stage 3: trend score and anomaly flag per known account."""
        return self._known(self._trend)

    @cached_property
    def dimension_scores(self) -> DataFrame:
        """Stage 4: the five dimension scores per contracted account-month, including unknown accounts."""
        return self._dimensions(self.monthly_consumption, self.engagement_trend).select(
            *scoring.DIMENSION_COLUMNS
        )

    @cached_property
    def book(self) -> DataFrame:
        """Account scores with all their input columns, such as the month's ``current_arr``."""
        # Unknown accounts are dropped at the end, so filtering their usage first would only add a shuffle.
        if (
            self._scored_months != self.config.period
            and self.config.uses_standard_methods
        ):
            consumption = usage.monthly_consumption(self.usage_totals)
            usage_metrics = trend.engagement_trend(
                consumption, self.config.period, keep_month=self._scored_months.start
            )
            dimensions = scoring.with_month_usage(self.standing, usage_metrics)
        else:
            dimensions = self._dimensions(self._consumption, self._trend)
        return scoring.account_scores(dimensions, self.sources.accounts, self.config)

    @cached_property
    def account_scores(self) -> DataFrame:
        """Stage 5: health score and status per known account and contracted month."""
        return self.book.select(*scoring.ACCOUNT_SCORE_COLUMNS)

    @cached_property
    def rep_scores(self) -> DataFrame:
        """Stage 6: revenue-weighted score per rep and month."""
        return rollups.rep_scores(self.book, self.sources.csm_reps)

    def stages(self) -> dict[str, DataFrame]:
        """Return the six stages in order, keyed by table name."""
        return {
            "active_contracts_monthly": self.active_contracts,
            "monthly_consumption": self.monthly_consumption,
            "engagement_trend": self.engagement_trend,
            "dimension_scores": self.dimension_scores,
            "account_scores_monthly": self.account_scores,
            "rep_scores_monthly": self.rep_scores,
        }

    @cached_property
    def standing(self) -> DataFrame:
        """Contracted account-months with their stability and expansion scores, before usage is joined."""
        stability = snapshots.stability_score(
            self.sources.health_snapshots, self._scored_months
        )
        return scoring.compute_non_usage_dimensions(self.active_contracts, stability)

    @cached_property
    def _consumption(self) -> DataFrame:
        if self._scored_months == self.config.period:
            totals = self.usage_totals
        elif self._given_totals is None and self.config.uses_standard_methods:
            # A second scan filtered to one month is cheaper than rereading the full period's shuffle output.
            totals = usage.compute_monthly_totals(
                self.sources.daily_usage_logs, self._scored_months
            )
        else:
            totals = usage.filter_totals_to_period(
                self.usage_totals, self._scored_months
            )
        return usage.monthly_consumption(totals)

    @cached_property
    def _trend(self) -> DataFrame:
        # The isolation forest scores accounts relative to each other, so exclude unknown accounts from training.
        totals = (
            self._known(self.usage_totals)
            if self.config.anomaly == "forest"
            else self.usage_totals
        )
        return compute_account_trend(totals, self.config)

    def _known(self, df: DataFrame) -> DataFrame:
        return filter_known_accounts(df, self.sources.accounts)

    def _dimensions(
        self, consumption: DataFrame, account_trends: DataFrame
    ) -> DataFrame:
        return scoring.with_trend(
            scoring.with_consumption(self.standing, consumption), account_trends
        )
