"""Dashboard reports for a single ``month``, which defaults to the last month of the period.

Scores are computed from the source tables unless ``scores_folder`` points to the output of a warehouse run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import CHURNING, DEFAULT_CONFIG, ScoringConfig
from account_pulse.operators import views
from account_pulse.operators.contracts import get_max_contract_arr
from account_pulse.plans.dashboard_export import export_manifest, score_and_export
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.plans.warehouse_run import StoredScores
from account_pulse.queries.report import report
from account_pulse.sources.tables import read_sources
from account_pulse.sources.workspace import make_unique_path

_MONTH = "month_start"


class _MonthlyViewInputs:
    """Source tables and scores used to build one month's dashboard views."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: ScoringConfig,
        month: date | None,
        scores_folder: str | None,
    ) -> None:
        month = month or config.period.last_month
        self._period = config.period
        self._sources = read_sources(spark, data_dir)
        self.scores = (
            StoredScores(spark, scores_folder, month)
            if scores_folder
            else ScoringPlan(self._sources, config, month)
        )

    def detail(self) -> DataFrame:
        max_arr = get_max_contract_arr(self._sources.contracts, self._period)
        return views.account_detail(
            self.scores.account_scores, self._sources.accounts, max_arr
        ).drop(_MONTH)


@report
def account_detail(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Return each account's score, dimensions, flags and maximum contract ARR for the month, sorted by account ID."""
    return (
        _MonthlyViewInputs(spark, data_dir, config, month, scores_folder)
        .detail()
        .orderBy("account_id")
    )


@report
def rep_leaderboard(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Rank reps by ascending score for the month, so those who need help appear first."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.rep_leaderboard(scores.rep_scores).drop(_MONTH)


@report
def portfolio_by_status(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Return the month's account count and mean score by health status."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.portfolio_by_status(scores.account_scores).drop(_MONTH)


@report
def portfolio_kpis(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Return the month's KPIs: account count, portfolio score, accounts scoring below 65 and churning accounts."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.portfolio_kpis(scores.account_scores)


@report
def regional_summary(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Return the month's mean rep score, revenue and risk by region, ranked best first."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.build_regional_summary(scores.rep_scores).drop(_MONTH)


@report
def filter_leaderboard(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
    region: str | None = "EMEA",
    segment: str | None = "Enterprise",
) -> DataFrame:
    """Filter the leaderboard by region and segment; ``None`` disables a filter."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.filter_leaderboard(scores.rep_scores, region, segment).drop(_MONTH)


@report
def filter_accounts(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
    status: str | None = CHURNING,
    industry: str | None = "Software",
) -> DataFrame:
    """Return the first page of accounts filtered by status and industry; ``None`` disables a filter."""
    return views.filter_accounts(
        _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).detail(),
        status,
        industry,
    )


@report
def filter_options(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    month: date | None = None,
    scores_folder: str | None = None,
) -> DataFrame:
    """Return the region and industry filter values available for the month."""
    scores = _MonthlyViewInputs(spark, data_dir, config, month, scores_folder).scores
    return views.get_filter_options(scores.account_scores, scores.rep_scores).drop(
        _MONTH
    )


@report
def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    output_folder: str | None = None,
) -> DataFrame:
    """Export the three views for every month as JSON records and return a manifest by view and month."""
    folder = output_folder or make_unique_path(spark, "dashboard")
    return export_manifest(
        score_and_export(read_sources(spark, data_dir), folder, config)
    )
