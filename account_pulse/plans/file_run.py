"""CSV-to-CSV scoring job, using the daily trend and the model-based anomaly flag by default."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import ScoringConfig
from account_pulse.operators import profiles, rollups
from account_pulse.operators.joins import ACCOUNT_MONTH
from account_pulse.operators.scoring import DIMENSION_SCORES, FLAGS, HEALTH
from account_pulse.plans.audits import RowCountScoringPlan
from account_pulse.sources.concurrency import for_each_table
from account_pulse.sources.csv_files import (
    STANDARD_LAYOUT,
    CsvLayout,
    materialize_sources,
    read_csv_sources,
    write_csv,
)
from account_pulse.sources.json_files import write_json_document
from account_pulse.sources.workspace import checkpoint_eagerly

FILE_RUN_CONFIG = ScoringConfig(trend="daily", anomaly="forest")

REPORT_FILE = "scoring_report.json"

_OUTPUT_COLUMNS = (
    *ACCOUNT_MONTH,
    *HEALTH,
    *DIMENSION_SCORES,
    "raw_trend_score",
    *FLAGS,
    "consumption_ratio",
    "industry",
    "rep_id",
)


@dataclass(frozen=True)
class FileRunResult:
    """The outputs of a run: the two score tables, read back from their files, and the report."""

    account_scores: DataFrame
    rep_scores: DataFrame
    report: dict[str, Any]


def run_file_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: ScoringConfig = FILE_RUN_CONFIG,
    layout: CsvLayout = STANDARD_LAYOUT,
) -> FileRunResult:
    """Score the five CSV sources, overwriting the account scores, rep scores and report in ``output_dir``.

    The report contains row counts, the status distribution, score ranges and flag counts.
    """
    # Usage is not materialized because it is only read once, to aggregate the monthly totals.
    reused_tables = ("csm_reps", "accounts", "contracts", "health_snapshots")
    sources = materialize_sources(
        read_csv_sources(spark, input_dir, layout), reused_tables
    )
    plan = RowCountScoringPlan(sources, config)
    account_scores = checkpoint_eagerly(
        plan.book.select(*_OUTPUT_COLUMNS, "current_arr")
    )
    outputs = {
        "account_scores_monthly": account_scores.drop("current_arr"),
        "rep_scores_monthly": rollups.rep_scores(account_scores, sources.csm_reps),
    }
    written_tables = for_each_table(
        outputs, lambda name, df: write_csv(df, output_dir, name)
    )
    report = _build_report(plan, account_scores, written_tables["rep_scores_monthly"])
    write_json_document(spark, f"{output_dir}/{REPORT_FILE}", report)
    return FileRunResult(
        written_tables["account_scores_monthly"],
        written_tables["rep_scores_monthly"],
        report,
    )


def _build_report(
    plan: RowCountScoringPlan, account_scores: DataFrame, rep_scores: DataFrame
) -> dict[str, Any]:
    sections = {
        "row_counts": plan.row_counts(
            account_scores_monthly=account_scores, rep_scores_monthly=rep_scores
        ),
        "status_shares": profiles.compute_status_distribution(account_scores),
        "low_consumption_statuses": profiles.count_low_consumption_statuses(
            account_scores
        ),
        "profile": profiles.profile_scores(
            account_scores, plan.engagement_trend, rep_scores
        ),
    }
    # Safe to collect to the driver: no section has more than a dozen rows.
    rows = for_each_table(sections, lambda _, section: sorted(section.collect()))
    return {
        "row_counts": dict(rows["row_counts"]),
        "status_shares": [share.asDict() for share in rows["status_shares"]],
        "low_consumption_statuses": dict(rows["low_consumption_statuses"]),
        "profile": rows["profile"][0].asDict(),
    }
