"""A resumable scoring run that materializes each stage as a Parquet table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from account_pulse.config import DEFAULT_CONFIG, ScoringConfig
from account_pulse.operators import profiles, rollups, scoring, snapshots, trend
from account_pulse.operators.joins import union_all
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.sources import files
from account_pulse.sources.tables import (
    Sources,
    read_sources,
    read_table,
    get_sources_version,
    write_table,
)

log = logging.getLogger(__name__)

# Reconciliation columns for each stored table: (ID column to count, value column to sum).
CONTROL_TOTAL_COLUMNS = {
    "active_contracts_monthly": ("account_id", "current_arr"),
    "monthly_consumption": ("account_id", "actual_credits_consumed"),
    "engagement_trend": ("account_id", "trend_score"),
    "dimension_scores": ("account_id", "consumption_score"),
    "account_scores_monthly": ("account_id", "health_score"),
    "rep_scores_monthly": ("csm_id", "health_score"),
}


def run_warehouse_scoring(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> dict[str, DataFrame]:
    """Score the Parquet sources for ``config.period`` and return the six tables written to ``output_folder``.

    Rerunning after an interruption resumes after the last completed stage. If a source file or the
    config has changed, all stages are recomputed so that no table is left stale.
    """
    source_version = get_sources_version(spark, source_folder)
    return store_stages(
        read_sources(spark, source_folder), source_version, output_folder, config
    )


def store_stages(
    sources: Sources,
    source_version: str,
    output_folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> dict[str, DataFrame]:
    """Compute each stage from the stored upstream tables and fully overwrite its table.

    ``source_version`` identifies the state of the sources, such as a load date. Stages already completed
    for the same version and config are skipped.
    """
    spark = sources.accounts.sparkSession
    success_marker = f"_FINISHED.{files.fingerprint_values(source_version, config)}"
    tables: dict[str, DataFrame] = {}

    def materialize_stage(
        name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = f"{output_folder}/{name}"
        if files.exists(spark, f"{path}/{success_marker}"):
            log.info("%s is up to date", name)
            tables[name] = read_table(spark, path, df.schema)
        else:
            log.info("writing %s", name)
            tables[name] = write_table(df, output_folder, name, partition_by)
            files.write_text(spark, f"{path}/{success_marker}")
        return tables[name]

    plan = ScoringPlan(sources, config)
    active_contracts = materialize_stage(
        "active_contracts_monthly", plan.active_contracts
    )
    consumption = materialize_stage("monthly_consumption", plan.monthly_consumption)
    trends = materialize_stage(
        "engagement_trend",
        (
            trend.engagement_trend(consumption, config.period)
            if config.uses_standard_methods
            else plan.engagement_trend
        ),
    )
    non_usage_dimensions = scoring.compute_non_usage_dimensions(
        active_contracts,
        snapshots.stability_score(sources.health_snapshots, config.period),
    )
    dimensions = materialize_stage(
        "dimension_scores",
        scoring.with_trend(
            scoring.with_consumption(non_usage_dimensions, consumption), trends
        ).select(*scoring.DIMENSION_COLUMNS),
    )
    # Reports read one month at a time, so the score tables are partitioned by month.
    account_scores = materialize_stage(
        "account_scores_monthly",
        scoring.account_scores(dimensions, sources.accounts, config).select(
            *scoring.ACCOUNT_SCORE_COLUMNS
        ),
        partition_by=["month_start"],
    )
    rep_scores = rollups.rep_scores(
        scoring.with_arr(account_scores, active_contracts), sources.csm_reps
    )
    materialize_stage("rep_scores_monthly", rep_scores, partition_by=["month_start"])
    return tables


class StoredScores:
    """Stored account and rep scores for one month. Only that month's partition is read."""

    def __init__(self, spark: SparkSession, output_folder: str, month: date) -> None:
        def read_partition(table: str) -> DataFrame:
            return spark.read.parquet(f"{output_folder}/{table}").where(
                col("month_start") == month.replace(day=1)
            )

        self.account_scores = read_partition("account_scores_monthly")
        self.rep_scores = read_partition("rep_scores_monthly")


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per stored table with its row count, distinct ID count and control sum."""
    return union_all(
        profiles.control_totals(name, df, *CONTROL_TOTAL_COLUMNS[name])
        for name, df in tables.items()
    )
