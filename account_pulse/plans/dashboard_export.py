"""Export the three dashboard views for every month as JSON Lines files that a web server can serve."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from account_pulse.config import DEFAULT_CONFIG, REPORTING_YEAR, Period, ScoringConfig
from account_pulse.functions.exact import sum_or_zero
from account_pulse.operators import rollups, views
from account_pulse.operators.contracts import get_max_contract_arr
from account_pulse.operators.joins import union_all
from account_pulse.operators.scoring import ACCOUNT_SCORE_COLUMNS
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.sources.concurrency import for_each_table
from account_pulse.sources.json_files import write_json_lines
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly

_MONTH = "month_start"


def export_dashboard(
    account_scores: DataFrame,
    rep_scores: DataFrame,
    sources: Sources,
    output_dir: str,
    period: Period = REPORTING_YEAR,
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<view>/month_start=<month>/`` from stored scores and return the written views.

    Reading a month partition's files in filename order yields its records in display order.
    """
    account_detail = views.account_detail(
        account_scores,
        sources.accounts,
        get_max_contract_arr(sources.contracts, period),
    )
    sorted_views = {
        "account_detail": account_detail.orderBy(_MONTH, "account_id"),
        "rep_leaderboard": views.rep_leaderboard(rep_scores).orderBy(
            _MONTH, "list_position"
        ),
        "portfolio_by_status": views.portfolio_by_status(account_scores).orderBy(
            _MONTH, "list_position"
        ),
    }
    return for_each_table(
        sorted_views,
        lambda name, df: write_json_lines(df, output_dir, name, partition_by=_MONTH),
    )


def score_and_export(
    sources: Sources, output_dir: str, config: ScoringConfig = DEFAULT_CONFIG
) -> dict[str, DataFrame]:
    """Compute scores from the sources once for all three views, then run :func:`export_dashboard`."""
    account_scores = checkpoint_eagerly(
        ScoringPlan(sources, config).book.select(*ACCOUNT_SCORE_COLUMNS, "current_arr")
    )
    return export_dashboard(
        account_scores,
        rollups.rep_scores(account_scores, sources.csm_reps),
        sources,
        output_dir,
        config.period,
    )


def export_manifest(exported_views: dict[str, DataFrame]) -> DataFrame:
    """Return the record count, score total and null field count per exported view and month."""

    def select_record_metrics(name: str, df: DataFrame) -> DataFrame:
        score_column = "avg_score" if name == "portfolio_by_status" else "health_score"
        null_count = reduce(
            add, (col(column).isNull().cast("int") for column in df.columns)
        )
        return df.select(
            lit(name).alias("view_name"),
            _MONTH,
            col(score_column).alias("score"),
            null_count.alias("nulls"),
        )

    return (
        union_all(
            select_record_metrics(name, df) for name, df in exported_views.items()
        )
        .groupBy("view_name", _MONTH)
        .agg(
            count("*").alias("record_count"),
            sum_or_zero("score").alias("score_total"),
            F.sum("nulls").alias("null_fields"),
        )
    )
