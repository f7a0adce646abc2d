"""Summary statistics for sanity-checking a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from account_pulse.functions.exact import ratio, rounded_ratio, sum_or_zero
from account_pulse.operators.joins import combine_single_row_aggregates, union_all
from account_pulse.operators.ranking import rank_statuses

# A consumption score below this threshold indicates almost no usage.
LOW_CONSUMPTION_SCORE = 5


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    return union_all(
        df.agg(lit(table_name).alias("table_name"), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )


def count_usage_rows(all_totals: DataFrame, scored_totals: DataFrame) -> DataFrame:
    """Compute the total and unscored usage row counts from monthly totals, in the :func:`row_counts` schema."""
    log_count_df = all_totals.agg(sum_or_zero("log_rows").alias("daily_usage_logs"))
    combined_df = combine_single_row_aggregates(
        log_count_df, scored_totals.agg(sum_or_zero("log_rows").alias("scored"))
    )
    counts = combined_df.select(
        "daily_usage_logs",
        (col("daily_usage_logs") - col("scored")).alias("excluded_usage"),
    )
    return counts.unpivot([], None, "table_name", "row_count")


def control_totals(
    table_name: str, df: DataFrame, id_column: str, sum_column: str
) -> DataFrame:
    """Return one row of reconciliation totals for a stored table: row count, distinct ID count and column sum."""
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(id_column).alias("id_count"),
        sum_or_zero(sum_column).cast("double").alias("control_total"),
    )


def count_by_status(scores: DataFrame) -> DataFrame:
    """Count account-months for each health status present in the data."""
    return scores.groupBy("health_status").agg(count("*").alias("account_months"))


def compute_status_distribution(scores: DataFrame) -> DataFrame:
    """Compute the percentage of account-months in each status, ranked by descending frequency."""
    total_account_months = F.sum("account_months").over(Window.partitionBy())
    distribution = count_by_status(scores).withColumn(
        "pct", rounded_ratio(col("account_months") * 100, total_account_months, 1)
    )
    return rank_statuses(distribution, "account_months")


def count_low_consumption_statuses(scores: DataFrame) -> DataFrame:
    """Count low-consumption account-months by status. These are expected to fall in the lower statuses."""
    return count_by_status(
        scores.where(col("consumption_score") < LOW_CONSUMPTION_SCORE)
    )


def profile_rep_scores(rep_scores: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum rep score and the mean ARR at risk."""
    return rep_scores.agg(
        F.min("health_score").alias("min_rep_score"),
        F.max("health_score").alias("max_rep_score"),
        ratio(F.sum("arr_at_risk"), count("*")).alias("avg_arr_at_risk"),
    )


def profile_scores(
    scores: DataFrame, trend: DataFrame, rep_scores: DataFrame
) -> DataFrame:
    """Return one row with the account score range, flag counts and :func:`profile_rep_scores` metrics."""
    account_stats = scores.agg(
        F.min("health_score").alias("min_account_score"),
        F.max("health_score").alias("max_account_score"),
        count_if("overage_flag").alias("overage_account_months"),
        count_if("anomaly_flag").alias("anomaly_account_months"),
    )
    anomaly_stats = trend.agg(count_if("anomaly_flag").alias("flagged_accounts"))
    return combine_single_row_aggregates(
        account_stats, anomaly_stats, profile_rep_scores(rep_scores)
    )
