"""Streaming aggregations of monthly and daily usage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, datediff, when

from account_pulse.functions.exact import sum_or_zero
from account_pulse.operators.joins import ACCOUNT_MONTH, filter_known_accounts
from account_pulse.operators.usage import (
    CREDITS,
    monthly_consumption,
    compute_monthly_totals,
    filter_usage_to_period,
)
from account_pulse.sources.batch_tables import (
    AppendTable,
    LatestRecordTable,
    TotalsTable,
)
from account_pulse.streaming.job import UsageStreamJob

# Rows received more than this many days after their usage date are considered late.
GRACE_DAYS = 7


class MonthlyConsumptionStream(UsageStreamJob):
    """Aggregates credits and active days per known account and month, reusing the batch stage's operators.

    There is no watermark because late rows must always be counted. State is bounded by the period:
    one sum and one day bitmask per account and month.
    """

    @property
    def totals(self) -> LatestRecordTable:
        return LatestRecordTable(
            self.spark, f"{self.folder}/monthly_consumption", ACCOUNT_MONTH
        )

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return filter_known_accounts(
            monthly_consumption(compute_monthly_totals(usage_df, self.period)),
            self.sources.accounts,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass(frozen=True)
class DailyUsageStream(UsageStreamJob):
    """Aggregates row counts and credits per account and day, with separate on-time and late totals.

    Lateness is determined by each row's ``received_at``. A watermark would make it depend on batch
    boundaries and would drop late rows, which are stored in ``late_rows`` instead.
    """

    grace_days: int = GRACE_DAYS

    @property
    def totals(self) -> TotalsTable:
        return TotalsTable(
            self.spark, f"{self.folder}/daily_usage", ["account_id", "usage_date"]
        )

    @property
    def late_rows(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/late_usage")

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return filter_usage_to_period(usage_df, self.period)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_aggs(prefix: str, condition: Column) -> list[Column]:
            credits = sum_or_zero(when(condition, col(CREDITS)))
            return [
                count_if(condition).alias(f"{prefix}_rows"),
                credits.alias(f"{prefix}_credits"),
            ]

        is_late = (
            datediff(col("received_at").cast("date"), "usage_date") > self.grace_days
        )
        self.late_rows.append(batch_df.where(is_late), batch_id)
        increments_df = batch_df.groupBy(*self.totals.key).agg(
            *build_aggs("on_time", ~is_late), *build_aggs("late", is_late)
        )
        self.totals.upsert(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
