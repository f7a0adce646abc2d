"""Streaming jobs that alert reps to overages and inactive accounts between scoring runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, inline, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from account_pulse.functions.choices import all_not_null
from account_pulse.operators import alerts
from account_pulse.operators.contracts import active_contracts
from account_pulse.operators.joins import ACCOUNT_MONTH, filter_known_accounts
from account_pulse.operators.usage import HIGH_CARDINALITY_COLUMNS
from account_pulse.sources import files
from account_pulse.sources.batch_tables import AppendTable, LatestRecordTable
from account_pulse.sources.tables import write_table
from account_pulse.streaming.job import UsageStreamJob

_MONTH = "month_start"
_COMMITMENT = "committed_monthly_credits"
_COMMITMENTS = "commitments"
_COMMITMENTS_SCHEMA = f"account_id string, {_COMMITMENT} bigint, {_MONTH} date"


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum of the DataFrame's rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())


class OverageAlertStream(UsageStreamJob):
    """Raises one alert per account and month when cumulative usage exceeds 120% of the commitment.

    Running totals are stored in a table rather than in per-key state, which would send all rows of a
    skewed account to one task. Batches may arrive in any order: ``arrivals`` are retained so that an
    account-month with out-of-order rows can be replayed. Commitments are rewritten on startup if the
    contracts or accounts have changed. All three tables are partitioned by month, and each batch reads
    only the partitions it affects.
    """

    @property
    def watch(self) -> LatestRecordTable:
        path = f"{self.folder}/overage_watch"
        return LatestRecordTable(
            self.spark,
            path,
            ACCOUNT_MONTH,
            partition_by=[_MONTH],
            schema=alerts.OVERAGE_STATE_SCHEMA,
        )

    @property
    def arrivals(self) -> AppendTable:
        path = f"{self.folder}/arrivals"
        return AppendTable(
            self.spark,
            path,
            partition_by=[_MONTH],
            schema=alerts.ARRIVAL_SCHEMA,
            varied=HIGH_CARDINALITY_COLUMNS,
        )

    def start(self, usage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        contracts_df = self.sources.contracts
        accounts_df = self.sources.accounts.select("account_id")
        version = files.fingerprint_values(
            self.period, _compute_checksum(contracts_df), _compute_checksum(accounts_df)
        )
        marker_path = f"{self.folder}/{_COMMITMENTS}/_OF.{version}"
        if not files.exists(self.spark, marker_path):
            active_df = active_contracts(contracts_df, self.period).select(
                *ACCOUNT_MONTH, _COMMITMENT
            )
            commitments_df = filter_known_accounts(
                active_df.where(col(_COMMITMENT) > 0), accounts_df
            )
            write_table(
                commitments_df, self.folder, _COMMITMENTS, partition_by=[_MONTH]
            )
            files.write_text(self.spark, marker_path)
        return super().start(usage_df, interval)

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return alerts.select_usage_arrivals(usage_df, self.period)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(batch_df, batch_id)
        # Each pass over a micro-batch decodes all columns again. The stored copy supports column pruning.
        arrivals_df = self.arrivals.read_batch(batch_id)
        month_filter = col(_MONTH).isin(
            [month for (month,) in arrivals_df.select(_MONTH).distinct().collect()]
        )
        commitments_df = self.spark.read.schema(_COMMITMENTS_SCHEMA).parquet(
            f"{self.folder}/{_COMMITMENTS}"
        )
        prior_batches = self.watch.live_batches(before=batch_id)
        state_df = (
            self.watch.read(before=batch_id)
            if prior_batches
            else alerts.create_empty_overage_state(self.spark)
        )
        updates_df = alerts.update_overage_state(
            state_df.where(month_filter),
            arrivals_df,
            commitments_df.where(month_filter),
            earlier_arrivals=lambda: self.arrivals.read(before=batch_id).where(
                month_filter
            ),
        )
        self.watch.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        alerts_df = self.watch.read().where(all_not_null("alert_at"))
        return alerts_df.select(
            *ACCOUNT_MONTH, _COMMITMENT, "alert_at", "credits_at_alert"
        )


@dataclass(frozen=True)
class InactiveAccountStream(UsageStreamJob):
    """Tracks long inactivity gaps for known accounts, updating them when a late row shortens, splits or ends one.

    The state is one bit per account and day. Gaps are computed over the whole period, so if usage has
    not ``resumed`` the gap extends to the period's end. Use :meth:`dark_on` for a period still in progress.
    """

    min_days: int = alerts.INACTIVITY_DAYS

    @property
    def silences(self) -> LatestRecordTable:
        """Inactivity gaps, stored as one row per account so that an upsert can also retract them."""
        return LatestRecordTable(self.spark, f"{self.folder}/silences", ["account_id"])

    def transform(self, usage_df: DataFrame) -> DataFrame:
        active_days_df = filter_known_accounts(
            alerts.live_days(usage_df, self.period), self.sources.accounts
        )
        return alerts.silences(active_days_df, self.period, self.min_days)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silences.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.silences.read().select("account_id", inline("silences"))

    def dark_on(self, as_of_date: date) -> DataFrame:
        """Return accounts inactive for at least ``min_days`` through ``as_of_date``, with each gap's start and length."""
        inactive_days = (datediff(lit(as_of_date), "silent_from") + 1).cast("long")
        inactive_df = self.result().where(
            (inactive_days >= self.min_days) & (col("silent_to") >= as_of_date)
        )
        return inactive_df.select(
            "account_id", "silent_from", inactive_days.alias("silent_days")
        )
