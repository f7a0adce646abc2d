"""Streaming ingestion jobs that validate and deduplicate raw usage logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from account_pulse.functions.exact import sum_or_zero
from account_pulse.operators.quality import ACCEPTED, with_check_outcome
from account_pulse.operators.usage import CREDITS, HIGH_CARDINALITY_COLUMNS
from account_pulse.sources.batch_tables import AppendTable, LatestRecordTable
from account_pulse.sources.workspace import cached
from account_pulse.streaming.job import UsageStreamJob


class UsageValidationStream(UsageStreamJob):
    """Routes valid usage rows to ``clean`` and invalid rows to ``quarantine``, tagged with the failed check."""

    @property
    def clean(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/clean_usage")

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/quarantined_usage")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("outcome") == ACCEPTED
        with cached(
            with_check_outcome(
                batch_df, self.sources.accounts, self.sources.contracts, self.period
            )
        ) as checked_df:
            self.clean.append(checked_df.where(is_accepted).drop("outcome"), batch_id)
            self.quarantine.append(checked_df.where(~is_accepted), batch_id)

    def result(self) -> DataFrame:
        """Return row counts and credits by received date and validation outcome."""
        return (
            self.quarantine.read()
            .unionByName(self.clean.read().withColumn("outcome", lit(ACCEPTED)))
            .groupBy(col("received_at").cast("date").alias("received_date"), "outcome")
            .agg(count("*").alias("row_count"), sum_or_zero(CREDITS).alias("credits"))
        )


class UsageUpsertStream(UsageStreamJob):
    """Upserts usage rows by ``log_id`` to remove duplicates and apply corrections.

    The row with the latest ``received_at`` is kept, regardless of batch order.
    """

    @property
    def usage(self) -> LatestRecordTable:
        return LatestRecordTable(
            self.spark,
            f"{self.folder}/usage",
            ["log_id"],
            version="received_at",
            varied=HIGH_CARDINALITY_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.usage.upsert(batch_df, batch_id, keys_repeat=True)

    def result(self) -> DataFrame:
        return self.usage.read()
