"""Shared file source and base class for the usage streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from account_pulse.config import REPORTING_YEAR, Period
from account_pulse.sources.schemas import SCHEMAS
from account_pulse.sources.tables import Sources

# By default Spark silently skips files more than a week older than the newest one, such as backfills.
_MAX_FILE_AGE = "36500d"


def read_usage_stream(
    spark: SparkSession, landing_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream usage from the Parquet files in a landing folder and its subfolders, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["daily_usage_logs"])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)


@dataclass(frozen=True)
class UsageStreamJob(ABC):
    """Base class for usage streaming jobs that store their output tables and checkpoint under one folder.

    Writes are idempotent: on restart, Spark replays the unfinished batch with the same batch ID and the
    tables overwrite the data for that ID, so no rows are lost or duplicated. From ``sources``, a job
    reads at most the accounts and contracts, as static tables.
    """

    spark: SparkSession
    folder: str
    sources: Sources
    period: Period = REPORTING_YEAR

    def transform(self, usage_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, with state stored in the checkpoint."""
        return usage_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, usage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up unless given a trigger ``interval``, e.g. "5 minutes"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(usage_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, usage_df: DataFrame) -> None:
        """Process all available data and block until finished, as in a scheduled run."""
        self.start(usage_df).awaitTermination()
