"""Parquet tables versioned by batch ID, used as sinks for streams and published scores.

Plain Parquet has no ``MERGE``, and rewriting a table in place for every batch is neither scalable
nor crash-safe. Each batch is therefore written to its own folder and committed with a marker
file. Rewriting a batch overwrites it, so replays after a restart are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from account_pulse.operators.keys import with_possible_duplicate_flag
from account_pulse.sources import files
from account_pulse.sources.tables import (
    get_overwrite_writer,
    disable_dictionary_encoding,
)

# A keyed table compacts its change batches into a new snapshot once they exceed MAX_CHANGE_SHARE of the
# snapshot size. Until then, it compacts them into one change batch when their count reaches MAX_CHANGE_BATCHES.
MAX_CHANGE_SHARE = 0.5
MAX_CHANGE_BATCHES = 16

_BATCH_COLUMN = "batch"
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class _BatchTable:
    """Base class for Parquet tables stored as one folder per batch.

    ``partition_by`` enables partition pruning, but reading an empty batch then requires ``schema``.
    Columns in ``varied`` are written without dictionary encoding (see :func:`disable_dictionary_encoding`).
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    partition_by: Sequence[str] = ()
    schema: str | None = None
    varied: Sequence[str] = ()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"

    def _numbers(self) -> list[int]:
        """Return the sorted IDs of all batch folders, including uncommitted ones."""
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return sorted(
            int(batch_id)
            for prefix, _, batch_id in name_parts
            if prefix == _BATCH_COLUMN
        )

    def _marker(self, batch_id: int) -> str | None:
        names = files.list_names(
            self.spark, self._folder(batch_id), pattern=f"{_COMMIT_MARKER}*"
        )
        return names[0] if names else None

    def _store(
        self, df: DataFrame, batch_id: int, builds_on: Sequence[int] = ()
    ) -> None:
        """Write a batch, then commit it with a marker file whose name lists the batches it depends on."""
        writer = disable_dictionary_encoding(get_overwrite_writer(df), self.varied)
        writer.parquet(self._folder(batch_id), partitionBy=list(self.partition_by))
        marker = ".".join([_COMMIT_MARKER, *map(str, builds_on)])
        files.write_text(self.spark, f"{self._folder(batch_id)}/{marker}")

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"no complete batch is stored in {self.path}")
        reader = (
            self.spark.read.schema(f"{self.schema}, {_BATCH_COLUMN} int")
            if self.schema
            else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )


class AppendTable(_BatchTable):
    """An append-only batch table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._store(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        committed_ids = (
            int(name.partition("=")[2])
            for name in files.list_folders_containing(
                self.spark, self.path, f"{_COMMIT_MARKER}*"
            )
        )
        return self._scan(
            [
                batch_id
                for batch_id in committed_ids
                if before is None or batch_id < before
            ]
        ).drop(_BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._scan([batch_id]).drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class KeyedTable(_BatchTable, ABC):
    """A table with one row per non-null key, stored as a snapshot plus subsequent change batches.

    An upsert writes only the changed keys, so its cost scales with batch size rather than table size.
    The snapshot is rewritten only when the changes exceed ``MAX_CHANGE_SHARE`` of its size.
    """

    key: Sequence[str]

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the snapshot and change batches that make up the table."""
        for batch_id in reversed(self._numbers()):
            if (before is None or batch_id < before) and (
                marker := self._marker(batch_id)
            ):
                return [*map(int, marker.split(".")[1:]), batch_id]
        return []

    def superseded_folders(self, keep_from: int | None = None) -> list[str]:
        """Return the batch folders a retention job can delete. The library itself never deletes stored batches.

        The table remains readable as of batch ``keep_from`` and later. This defaults to the batch
        before the latest, which a restarted stream may need to replay from.
        """
        if keep_from is None:
            keep_from = max(self.live_batches(), default=0) - 1
        # A batch depends only on batches that were live immediately before it.
        required_ids = self.live_batches(before=keep_from + 1)
        return [
            self._folder(batch_id)
            for batch_id in self._numbers()
            if batch_id <= keep_from and batch_id not in required_ids
        ]

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a full snapshot at ``batch_id``. It must have one row per key."""
        self._store(df, batch_id)

    def upsert(self, df: DataFrame, batch_id: int, keys_repeat: bool = False) -> None:
        """Upsert ``df`` as batch ``batch_id``. Keys must be unique unless ``keys_repeat`` is set."""
        live_ids = self.live_batches(before=batch_id)
        retained_ids = self._batches_to_keep(live_ids)
        if ids_to_compact := live_ids[len(retained_ids) :]:
            df = self._combine(
                self._scan(ids_to_compact).unionByName(
                    df.withColumn(_BATCH_COLUMN, lit(batch_id))
                )
            )
        elif keys_repeat:
            df = self._combine(df.withColumn(_BATCH_COLUMN, lit(batch_id)))
        self._store(df, batch_id, builds_on=retained_ids)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        live_ids = self.live_batches(before)
        return (
            self._merge(live_ids)
            if len(live_ids) > 1
            else self._scan(live_ids).drop(_BATCH_COLUMN)
        )

    def _batches_to_keep(self, live_ids: list[int]) -> list[int]:
        """Return the leading batch IDs to retain. The remaining batches are compacted into the next one."""
        if len(live_ids) <= 1:
            return live_ids
        snapshot_bytes, *change_bytes = (
            files.size(self.spark, self._folder(batch_id)) for batch_id in live_ids
        )
        if sum(change_bytes) > MAX_CHANGE_SHARE * snapshot_bytes:
            return []
        return live_ids[:1] if len(change_bytes) >= MAX_CHANGE_BATCHES else live_ids

    def _merge(self, live_ids: Sequence[int]) -> DataFrame:
        return self._combine(self._scan(live_ids))

    def _values(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in (*self.key, _BATCH_COLUMN)]

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows from multiple batches to one row per key."""


@dataclass(frozen=True)
class LatestRecordTable(KeyedTable):
    """A table that keeps the latest record per key, ordered by ``version`` if set and by batch ID otherwise."""

    version: str | None = None

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each key.

        In a versioned table, such as a log, most keys occur only once, so their rows bypass the shuffle.
        """
        if not self.version:
            return self._winners(df)
        flagged_df = with_possible_duplicate_flag(df, self.key, "_repeats")
        needs_dedup = col("_repeats") | col(self.version).isNull()
        columns = [*self.key, *self._values(df)]
        unique_df, candidates_df = (
            flagged_df.where(condition).select(columns)
            for condition in (~needs_dedup, needs_dedup)
        )
        return unique_df.unionByName(self._winners(candidates_df))

    def _winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest record. Partial aggregation reduces duplicates before the shuffle."""
        latest_record = max_by(struct(*self._values(df)), self.version or _BATCH_COLUMN)
        return (
            df.groupBy(*self.key)
            .agg(latest_record.alias("winner"))
            .select(*self.key, "winner.*")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return self.newest(df)

    def _merge(self, live_ids: Sequence[int]) -> DataFrame:
        if self.version:
            return self.newest(self._scan(live_ids))
        # Aggregate only the changed keys. The potentially large snapshot only needs an anti join.
        snapshot = self._scan(live_ids[:1])
        changes = self._scan(live_ids[1:])
        return (
            snapshot.join(changes, list(self.key), "left_anti")
            .drop(_BATCH_COLUMN)
            .unionByName(self.newest(changes))
        )


class TotalsTable(KeyedTable):
    """A table that sums all non-key columns per key."""

    def _combine(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in self._values(df)
        ]
        return df.groupBy(*self.key).agg(*sums)
