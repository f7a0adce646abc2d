"""Data quality checks for the source tables: primary keys, foreign keys and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when, xxhash64

from account_pulse.config import Period
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.exact import (
    zero_if_null,
    sum_or_zero,
    sum_columns,
    fill_nulls_with_zero,
)
from account_pulse.operators.joins import get_distinct_account_ids, union_all
from account_pulse.operators.keys import aggregate_by_key
from account_pulse.sources.tables import Sources, create_summary_df

# The documented primary key of each source table. These constraints are not enforced.
PRIMARY_KEYS = {
    "csm_reps": ("csm_id",),
    "accounts": ("account_id",),
    "contracts": ("contract_id",),
    "daily_usage_logs": ("log_id",),
    "health_snapshots": ("account_id", "snapshot_date"),
}

# Excluded from row comparison so that a redelivered row counts as a duplicate, not a conflict.
_RECEIVED_AT_COLUMN = "received_at"

_COLUMN_METADATA_SCHEMA = (
    "number int, table_name string, column_name string, is_text boolean"
)


def audit_key_integrity(sources: Sources) -> DataFrame:
    """Count null-key rows, duplicate and conflicting keys, and foreign key violations per source table."""
    tables = sources.by_name()
    known_accounts = get_distinct_account_ids(sources.accounts)
    parent_keys_by_table = {
        "accounts": sources.csm_reps.select(col("csm_id").alias("rep_id")),
        "contracts": known_accounts,
        "daily_usage_logs": known_accounts,
        "health_snapshots": known_accounts,
    }
    audits = [
        (table, _audit_primary_key(df, PRIMARY_KEYS[table]))
        for table, df in tables.items()
    ]
    audits += [
        (table, _audit_foreign_key(tables[table], parent_keys))
        for table, parent_keys in parent_keys_by_table.items()
    ]
    combined = union_all(
        audit.withColumn("table_name", lit(table)) for table, audit in audits
    )
    return combined.groupBy("table_name").agg(
        *sum_columns(*combined.drop("table_name").columns)
    )


def _audit_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count primary key violations. Rows are compared by 64-bit hash, so only keys and hashes are shuffled."""
    value_columns = [
        col(name) for name in df.columns if name not in (*key, _RECEIVED_AT_COLUMN)
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*value_columns, *(column.isNull() for column in value_columns))
    key_not_null = all_not_null(*key)
    hashed = df.select(*key, row_hash.alias("digest"))
    has_conflict = F.min("digest") != F.max("digest")
    return aggregate_by_key(
        hashed, key, count("*").alias("copies"), has_conflict.alias("conflicting")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(~key_not_null, col("copies"))).alias("null_key_rows"),
        count_if(key_not_null & (col("copies") > 1)).alias("repeated_keys"),
        count_if(key_not_null & col("conflicting")).alias("conflicting_keys"),
    )


def _audit_foreign_key(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count rows whose non-null foreign key is missing from the single-column ``parent_keys``.

    Avoids an anti join, which Spark would push below the aggregation, sending all rows of a hot key to one task.
    """
    (foreign_key,) = parent_keys.columns
    known_keys = parent_keys.distinct().withColumn("listed", lit(True))
    unmatched = (
        df.where(all_not_null(foreign_key))
        .groupBy(foreign_key)
        .count()
        .join(known_keys, foreign_key, "left")
        .where(~all_not_null("listed"))
    )
    return unmatched.agg(F.sum("count").alias("dangling_rows"))


def count_orphaned_and_future_usage(
    usage: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return one row of usage row counts: total, orphaned (unknown account), dated after the period, and both."""
    is_orphan = col("listed").isNull()
    is_future = col("future")
    row_count = col("count")
    return (
        usage.groupBy("account_id", (col("usage_date") > period.end).alias("future"))
        .count()
        .join(
            get_distinct_account_ids(accounts).withColumn("listed", lit(True)),
            "account_id",
            "left",
        )
        .agg(
            sum_or_zero(row_count).alias("usage_rows"),
            sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            sum_or_zero(when(is_future, row_count)).alias("future_rows"),
            sum_or_zero(when(is_orphan & is_future, row_count)).alias("both_rows"),
        )
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, missing (null or empty) values, distinct non-missing values and text characters per column.

    Compare profiles before and after a load to check for lost or altered data.
    """
    columns = [
        (table, name, data_type == "string")
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    # Union single-column scans into one aggregation; multiple distinct counts would replicate whole rows.
    unpivoted = union_all(
        tables[table].select(
            lit(index).alias("number"), col(name).cast("string").alias("value")
        )
        for index, (table, name, _) in enumerate(columns)
    )
    value_count = col("count")
    is_present = col("value") != ""
    profiles = (
        unpivoted.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(is_present, 0).otherwise(value_count)).alias("missing_count"),
            count_if(is_present).alias("distinct_count"),
            F.sum(value_count * length("value")).alias("total_chars"),
        )
    )
    indexed_columns = [(index, *column) for index, column in enumerate(columns)]
    column_metadata = create_summary_df(
        unpivoted.sparkSession, indexed_columns, _COLUMN_METADATA_SCHEMA
    )
    return column_metadata.join(profiles, "number", "left").select(
        "table_name",
        "column_name",
        *fill_nulls_with_zero("row_count", "missing_count", "distinct_count"),
        when(col("is_text"), zero_if_null("total_chars")).alias("total_chars"),
    )
