"""Skew-tolerant join helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from account_pulse.functions.choices import all_not_null
from account_pulse.functions.exact import zero_if_null, sum_or_zero
from account_pulse.operators.partitioning import get_shuffle_partitions
from account_pulse.sources.workspace import checkpoint_eagerly

ACCOUNT_MONTH = ["account_id", "month_start"]

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 12

# Hot keys are detected from a sample and salted into buckets of about a quarter of the average partition size.
_HOT_KEY_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    combined = union_all(aggregates)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def filter_known_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose account is in ``accounts``. Duplicate accounts do not cause join fan-out.

    Expects a bounded number of rows per account. Uses an inner join because Spark would push a semi
    join below an aggregation, probing every log row and preventing the rest of the plan from reusing
    that aggregation.
    """
    return df.join(get_distinct_account_ids(accounts), "account_id")


def get_distinct_account_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null account ids."""
    return df.select("account_id").where(all_not_null("account_id")).distinct()


def deduplicate_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per account with the given columns, dropping duplicates and drafts with a null id."""
    return (
        accounts.select("account_id", *columns)
        .where(all_not_null("account_id"))
        .dropDuplicates(["account_id"])
    )


def join_aggregates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ACCOUNT_MONTH,
    how: str = "left",
) -> DataFrame:
    """Join two DataFrames that are aggregated by ``keys``.

    Both are already partitioned by the join keys, so a sort-merge join needs no shuffle. The hint also
    prevents Spark from broadcasting a side whose size it underestimates from the pre-explode contracts.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_facts(
    facts: DataFrame,
    lookup: DataFrame,
    how: str,
    spread_by: str,
    keys: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Join fact rows to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    A lookup table of at most ``MAX_BROADCAST_BYTES`` is broadcast, unless the session disables broadcasts.
    Otherwise hot keys are salted using ``spread_by``, a column that varies within a key, and only their
    lookup rows are replicated. Adaptive query execution would not split these skewed partitions,
    because the lookup is an aggregate.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)

    hot_keys = broadcast(_find_hot_keys(facts, keys))
    is_hot = xxhash64(*keys) == col("_key_hash")
    bucket_count = coalesce("_pieces", lit(1))
    # Adding the partition id distributes even identical rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(
        F.hash(spread_by).cast("long") + spark_partition_id(), bucket_count
    ).cast("int")
    salted_facts = facts.join(hot_keys, is_hot, "left").withColumn("_salt", salt)
    salted_lookup = lookup.join(hot_keys, is_hot, "left").withColumn(
        "_salt", explode(sequence(lit(0), bucket_count - 1))
    )
    return (
        salted_facts.drop(*hot_keys.columns)
        .join(salted_lookup.drop(*hot_keys.columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast. Measures it, as Spark's estimate is unreliable after a join or explode."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_bytes = [
        zero_if_null(octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    row_bytes = sum(string_bytes, lit(_BYTES_PER_FIELD * (len(df.columns) + 1)))
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with more rows than the average shuffle partition. There are always fewer such keys than partitions."""
    num_partitions = get_shuffle_partitions(facts)
    counts = (
        facts.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
    )
    skew_ratio = col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
    bucket_counts = counts.select(
        "_key_hash",
        ceil(skew_ratio * _SALT_BUCKETS_PER_TASK).cast("int").alias("_pieces"),
    )
    # Checkpoint so that both sides of the join use the same sample.
    return checkpoint_eagerly(
        bucket_counts.where(col("_pieces") > _SALT_BUCKETS_PER_TASK)
    )


def join_as_of(
    left: DataFrame,
    history: DataFrame,
    left_time_col: str,
    history_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """As-of join each left row to its account's latest history row at or before its time; nulls if unmatched.

    With ``forward``, match the earliest row at or after its time. Uses a union and a window per account
    instead of a range join, so each side should be reduced to at most one row per account and day.
    """
    history_struct = struct(*history.drop("account_id").columns)
    history_entries = history.select(
        "account_id",
        col(history_time_col).alias(left_time_col),
        history_struct.alias("_entry"),
    )
    time_order = desc(left_time_col) if forward else asc(left_time_col)
    as_of_window = (
        Window.partitionBy("account_id")
        .orderBy(time_order, col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(history_entries, allowMissingColumns=True)
        .withColumn("_match", last("_entry", ignorenulls=True).over(as_of_window))
        .where(col("_entry").isNull())
        .select(*left.columns, "_match.*")
    )
