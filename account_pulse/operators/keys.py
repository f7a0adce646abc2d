"""Grouping by keys that seldom repeat, such as the ids of a log.

A plain aggregation first gathers all keys of an input split in one task's memory, in order to combine
their copies before the shuffle. Where there are hardly any copies, that costs much and saves nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from account_pulse.functions import bitsets
from account_pulse.functions.exact import zero_if_null, sum_or_zero
from account_pulse.sources.workspace import checkpoint_eagerly

ROWS_PER_TASK = 500_000

# The sample that plans the tasks has about this many rows for each of them.
_SAMPLE_ROWS_PER_TASK = 500

# A bitmap of keys has at most this many 64-bit words, so it can always be broadcast.
BITMAP_WORDS = 2**19


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """The result of ``rows.groupBy(*key).agg(*aggregates)``, from tasks of about ``ROWS_PER_TASK`` keys.

    A sample gives the number of tasks, and the few keys that would fill a task alone. Only those
    are combined before the shuffle.
    """
    key_hash = xxhash64(*key)
    copies = col("count")
    sample = rows.select(*key).sample(
        min(_SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK, 1.0), seed=0
    )
    hot_hashes = collect_list(when(copies > _SAMPLE_ROWS_PER_TASK, col("_hash")))
    sampled, hot = (
        sample.groupBy(key_hash.alias("_hash"))
        .count()
        .agg(sum_or_zero(copies), hot_hashes)
        .first()
    )
    if sampled <= _SAMPLE_ROWS_PER_TASK:
        return rows.groupBy(*key).agg(*aggregates)

    tasks = max(
        ceil(sampled / _SAMPLE_ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = key_hash.isin(hot) if hot else lit(False)
    rare = rows.where(~is_hot).repartition(tasks, *key).groupBy(*key).agg(*aggregates)
    return rare.unionByName(rows.where(is_hot).groupBy(*key).agg(*aggregates))


def with_possible_duplicate_flag(
    rows: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: true in all rows of every key that repeats, and for a small share of the other keys.

    Only hashes of the keys are shuffled. The repeated ones come back as bits of a broadcast bitmap, where
    other keys may hit the same bits. The rows are read several times and must be the same each time.
    """
    counts = aggregate_by_key(
        rows.select(_hash_key(key)), ["_key"], count("*").alias("_copies")
    )
    return _with_bitmap_flag(rows, key, counts.where(col("_copies") > 1), name)


def prefilter_by_keys(
    rows: DataFrame, members: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Without shuffling them: all rows whose key occurs in ``members``, and a small share of the others.

    The key columns must have the same types on both sides.
    """
    return (
        _with_bitmap_flag(rows, key, members.select(_hash_key(key)), "_member")
        .where("_member")
        .drop("_member")
    )


def _hash_key(key: Sequence[str]) -> Column:
    return xxhash64(*key).alias("_key")


def _with_bitmap_flag(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame, name: str
) -> DataFrame:
    word = pmod(shiftright("_key", 6), lit(BITMAP_WORDS)).alias("_word")
    bit = bitsets.bit_mask(col("_key").bitwiseAND(63).cast("int"))
    bitmap = checkpoint_eagerly(hashes.groupBy(word).agg(bit_or(bit).alias("_bits")))
    probed = (
        rows.select("*", _hash_key(key))
        .select("*", word)
        .join(broadcast(bitmap), "_word", "left")
    )
    return probed.select(
        *rows.columns, (zero_if_null("_bits").bitwiseAND(bit) != 0).alias(name)
    )
