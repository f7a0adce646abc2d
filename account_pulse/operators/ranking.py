"""Row numbers, running totals and exact percentiles that scale to large or skewed groups.

A standard window processes each group in a single task, which does not scale to a pooled rep's work list
or a portfolio-wide ranking. Instead, rows are range-partitioned evenly, the window is evaluated within
each partition, and only per-partition subtotals are carried across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from account_pulse.functions.choices import all_not_null
from account_pulse.functions.exact import zero_if_null
from account_pulse.operators.joins import join_facts
from account_pulse.sources.workspace import checkpoint_eagerly

SortOrder = Sequence[Column | str]


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and checkpoint the rows so that downstream branches see the same sampled boundaries."""
    return checkpoint_eagerly(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def running_total(
    rows: DataFrame,
    name: str,
    weight: Column,
    order: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``weight`` within each group, including the current row.

    ``order`` must be unique within a group. Null keys form their own group.
    """
    partitioned_df = _range_partition(rows, [*within, *order])
    cumulative_window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_running_total = F.sum(weight).over(cumulative_window)
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        # Adaptive query execution coalesced the data into one partition, so no offsets are needed.
        return partitioned_df.coalesce(1).select(
            *rows.columns, local_running_total.alias(name)
        )

    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct("_range", *within)
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = (
        partitioned_df.groupBy("_range", *within)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            join_key.alias("_piece"),
            F.sum("_subtotal").over(offset_window).alias("_carried"),
        )
        .where(all_not_null("_carried"))
    )
    return (
        # Partition by ID because the window's hash partitioning would distribute the ranges unevenly across tasks.
        partitioned_df.repartitionById(num_partitions, "_range")
        .withColumns({"_piece": join_key, "_in_range": local_running_total})
        .join(broadcast(offsets), "_piece", "left")
        .select(
            *rows.columns, (col("_in_range") + zero_if_null("_carried")).alias(name)
        )
    )


def with_previous_row(
    rows: DataFrame, order: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``within`` and ``order`` columns (null for a group's first row)."""
    partitioned_df = _range_partition(rows, [*within, *order])
    sort_key = struct(*within, *order)
    previous = lag(sort_key).over(Window.partitionBy("_range").orderBy(*within, *order))
    if (num_partitions := partitioned_df.rdd.getNumPartitions()) <= 1:
        partitioned_df = partitioned_df.coalesce(1)
    else:
        # The global window and the broadcast only handle one row per partition.
        last_rows = partitioned_df.groupBy("_range").agg(F.max(sort_key).alias("_last"))
        boundary_rows = last_rows.select(
            "_range", lag("_last").over(Window.orderBy("_range")).alias("_carried")
        )
        partitioned_df = partitioned_df.repartitionById(num_partitions, "_range").join(
            broadcast(boundary_rows), "_range"
        )
        previous = coalesce(previous, "_carried")
    is_same_group = struct(*(f"previous.{name}" for name in within)) == struct(*within)
    lagged_df = partitioned_df.select(*rows.columns, previous.alias("previous"))
    return lagged_df.withColumn("previous", when(is_same_group, col("previous")))


def with_row_number(
    rows: DataFrame, name: str, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    return running_total(rows, name, lit(1), order, within)


def rank_statuses(
    rows: DataFrame, size_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``list_position`` by descending ``size_column``. Each group has at most five rows, one per health status."""
    rank_window = Window.partitionBy(*within).orderBy(
        desc(size_column), "health_status"
    )
    return rows.select(
        row_number().over(rank_window).cast("long").alias("list_position"), "*"
    )


def compute_exact_percentile(
    rows: DataFrame,
    value_column: str,
    fraction: Decimal,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact, linearly interpolated percentile of the non-null values in each group.

    Avoids Spark's built-in ``percentile``, which holds all of a group's distinct values in one task's memory.
    """
    value_counts = (
        rows.where(all_not_null(value_column))
        .groupBy(*within, value_column)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = running_total(
        value_counts, "_reached", col("_copies"), [value_column], within
    )
    group_sizes = cumulative_counts.groupBy(*within).agg(
        F.sum("_copies").alias("_size")
    )
    if within:
        # Wrap the join key in a struct to make the join null-safe.
        group_key = struct(*within).alias("_group")
        counts_with_size = join_facts(
            cumulative_counts.select(group_key, "*"),
            group_sizes.select(group_key, "_size"),
            "inner",
            value_column,
            keys=["_group"],
        )
    else:
        counts_with_size = cumulative_counts.withColumn("_size", group_sizes.scalar())

    position = (col("_size") - 1) * lit(fraction)
    lower = F.min(when(col("_reached") > floor(position), col(value_column)))
    upper = F.min(when(col("_reached") > ceil(position), col(value_column)))
    return counts_with_size.groupBy(*within).agg(
        (lower + (upper - lower) * F.max(position - floor(position))).alias(name)
    )
