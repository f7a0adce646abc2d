"""Score platform health snapshots, derive them from usage, and reconcile their meter readings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from account_pulse.config import DEFAULT_SEED, NOMINAL_MONTH_DAYS, Period
from account_pulse.functions import bitsets
from account_pulse.functions.choices import label_by_threshold, all_not_null
from account_pulse.functions.dates import (
    date_from_index,
    day_index,
    in_period,
    month_of,
)
from account_pulse.functions.exact import ratio, rounded_count_ratio, sum_or_zero
from account_pulse.functions.scores import PERCENT_TYPE, color_points
from account_pulse.operators.joins import get_distinct_account_ids, union_all
from account_pulse.operators.partitioning import force_repartition
from account_pulse.operators.usage import CREDITS, filter_usage_to_period

SNAPSHOTS_PER_ACCOUNT = 50

# Minimum utilization of the daily commitment for each health color, and the fallback below all thresholds.
COLOR_THRESHOLDS = ((Decimal("0.80"), "Green"), (Decimal("0.50"), "Yellow"))
LOWEST_COLOR = "Red"

# Monthly credits assumed for an account with no contracted commitment.
DEFAULT_COMMITMENT = 1000

# Snapshot readings match the usage log when they differ by less than this fraction of the logged credits.
METER_TOLERANCE = Decimal("0.02")

_ACCOUNT_DAY = ["account_id", "snapshot_date"]


def stability_score(snapshots: DataFrame, period: Period) -> DataFrame:
    """Average the health color points for each account and month that has snapshots."""
    mean_points = rounded_count_ratio(
        F.sum(color_points(col("health_color"))), count("*")
    )
    return (
        snapshots.where(all_not_null("account_id") & in_period("snapshot_date", period))
        .groupBy("account_id", month_of("snapshot_date").alias("month_start"))
        .agg(mean_points.cast(PERCENT_TYPE).alias("stability_score"))
    )


def sampled_days(
    period: Period, size: int = SNAPSHOTS_PER_ACCOUNT, seed: int = DEFAULT_SEED
) -> Column:
    """Return a sorted array of ``size`` distinct random dates in the period for the row's ``account_id``.

    Uses Floyd's sampling algorithm. Random values are hashes of the seed, the account and the step,
    so each sample is independent of row order and of other accounts.
    """

    def add_sample(acc: Column, upper_bound: Column) -> Column:
        day = pmod(
            xxhash64(lit(seed), "account_id", upper_bound), upper_bound + 1
        ).cast("int")
        return concat(
            acc, array(when(array_contains(acc, day), upper_bound).otherwise(day))
        )

    if not 0 < size <= period.day_count:
        raise ValueError(f"cannot draw {size} distinct days from {period.day_count}")
    steps = sequence(lit(period.day_count - size), lit(period.day_count - 1))
    indices = aggregate(steps, array().cast("array<int>"), add_sample)
    # Keep the array non-nullable, or a join would push down a null check that recomputes the sample in the scan.
    return coalesce(
        transform(sort_array(indices), lambda day: date_from_index(day, period)),
        array(),
    )


def sample_snapshot_dates(accounts: DataFrame, days: Column) -> DataFrame:
    """Explode :func:`sampled_days` into one row per account and date, numbered by ``sample_no``."""
    account_ids = force_repartition(get_distinct_account_ids(accounts), "account_id")
    samples = account_ids.select(
        "account_id", posexplode(days).alias("sample_no", "snapshot_date")
    )
    return samples.withColumn("sample_no", col("sample_no").cast("long") + 1)


def derive_snapshots(
    accounts: DataFrame,
    contracts: DataFrame,
    daily_totals: DataFrame,
    period: Period,
    days: Column | None = None,
) -> DataFrame:
    """Derive each known account's health color from usage, for every day or only its :func:`sampled_days`.

    The color reflects daily utilization of the account's largest commitment. Idle days are generated from
    each account's bitset of days with usage, which avoids shuffling the full calendar.
    """
    commitments = _get_commitments(accounts, contracts)
    commitment = col("commitment")
    credits = col("credits")
    day = day_index("snapshot_date", period)
    nonzero_usage = daily_totals.withColumnRenamed("usage_date", "snapshot_date").where(
        credits != 0
    )
    if days is None:
        days = sequence(lit(period.start), lit(period.end))
        usage_days = nonzero_usage.join(commitments, "account_id")
    else:
        sampled = force_repartition(commitments, "account_id").withColumn("days", days)
        usage_days = nonzero_usage.join(sampled, "account_id").where(
            array_contains("days", col("snapshot_date"))
        )

    day_bitsets = nonzero_usage.groupBy("account_id").agg(
        bitsets.collect(day, period.day_count).alias("used_days")
    )
    idle_days = (
        force_repartition(
            commitments.join(day_bitsets, "account_id", "left"), "account_id"
        )
        .withColumn("snapshot_date", explode(days))
        .where(col("used_days").isNull() | ~bitsets.contains(col("used_days"), day))
    )
    thresholds = [(commitment * lit(share), color) for share, color in COLOR_THRESHOLDS]
    color = when(
        commitment > 0,
        label_by_threshold(credits * NOMINAL_MONTH_DAYS, thresholds, LOWEST_COLOR),
    ).otherwise(LOWEST_COLOR)
    return usage_days.select(
        color.alias("health_color"), *_ACCOUNT_DAY, credits.alias(CREDITS)
    ).unionByName(
        idle_days.select(
            lit(LOWEST_COLOR).alias("health_color"),
            *_ACCOUNT_DAY,
            lit(0).alias(CREDITS),
        )
    )


def _get_commitments(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each known account's largest monthly ``commitment``, or the default if it has none."""
    commitments = contracts.select(
        "account_id", col("included_monthly_compute_credits").alias("commitment")
    )
    return (
        union_all(
            [accounts.select("account_id", lit(True).alias("listed")), commitments]
        )
        .where(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(F.max("listed").alias("listed"), F.max("commitment").alias("commitment"))
        .fillna({"commitment": DEFAULT_COMMITMENT})
        .where("listed")
    )


def reconcile_meter_readings(
    snapshots: DataFrame,
    usage: DataFrame,
    period: Period,
    tolerance: Decimal = METER_TOLERANCE,
) -> DataFrame:
    """Compare each account's snapshot readings with the usage log on days that have a reading.

    If a day has multiple readings, the maximum is used. The tables are unioned and aggregated by
    account and day to avoid sorting the usage log for a join.
    """
    readings = snapshots.select(
        "account_id",
        col("snapshot_date").alias("usage_date"),
        col(CREDITS).alias("reading"),
    )
    abs_diff = F.abs(col("snapshot_credits") - col("logged_credits"))
    abs_logged = F.abs("logged_credits")
    return (
        filter_usage_to_period(union_all([readings, usage]), period)
        .groupBy("account_id", "usage_date")
        .agg(F.max("reading").alias("reading"), F.sum(CREDITS).alias("credits"))
        .where(all_not_null("reading"))
        .groupBy("account_id")
        .agg(
            count("*").alias("compared_days"),
            F.sum("reading").alias("snapshot_credits"),
            sum_or_zero("credits").alias("logged_credits"),
        )
        .withColumns(
            {
                "variance_ratio": ratio(abs_diff, abs_logged),
                "within_tolerance": (abs_diff == 0)
                | (abs_diff < abs_logged * lit(tolerance)),
            }
        )
    )
