"""Approximate distinct counts and percentiles using mergeable sketches whose size does not grow with the portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    xxhash64,
)

from account_pulse.config import Period
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.dates import month_of
from account_pulse.operators.joins import filter_known_accounts
from account_pulse.operators.usage import filter_usage_to_period

# HyperLogLog with 2^14 registers has a standard error of 0.8%, so a 5% tolerance is about six standard errors.
_REGISTER_BITS = 14

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

PERCENTILES = (10, 25, 50, 75, 90)
PORTFOLIO_METRICS = ("health_score", "consumption_ratio", "current_arr")


def _format_period_label(period: Period) -> str:
    is_full_year = period == Period.year(period.start.year)
    return (
        f"{period.start:%Y}"
        if is_full_year
        else f"{period.start:%Y-%m}/{period.end:%Y-%m}"
    )


def active_accounts(
    usage: DataFrame, period: Period, accounts: DataFrame | None = None
) -> DataFrame:
    """Count usage rows and estimate distinct active accounts per product, for each month and the whole period.

    The period estimate merges the monthly sketches, so the log is scanned only once. If ``accounts`` is
    given, only known accounts are included; it is joined to the monthly counts rather than the raw log.
    """
    period_labels = array(
        date_format("month_start", "yyyy-MM"), lit(_format_period_label(period))
    )
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), _REGISTER_BITS)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    monthly_counts = (
        filter_usage_to_period(usage, period)
        .where(all_not_null("product_id"))
        .groupBy(
            "account_id", "product_id", month_of("usage_date").alias("month_start")
        )
        .count()
    )
    return (
        (
            monthly_counts
            if accounts is None
            else filter_known_accounts(monthly_counts, accounts)
        )
        .groupBy("product_id", "month_start")
        .agg(F.sum("count").alias("usage_rows"), sketch.alias("sketch"))
        .withColumn("period_label", explode(period_labels))
        .groupBy("product_id", "period_label")
        .agg(F.sum("usage_rows").alias("usage_rows"), estimate.alias("active_accounts"))
    )


def estimate_portfolio_percentiles(
    book: DataFrame,
    metrics: Sequence[str] = PORTFOLIO_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles and an exact non-null count per month and metric, omitting those with no values."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(
                col(metric).cast("double"), fractions, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        for metric in metrics
    ]
    estimates_by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "estimates"
    )
    return (
        book.groupBy("month_start")
        .agg(array(*summaries).alias("summaries"))
        .select("month_start", inline("summaries"))
        .select(
            "*", explode(estimates_by_percentile).alias("percentile_no", "estimate")
        )
        .select("month_start", "metric", "percentile_no", "value_count", "estimate")
    )
