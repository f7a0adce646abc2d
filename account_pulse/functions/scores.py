"""Health score formulas and their business constants."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from account_pulse.config import CHURNING, STATUSES, StatusBands, Weights
from account_pulse.functions.choices import label_by_threshold, map_values
from account_pulse.functions.exact import (
    zero_if_null,
    ratio_above,
    rounded_count_ratio,
    rounded_ratio,
)

# Consumption scores 100 at 110% of the commitment and drops to a fixed score above 120%.
FULL_CONSUMPTION_RATIO = Decimal("1.10")
OVERAGE_RATIO = Decimal("1.20")
OVERAGE_SCORE = 85

# Expansion scores 100 at 1.5 times the original ARR; unchanged ARR scores two thirds of that.
FULL_EXPANSION_RATIO = Decimal("1.5")
UNCHANGED_EXPANSION_SCORE = Decimal("66.67")

# Stability points by snapshot colour, with a default for unknown or null colours.
COLOR_POINTS = {"Green": 100, "Yellow": 60}
OTHER_COLOR_POINTS = 20

# Default score for a dimension with no data.
NEUTRAL_SCORE = 50

# Multiplier applied to the trend score of an anomalous account.
ANOMALY_FACTOR = Decimal("0.5")

# Rollups count accounts below this score, and their revenue, as at risk.
RISK_SCORE = 50

# (minimum book score, percent of variable pay) tiers, and the payout below the lowest tier.
PAYOUT_TIERS = ((80, 100), (65, 85), (50, 70))
LOWEST_PAYOUT = 50

# Most scores range from 0 to 100. Refunds can push the consumption and health scores far below 0.
PERCENT_TYPE = "decimal(5,2)"
SCORE_TYPE = "decimal(24,2)"


def percent(subset_count: Column, total_count: Column) -> Column:
    """Return a count as a percentage of the total, to 2 decimal places; 0 when the total is 0 or null."""
    return zero_if_null(rounded_count_ratio(subset_count * 100, total_count)).cast(
        PERCENT_TYPE
    )


def _capped_ratio_score(actual: Column, baseline: Column, cap_ratio: Decimal) -> Column:
    """Scale ``actual / baseline`` linearly, capped at 100 from ``cap_ratio``; null if the baseline is 0 or null."""
    uncapped = rounded_ratio(actual * 100, baseline * lit(cap_ratio), 2)
    return when(ratio_above(actual, baseline, cap_ratio), 100).otherwise(uncapped)


def is_overage(credits: Column, commitment: Column) -> Column:
    """Check for usage above ``OVERAGE_RATIO``, which indicates an undersized contract; null without a commitment."""
    return ratio_above(credits, commitment, OVERAGE_RATIO)


def consumption_score(credits: Column, commitment: Column) -> Column:
    """Score credit usage relative to the commitment; 0 without a commitment."""
    base_score = zero_if_null(
        _capped_ratio_score(credits, commitment, FULL_CONSUMPTION_RATIO)
    )
    return (
        when(is_overage(credits, commitment), OVERAGE_SCORE)
        .otherwise(base_score)
        .cast(SCORE_TYPE)
    )


def expansion_score(current_arr: Column, original_arr: Column) -> Column:
    """Score ARR growth, treating ARR as unchanged when the original amount is 0 or null."""
    growth_score = when(
        current_arr != original_arr,
        _capped_ratio_score(current_arr, original_arr, FULL_EXPANSION_RATIO),
    )
    return coalesce(growth_score, lit(UNCHANGED_EXPANSION_SCORE)).cast(SCORE_TYPE)


def color_points(color: Column) -> Column:
    """Map a snapshot colour to stability points. The colour must match exactly."""
    return map_values(color, COLOR_POINTS, OTHER_COLOR_POINTS)


def neutral_if_null(score: Column | str) -> Column:
    """Replace a null score with ``NEUTRAL_SCORE``."""
    return coalesce(score, lit(NEUTRAL_SCORE)).cast(PERCENT_TYPE)


def damped_trend(trend_score: Column, anomaly_flag: Column) -> Column:
    """Halve the trend score of an anomalous account instead of zeroing it, so a recovery remains visible."""
    return (
        when(anomaly_flag, trend_score * lit(ANOMALY_FACTOR))
        .otherwise(trend_score)
        .cast(PERCENT_TYPE)
    )


def weighted_sum(weights: Weights) -> Column:
    """Return the exact weighted sum of the five ``<dimension>_score`` columns."""
    return reduce(
        add,
        (
            col(f"{dimension}_score") * lit(weight)
            for dimension, weight in weights.items()
        ),
    )


def health_status(score: Column, bands: StatusBands) -> Column:
    """Map a score to its health status using ``bands``."""
    return label_by_threshold(score, bands.floors(), CHURNING)


def status_worsened(previous_status: Column, current_status: Column) -> Column:
    """Check whether ``current_status`` is worse than ``previous_status``."""
    status_order = lit(list(STATUSES))
    return array_position(status_order, current_status) > array_position(
        status_order, previous_status
    )


def payout_pct(book_score: Column) -> Column:
    """Map a rep's book score to a percentage of variable pay; null if the score is null."""
    return label_by_threshold(book_score, PAYOUT_TIERS, LOWEST_PAYOUT).cast("long")
