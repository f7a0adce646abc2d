"""Exact arithmetic on money, credits and scores.

Payouts depend on which side of a threshold a score falls, so sums use decimals, ratios are compared by
cross-multiplication and rounding is applied to the exact quotient. Results are independent of row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    nullif,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

# Spark rounds the quotient of two 38-digit decimals to six decimal places, half away from zero.
_QUOTIENT_SCALE = 6
_WIDE_DECIMAL_TYPE = f"decimal(38,{_QUOTIENT_SCALE})"


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Aggregate each column with :func:`sum_or_zero`, keeping its name."""
    return [sum_or_zero(name).alias(name) for name in columns]


def fill_nulls_with_zero(*columns: str) -> list[Column]:
    """Replace nulls with 0 in each column, keeping its name."""
    return [zero_if_null(name).alias(name) for name in columns]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, for display; null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded once, half away from zero; null when the denominator is 0.

    Dividing and then rounding would round twice and turn 0.0049999996 into 0.01. To avoid this, the
    denominator is scaled so that the division itself rounds at the last requested digit.
    """
    factor = 10 ** (_QUOTIENT_SCALE - scale)
    return F.round(
        try_divide(
            numerator.cast(_WIDE_DECIMAL_TYPE),
            denominator.cast(_WIDE_DECIMAL_TYPE) * factor,
        )
        * factor,
        scale,
    )


def rounded_count_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute :func:`rounded_ratio` to 2 decimal places for non-negative integers, at a tenth of the cost."""
    hundredths = call_function(
        "div", numerator * 200 + denominator, nullif(denominator * 2, lit(0))
    )
    return hundredths.cast("decimal(19,0)") * lit(Decimal("0.01"))


def ratio_above(numerator: Column, denominator: Column, threshold: Decimal) -> Column:
    """Check whether the exact quotient is strictly greater than ``threshold``.

    Returns null when the denominator is 0 or the comparison overflows 38 digits of precision.
    """
    scaled_threshold = try_multiply(denominator, lit(threshold))
    return when(denominator > 0, numerator > scaled_threshold).when(
        denominator < 0, numerator < scaled_threshold
    )


def population_variance(value: Column, size: Column) -> Column:
    """Aggregate the population variance of ``size`` decimal values, treating missing rows as 0.

    Unlike ``var_pop``, this guarantees bit-identical results for equal series in any row order.
    It falls back to floating point only when the squares overflow 38 digits of precision.
    """
    value_sum = F.sum(value)
    exact = try_multiply(size, try_sum(try_multiply(value, value))) - try_multiply(
        value_sum, value_sum
    )
    as_double = value.cast("double")
    approximate = size * F.sum(as_double * as_double) - F.pow(value_sum, 2)
    return coalesce(exact.cast("double"), greatest(approximate, lit(0.0))) / F.pow(
        size, 2
    )
