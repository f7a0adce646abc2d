"""Least-squares linear regression from exact sums, and the trend score derived from it.

The five regression sums are additive across subsets, so a line can be fitted from partial
aggregates. Unlike ``regr_slope``, they use decimals, so a constant series has a slope of exactly 0.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide, try_multiply

from account_pulse.functions.choices import first_match
from account_pulse.functions.exact import ratio, ratio_above, sum_or_zero
from account_pulse.functions.scores import PERCENT_TYPE

REGRESSION_SUM_COLUMNS = ("points", "sum_x", "sum_xx", "sum_y", "sum_xy")

# (threshold, score) pairs. Growth relative to the mean must exceed the threshold; if it exceeds none, it scores 0.
TREND_BANDS = (
    (Decimal("0.05"), 100),
    (Decimal("0"), 75),
    (Decimal("-0.05"), 50),
    (Decimal("-0.15"), 25),
)


def regression_sums(x: Column, y: Column) -> list[Column]:
    """Aggregate integer ``x`` and decimal ``y`` into ``REGRESSION_SUM_COLUMNS``, treating a null ``y`` as 0."""
    return [
        count("*").alias("points"),
        F.sum(x).alias("sum_x"),
        F.sum(x * x).alias("sum_xx"),
        sum_or_zero(y).alias("sum_y"),
        sum_or_zero(x * y).alias("sum_xy"),
    ]


def merge_regression_sums() -> list[Column]:
    """Return aggregate expressions that merge partial ``REGRESSION_SUM_COLUMNS``."""
    return [F.sum(name).alias(name) for name in REGRESSION_SUM_COLUMNS]


def _slope_numerator() -> Column:
    return col("points") * col("sum_xy") - col("sum_x") * col("sum_y")


def _run() -> Column:
    decimal_type = "decimal(19,0)"
    return col("points").cast(decimal_type) * col("sum_xx") - col("sum_x").cast(
        decimal_type
    ) * col("sum_x")


def slope() -> Column:
    """Compute the slope from ``REGRESSION_SUM_COLUMNS``; null if all points have the same ``x``."""
    return ratio(_slope_numerator(), _run())


def mean() -> Column:
    """Compute the mean of ``y`` from ``REGRESSION_SUM_COLUMNS``."""
    return ratio(col("sum_y"), col("points"))


def growth_columns(span: Fraction | int = 1) -> dict[str, Column]:
    """Build the inputs to :func:`trend_band`: the fitted change over a ``span`` of ``x``, relative to the mean."""
    return {
        "growth_numerator": try_multiply(
            _slope_numerator(), col("points") * span.numerator
        ),
        "growth_denominator": try_multiply(_run(), col("sum_y") * span.denominator),
        "growth": try_divide(slope() * float(span), mean()),
    }


def trend_band() -> Column:
    """Compute the trend score from :func:`growth_columns`; 0 if the slope is undefined or the mean is 0.

    Thresholds are compared exactly, unless an account is large enough to overflow 38 digits of precision.
    """

    def exceeds(threshold: Decimal) -> Column:
        exact_result = ratio_above(
            col("growth_numerator"), col("growth_denominator"), threshold
        )
        return coalesce(exact_result, col("growth") > float(threshold))

    return first_match(
        ((exceeds(threshold), score) for threshold, score in TREND_BANDS), 0
    ).cast(PERCENT_TYPE)
