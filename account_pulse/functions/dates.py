"""Date expressions. A month is represented by its first day and a week by its Monday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    dayofmonth,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    year,
)

from account_pulse.config import Period


def in_period(date_col: str, period: Period) -> Column:
    """Check whether a date is in the period, using a range predicate that Spark can push down to the scan."""
    return col(date_col).between(period.start, period.end)


def month_of(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def truncate_to_week(date_col: Column | str) -> Column:
    return trunc(date_col, "week")


def days_in_month(month: Column | str) -> Column:
    return dayofmonth(last_day(month))


def day_index(date_col: Column | str, period: Period) -> Column:
    """Return the number of days since the start of the period."""
    return datediff(date_col, lit(period.start))


def date_from_index(index: Column, period: Period) -> Column:
    """Convert a :func:`day_index` back to a date."""
    return date_add(lit(period.start), index.cast("int"))


def month_index(date_col: Column | str, period: Period) -> Column:
    """Return the number of calendar months since the start of the period."""
    return (
        year(date_col) * 12
        + F.month(date_col)
        - (period.start.year * 12 + period.start.month)
    )


def overlapping_months(start_date: Column, end_date: Column, period: Period) -> Column:
    """Return the period's months that overlap ``[start_date, end_date]``; a null bound is open-ended.

    Exploding this array turns an interval join into an equi-join on the month.
    """
    months = sequence(
        lit(period.start), lit(period.last_month), expr("interval 1 month")
    )
    start_index = greatest(month_index(start_date, period), lit(0))
    end_index = least(month_index(end_date, period), lit(period.month_count - 1))
    return F.slice(
        months, start_index + 1, greatest(end_index - start_index + 1, lit(0))
    )


def months_ending_within(
    start_date: Column, end_date: Column, period: Period
) -> Column:
    """Return the period's months whose last day is in ``[start_date, end_date)``; a null bound is open-ended."""
    return overlapping_months(start_date, add_months(end_date, -1), period)
