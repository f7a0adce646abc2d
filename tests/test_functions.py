"""Test column expressions against exact arithmetic and brute-force reference implementations."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import groupby, product
from statistics import pvariance

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, lit

from account_pulse.config import REPORTING_YEAR, Period
from account_pulse.functions import bitsets, dates, exact, regression
from tests.helpers import day, make_df, collect_rows

# Each Hypothesis example is a whole DataFrame, so a few examples cover many values.
SPARK_HYPOTHESIS_SETTINGS = settings(max_examples=8, deadline=None, database=None)

MAX_AMOUNT = Decimal("9999999999999999.99")
AMOUNTS = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2) | st.integers(-40, 40).map(
    Decimal
)
DIVISION_SCHEMA = "n decimal(18,2), d decimal(18,2)"


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(int(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


@SPARK_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=60))
@example(
    [(1, 200), (-1, 200), (1, -200), (49_999_996, 10**10), (MAX_AMOUNT, "0.01"), (5, 0)]
)
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    df = make_df(spark, DIVISION_SCHEMA, pairs).withColumn(
        "q", exact.rounded_ratio(col("n"), col("d"), 2)
    )
    for n, d, quotient in df.collect():
        assert quotient == (
            round_half_away_from_zero(Fraction(n) / Fraction(d), 2) if d else None
        )


def test_rounded_count_ratio_rounds_half_away_from_zero(spark):
    df = make_df(
        spark,
        "n long, d long",
        product([*range(60), 10**13 + 1], [*range(35), 200, 400]),
    )
    for n, d, quotient in df.withColumn(
        "q", exact.rounded_count_ratio(col("n"), col("d"))
    ).collect():
        assert quotient == (round_half_away_from_zero(Fraction(n, d), 2) if d else None)


@SPARK_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=60))
@example([(12, 10), (-12, -10), ("12.01", 10), ("-12.01", -10), (1, 0)])
def test_ratio_above_matches_exact_comparison(spark, pairs):
    df = make_df(spark, DIVISION_SCHEMA, pairs).withColumn(
        "above", exact.ratio_above(col("n"), col("d"), Decimal("1.2"))
    )
    for n, d, is_above in df.collect():
        assert is_above == (Fraction(n) / Fraction(d) > Fraction(6, 5) if d else None)


@pytest.mark.parametrize(
    "values", [["0.10"] * 5, ["1.25", "-3", "8"], [10**25, 3 * 10**25]]
)
def test_variance_treats_missing_values_as_zero_and_does_not_overflow(spark, values):
    df = make_df(spark, "value decimal(28,2)", [(value,) for value in values])
    padded_values = [Fraction(value) for value in values] + [0] * (5 - len(values))
    variance = df.agg(exact.population_variance(col("value"), lit(5))).first()[0]
    assert variance == pytest.approx(float(pvariance(padded_values)), rel=1e-12, abs=0)


def test_trend_does_not_overflow_with_trillions_of_rows(spark):
    copies = 10**12
    points = [(0, 1000), (150, 2000), (300, 3000)]
    sums = [
        copies * sum(terms)
        for terms in zip(*((1, x, x * x, y, x * y) for x, y in points))
    ]
    sums_df = make_df(
        spark,
        "points long, sum_x long, sum_xx long, sum_y decimal(38,2), sum_xy decimal(38,2)",
        [sums],
    )
    slope, score = (
        sums_df.withColumns(regression.growth_columns())
        .select(regression.slope(), regression.trend_band())
        .first()
    )
    assert (slope, score) == (pytest.approx(1000 / 150), 75)


def test_month_ranges_match_brute_force(spark):
    boundary_dates = [
        day(date_str) + timedelta(offset)
        for date_str in ("2025-01-01", "2025-03-01", "2026-01-01")
        for offset in (-40, -1, 0, 1)
    ]
    months = [
        Period.month_of(day(f"2025-{month_number:02}-01"))
        for month_number in range(1, 13)
    ]
    df = make_df(
        spark, "a date, b date", product(boundary_dates, [*boundary_dates, None])
    ).select(
        "*",
        dates.overlapping_months(col("a"), col("b"), REPORTING_YEAR),
        dates.months_ending_within(col("a"), col("b"), REPORTING_YEAR),
    )
    for start, end, overlapping, ending_within in df.collect():
        end = end or day("9999-12-31")
        assert overlapping == [
            month.start for month in months if start <= month.end and end >= month.start
        ]
        assert ending_within == [
            month.start for month in months if start <= month.end < end
        ]


@SPARK_HYPOTHESIS_SETTINGS
@given(st.lists(st.sets(st.integers(0, 364), min_size=1), min_size=1, max_size=10))
@example([{0}, {364}, {63, 64, 127, 128}, set(range(365))])
def test_bitset_gaps_match_brute_force(spark, sets):
    df = make_df(
        spark,
        "id int, member int",
        [(set_id, member) for set_id, members in enumerate(sets) for member in members],
    )
    bitsets_df = df.groupBy("id").agg(
        bitsets.collect(col("member"), 365).alias("members")
    )
    expected_gaps = [
        (set_id, list(run))
        for set_id, members in enumerate(sets)
        for is_member, run in groupby(range(365), members.__contains__)
        if not is_member
    ]
    for min_length in (1, 30):
        actual_gaps = collect_rows(
            bitsets_df.select(
                "id", inline(bitsets.find_gaps(col("members"), 365, min_length))
            )
        )
        assert actual_gaps == [
            (set_id, gap[0], gap[-1])
            for set_id, gap in expected_gaps
            if len(gap) >= min_length
        ]
    for set_id, longest_gap in collect_rows(
        bitsets_df.select("id", bitsets.longest_gap(col("members"), 365))
    ):
        assert longest_gap == max(
            (len(gap) for gap_set_id, gap in expected_gaps if gap_set_id == set_id),
            default=0,
        )


def test_weighted_bit_count_sums_weights_of_set_bits(spark):
    weights = [position**2 for position in range(32)]
    words_df = make_df(spark, "word long", [(0,), (0b1010,), (2**31,), (2**32 - 1,)])
    assert collect_rows(
        words_df.select(bitsets.weighted_bit_count(col("word"), weights))
    ) == [(0,), (10,), (961,), (sum(weights),)]
