"""Test that config validation rejects values that would produce meaningless scores."""

from decimal import Decimal

import pytest

from account_pulse import Period, ScoringConfig, StatusBands, Weights
from tests.helpers import day


def test_period_can_span_year_boundary_and_leap_day():
    period = Period(day("2023-11-01"), day("2024-02-29"))
    assert (period.month_count, period.day_count, period.last_month) == (
        4,
        121,
        day("2024-02-01"),
    )
    assert period.first_months(2).end == day("2023-12-31")
    assert period.first_months(9) == period


@pytest.mark.parametrize(
    "start, end",
    [
        ("2025-01-02", "2025-12-31"),
        ("2025-01-01", "2025-12-30"),
        ("2025-03-01", "2025-02-28"),
    ],
)
def test_period_requires_whole_months(start, end):
    with pytest.raises(ValueError, match="whole months"):
        Period(day(start), day(end))


def test_converts_float_weights_to_exact_decimals():
    assert Weights(0.25, 0.25, 0.2, 0.15, 0.15) == Weights()
    assert Weights(0.1, 0.2, 0.3, 0.4, 0).stability == Decimal("0.3")


@pytest.mark.parametrize(
    "weights",
    [(0.5, 0.5, 0.5, 0, 0), (1.5, -0.5, 0, 0, 0), (0.99999, 0.00001, 0, 0, 0)],
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        Weights(*weights)


def test_status_band_thresholds_must_be_descending():
    with pytest.raises(ValueError, match="must fall"):
        StatusBands(healthy=60)


@pytest.mark.parametrize("choice", [{"trend": "weekly"}, {"anomaly": "none"}])
def test_rejects_unknown_methods(choice):
    with pytest.raises(ValueError, match="must be one of"):
        ScoringConfig(**choice)
