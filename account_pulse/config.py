"""Run configuration: reporting period, score weights, status bands and data quality rules."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

DIMENSIONS = ("consumption", "deployment", "stability", "expansion", "trend")

# Health statuses from best to worst.
HEALTHY = "Healthy"
MONITOR = "Monitor"
AT_RISK = "At Risk"
CRITICAL = "Critical"
CHURNING = "Churning"
STATUSES = (HEALTHY, MONITOR, AT_RISK, CRITICAL, CHURNING)

TREND_METHODS = ("monthly", "daily")
ANOMALY_METHODS = ("rule", "forest")

# Monthly commitments and growth rates are prorated over this many days, regardless of month length.
NOMINAL_MONTH_DAYS = 30

DEFAULT_SEED = 42


def _last_day_of_month(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Period:
    """A date range of whole calendar months, inclusive at both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if (
            self.start.day != 1
            or self.end != _last_day_of_month(self.end)
            or self.end < self.start
        ):
            raise ValueError(
                f"a period consists of whole months, unlike {self.start} to {self.end}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(day.replace(day=1), _last_day_of_month(day))

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def month_count(self) -> int:
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    @property
    def last_month(self) -> date:
        return self.end.replace(day=1)

    def first_months(self, count: int) -> Period:
        """Return the period truncated to at most its first ``count`` months."""
        year, month = divmod(
            self.start.year * 12 + self.start.month - 1 + count - 1, 12
        )
        return Period(
            self.start, min(_last_day_of_month(date(year, month + 1, 1)), self.end)
        )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end


REPORTING_YEAR = Period.year(2025)


@dataclass(frozen=True)
class Weights:
    """Health score dimension weights. They must sum to 1 and have at most four decimal places each."""

    consumption: Decimal = Decimal("0.25")
    deployment: Decimal = Decimal("0.25")
    stability: Decimal = Decimal("0.20")
    expansion: Decimal = Decimal("0.15")
    trend: Decimal = Decimal("0.15")

    def __post_init__(self) -> None:
        for dimension in DIMENSIONS:
            weight = Decimal(str(getattr(self, dimension)))
            if weight < 0 or weight != round(weight, 4):
                raise ValueError(
                    f"the {dimension} weight is negative or has over four decimals: {weight}"
                )
            object.__setattr__(self, dimension, round(weight, 4))
        if sum(astuple(self)) != 1:
            raise ValueError(f"the weights add up to {sum(astuple(self))} instead of 1")

    def items(self) -> list[tuple[str, Decimal]]:
        return [(dimension, getattr(self, dimension)) for dimension in DIMENSIONS]


@dataclass(frozen=True)
class StatusBands:
    """Minimum score for each status; an account below ``critical`` is churning."""

    healthy: int = 80
    monitor: int = 65
    at_risk: int = 50
    critical: int = 35

    def __post_init__(self) -> None:
        if not self.healthy > self.monitor > self.at_risk > self.critical:
            raise ValueError(
                f"status bands must fall from healthy to critical: {astuple(self)}"
            )

    def floors(self) -> list[tuple[int, str]]:
        return list(zip(astuple(self), STATUSES))


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters that, together with the source tables, fully determine the scores.

    ``trend`` fits the usage trend to ``monthly`` totals or to the individual ``daily`` log rows.
    ``anomaly`` flags accounts by the fixed first-month ``rule`` or by an isolation ``forest``
    seeded with ``seed``.
    """

    period: Period = REPORTING_YEAR
    weights: Weights = Weights()
    bands: StatusBands = StatusBands()
    trend: str = "monthly"
    anomaly: str = "rule"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.trend not in TREND_METHODS:
            raise ValueError(
                f"trend must be one of {TREND_METHODS}, not {self.trend!r}"
            )
        if self.anomaly not in ANOMALY_METHODS:
            raise ValueError(
                f"anomaly must be one of {ANOMALY_METHODS}, not {self.anomaly!r}"
            )

    @property
    def uses_standard_methods(self) -> bool:
        """Whether the trend and anomaly flag can be derived from monthly consumption alone."""
        return self.trend == "monthly" and self.anomaly == "rule"


@dataclass(frozen=True)
class QualityRules:
    """Tolerances for data quality issues that are flagged without failing the run.

    Orphan usage rows whose account id starts with ``expected_orphan_prefix`` are a known issue and
    are tolerated, as are up to ``future_row_tolerance`` rows dated after the period.
    """

    expected_orphan_prefix: str = "GHOST_"
    future_row_tolerance: int = 200


DEFAULT_CONFIG = ScoringConfig()
DEFAULT_RULES = QualityRules()
