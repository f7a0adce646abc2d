"""Monthly customer account health scoring for a subscription business, built on Spark."""

from account_pulse.config import (
    Period,
    QualityRules,
    ScoringConfig,
    StatusBands,
    Weights,
)
from account_pulse.plans.scoring import ScoringPlan
from account_pulse.session import build_session
from account_pulse.sources.tables import Sources, read_sources

__all__ = [
    "Period",
    "QualityRules",
    "ScoringConfig",
    "ScoringPlan",
    "Sources",
    "StatusBands",
    "Weights",
    "build_session",
    "read_sources",
]
