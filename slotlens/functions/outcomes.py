"""Appointment outcome predicates and severity levels for cancellation rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotlens.schema import OUTCOME

CANCELLED = "Cancelled"
RESCHEDULED = "Rescheduled"
COMPLETED = "Completed"

# Severity levels in ascending order, and the inclusive rate thresholds, in percent, for the middle level.
SEVERITIES = ("Low risk", "Watch", "High risk")
WATCH_MIN_RATE = 20
WATCH_MAX_RATE = 25


def has_outcome(value: str, column: str = OUTCOME) -> Column:
    """Match `value` with null-safe, case-sensitive equality, so that missing outcomes stay in every denominator."""
    return F.col(column).eqNullSafe(value)


def is_cancelled() -> Column:
    return has_outcome(CANCELLED)


def classify_severity(
    rate: Column, low: float = WATCH_MIN_RATE, high: float = WATCH_MAX_RATE
) -> Column:
    """Return the severity level for an unrounded rate, or null if the rate is null."""
    low_risk, watch, high_risk = SEVERITIES
    return (
        F.when(rate < low, low_risk)
        .when(rate <= high, watch)
        .when(rate > high, high_risk)
    )


def is_more_severe(severity: Column, other: Column) -> Column:
    levels = F.lit(list(SEVERITIES))
    return F.array_position(levels, severity) > F.array_position(levels, other)
