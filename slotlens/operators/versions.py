"""Build the version history of each booking (SCD Type 2) from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators.bookings import BOOKING_ID, EVENT_KEYS, FEED_MAPPING
from slotlens.operators.prepare import conform
from slotlens.operators.ranking import with_row_number
from slotlens.schema import DIMENSIONS, OUTCOME, UTILIZATION

STATE_COLUMNS = (*DIMENSIONS, "scheduled_at", UTILIZATION, OUTCOME)


def extract_event_states(events: DataFrame) -> DataFrame:
    """Return deduplicated event keys and booking states. Utilization is clamped and rounded as for appointments."""
    return (
        conform(events, FEED_MAPPING, keep=[*EVENT_KEYS, "scheduled_at"])
        .select(*EVENT_KEYS, *STATE_COLUMNS)
        .distinct()
    )


def detect_state_changes(states: DataFrame) -> DataFrame:
    """Return the `extract_event_states` rows that change their booking's state, sequenced by `changed_at`, `event_id`.

    Each row has its `position` within the booking's events, `changed_at`, its `state` and the previous state (`before`,
    null for the first event). A sentinel row with a null state follows the last event. Consecutive events are
    self-joined on position instead of using a window, so a booking with many events does not cause partition skew.
    """
    numbered = with_row_number(states, ["changed_at", "event_id"], [BOOKING_ID])
    current = numbered.select(
        BOOKING_ID, "position", "changed_at", F.struct(*STATE_COLUMNS).alias("state")
    )
    previous = current.select(
        BOOKING_ID,
        (F.col("position") + 1).alias("position"),
        F.col("state").alias("before"),
    )
    return current.join(previous, [BOOKING_ID, "position"], "full").filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )


def build_booking_versions(states: DataFrame) -> DataFrame:
    """Collapse a booking's consecutive identical states from `extract_event_states` into one row per version.

    Reverting to an earlier state starts a new version. Each version has a 1-based `version_no` and an event count,
    `event_n`. It is valid from `valid_from` until `valid_to`, the start of the next version (null for the latest).
    """
    changes = (
        detect_state_changes(states)
        .drop("before")
        .withColumnRenamed("changed_at", "valid_from")
    )
    starts = with_row_number(changes, ["position"], [BOOKING_ID], "version_no")
    ends = starts.selectExpr(
        BOOKING_ID,
        "version_no - 1 AS version_no",
        "valid_from AS valid_to",
        "position AS end",
    )
    event_n = (F.col("end") - F.col("position")).alias("event_n")
    return starts.join(ends, [BOOKING_ID, "version_no"]).select(
        BOOKING_ID, "version_no", "valid_from", "valid_to", event_n, "state.*"
    )
