"""Match slots freed by cancellations and reschedules to the bookings that refilled them.

Each center and day is a FIFO queue of freed slots. The queue does not need to be simulated: given a running balance of
slots freed minus bookings made, a booking finds the queue empty exactly when it takes the balance to a new minimum below
zero. Of the remaining bookings, the n-th fills the n-th slot. This only needs running totals, so even a very large day
is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.outcomes import CANCELLED, RESCHEDULED, has_outcome
from slotlens.operators.bookings import BOOKING_ID
from slotlens.operators.counts import all_not_null
from slotlens.operators.ranking import with_row_number, with_running_totals
from slotlens.schema import CENTER, DATE, OUTCOME
from slotlens.scratch import materialize

_CENTER_DAY_KEYS = [CENTER, DATE]


def match_slot_refills(events: DataFrame) -> DataFrame:
    """Return one row per booking that ended up cancelled or rescheduled, with when its slot was freed and refilled.

    A booking's center, day and outcome come from its latest event; bookings without a center or day are excluded. A
    booking is created at its first event and frees its slot at the first event with its final outcome. In creation
    order, each booking fills the oldest open slot of its center and day that was freed strictly earlier. Ties are
    broken by id. `refilled_by` and `refilled_at` are null for a slot that stayed open. Duplicate and out-of-order
    events do not affect the result.
    """
    is_release = F.col("frees")
    order_by = ["at", "frees", BOOKING_ID]
    weights = {
        "balance": F.when(is_release, 1).otherwise(-1),
        "place_no": is_release.cast("int"),
    }
    queue_events = materialize(
        with_running_totals(_steps(events), weights, order_by, _CENTER_DAY_KEYS)
    )

    bookings = queue_events.filter(~is_release)
    unmatched = (
        bookings.filter(F.col("balance") < 0)
        .groupBy(*_CENTER_DAY_KEYS, "balance")
        .agg(F.min(F.struct(*order_by)).alias("first"))
    )
    refills = bookings.join(
        unmatched.select(f"first.{BOOKING_ID}"), BOOKING_ID, "left_anti"
    ).select(
        *_CENTER_DAY_KEYS,
        F.col(BOOKING_ID).alias("refilled_by"),
        F.col("at").alias("refilled_at"),
    )
    numbered_refills = with_row_number(
        refills, ["refilled_at", "refilled_by"], _CENTER_DAY_KEYS, "place_no"
    )
    slots = queue_events.filter(is_release).join(
        numbered_refills, [*_CENTER_DAY_KEYS, "place_no"], "left"
    )
    return slots.select(
        BOOKING_ID,
        *_CENTER_DAY_KEYS,
        OUTCOME,
        F.col("at").alias("freed_at"),
        "refilled_by",
        "refilled_at",
    )


def _steps(events: DataFrame) -> DataFrame:
    """Return a row for each booking's creation, plus one with `frees` set if it freed its slot. `at` is the event time."""

    def first_changed_at(outcome: str) -> Column:
        return F.min(F.when(has_outcome(outcome), F.col("changed_at")))

    state = F.struct(CENTER, F.to_date("scheduled_at").alias(DATE), OUTCOME)
    latest = F.max_by(state, F.struct("changed_at", "event_id"))
    freed_at = F.coalesce(
        *(
            F.when(latest[OUTCOME] == name, first_changed_at(name))
            for name in (CANCELLED, RESCHEDULED)
        )
    )
    return (
        events.groupBy(BOOKING_ID)
        .agg(
            latest.alias("latest"),
            F.array(F.min("changed_at"), freed_at).alias("times"),
        )
        .select(BOOKING_ID, "latest.*", F.posexplode("times").alias("frees", "at"))
        .filter(all_not_null(*_CENTER_DAY_KEYS, "at"))
        .withColumn("frees", F.col("frees") == 1)
    )
