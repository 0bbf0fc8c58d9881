"""Test booking history (SCD Type 2) and slot refills against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from slotlens.jobs.history import BookingHistory
from slotlens.operators.refills import match_slot_refills
from tests.builders import (
    NAN,
    DEFAULT_TIMESTAMP,
    collect_multiset,
    make_event,
    events,
    rows,
)
from tests.failures import stopped_before_publishing

HOUR = timedelta(hours=1)
OUTCOMES = [None, "Completed", "Cancelled", "Rescheduled", "cancelled"]


def group_by_booking(feed: list[tuple]) -> dict[int, list[tuple]]:
    sorted_events = sorted(set(feed), key=lambda row: (row[1], row[2], row[0]))
    return {
        booking_id: list(booking_events)
        for booking_id, booking_events in groupby(sorted_events, key=lambda row: row[1])
    }


def test_late_arriving_event_splits_existing_version(spark, tmp_path):
    history = BookingHistory(spark, tmp_path)
    history.merge(
        events(
            spark,
            make_event(1, 7, load=50.04),
            make_event(2, 7, DEFAULT_TIMESTAMP + 2 * HOUR),
            make_event(3, 7, DEFAULT_TIMESTAMP + 3 * HOUR),
        )
    )
    assert rows(history.read(), "version_no", "valid_from", "valid_to", "event_n") == [
        (1, DEFAULT_TIMESTAMP, None, 3)
    ]

    late_df = events(
        spark,
        make_event(4, 7, DEFAULT_TIMESTAMP + HOUR, load=NAN),
        make_event(5, 7, DEFAULT_TIMESTAMP + HOUR, load=None),
    )
    with stopped_before_publishing("versions"):
        history.merge(late_df)
    assert history.read().count() == 1
    history.merge(late_df)
    assert sorted(
        rows(
            history.read(),
            "version_no",
            "valid_to",
            "event_n",
            "technician_utilization_pct",
        )
    ) == [
        (1, DEFAULT_TIMESTAMP + HOUR, 1, 50.0),
        (2, DEFAULT_TIMESTAMP + 2 * HOUR, 2, None),
        (3, None, 2, 50.0),
    ]
    assert [
        rows(history.as_of(DEFAULT_TIMESTAMP + hours * HOUR), "version_no")
        for hours in (-1, 1, 9)
    ] == [[], [(2,)], [(3,)]]


def test_merging_overlapping_out_of_order_batches_matches_full_history(spark, tmp_path):
    rng, expected = random.Random(0), Counter()
    feed = [
        make_event(
            i,
            rng.randrange(20),
            DEFAULT_TIMESTAMP + rng.randrange(6) * HOUR,
            outcome=rng.choice(OUTCOMES[:2]),
        )
        for i in range(200)
    ]
    for booking_id, booking_events in group_by_booking(feed).items():
        runs = [list(run) for _, run in groupby(booking_events, key=lambda row: row[9])]
        start_times = [run[0][2] for run in runs] + [None]
        expected.update(
            (booking_id, i + 1, start_times[i], start_times[i + 1], len(run), run[0][9])
            for i, run in enumerate(runs)
        )

    history = BookingHistory(spark, tmp_path)
    for batch in (feed[150:], feed[:160], feed[:5] * 2):
        history.merge(events(spark, *batch))
    columns = (
        "booking_id",
        "version_no",
        "valid_from",
        "valid_to",
        "event_n",
        "outcome_status",
    )
    assert collect_multiset(history.read(), *columns) == expected


@pytest.mark.parametrize("in_ranges", [False, True])
def test_slot_refills_match_fifo_queue_simulation(spark, request, in_ranges):
    if in_ranges:
        request.getfixturevalue("as_if_large")
    rng, feed = random.Random(1), []
    for i in range(700):
        booking_id, slot_entry = rng.randrange(300), {
            "center": rng.choice("AAB"),
            "slot": rng.choice([DEFAULT_TIMESTAMP] * 9 + [None]),
        }
        changed_at = DEFAULT_TIMESTAMP + (booking_id % 20 + rng.randrange(3)) * HOUR
        feed.append(
            make_event(
                i,
                booking_id,
                changed_at,
                outcome=rng.choice(OUTCOMES + ["Cancelled"] * 3),
                **slot_entry,
            )
        )

    created_bookings = []
    freed_slots = defaultdict(list)
    expected = {}
    for booking_id, booking_events in group_by_booking(feed).items():
        center, slot, outcome = (
            booking_events[-1][4],
            booking_events[-1][7],
            booking_events[-1][9],
        )
        created_bookings += [(booking_events[0][2], booking_id, center)] if slot else []
        if slot and outcome in ("Cancelled", "Rescheduled"):
            freed_slots[center].append(
                (min(row[2] for row in booking_events if row[9] == outcome), booking_id)
            )
            expected[booking_id] = (freed_slots[center][-1][0], None, None)
    for created_at, booking_id, center in sorted(created_bookings):
        if (
            freed_slots[center]
            and (slot_entry := min(freed_slots[center]))[0] < created_at
        ):
            freed_slots[center].remove(slot_entry)
            expected[slot_entry[1]] = (slot_entry[0], booking_id, created_at)

    refills_df = match_slot_refills(events(spark, *feed, *feed[::7]))
    assert sorted(
        rows(refills_df, "booking_id", "freed_at", "refilled_by", "refilled_at")
    ) == [(booking_id, *refill) for booking_id, refill in sorted(expected.items())]
