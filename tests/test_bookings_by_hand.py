"""Test booking metrics derived from the change feed against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from slotlens.operators import bookings
from tests.builders import DEFAULT_TIMESTAMP, make_event, events, rows


def test_notice_is_measured_from_the_effective_cancellation(spark):
    histories = {
        "taken back, then again": [(240, "Cancelled"), (100, None), (1, "Cancelled")],
        "edited later": [(240, "Cancelled"), (1, "Cancelled")],
        "a day ahead": [(48, None), (24, "Cancelled")],
        "taken back": [(1, "Cancelled"), (1, "Completed")],
    }
    feed = [
        make_event(
            10 * booking_id + step,
            booking_id,
            DEFAULT_TIMESTAMP - timedelta(hours=hours),
            center=center,
            outcome=outcome,
        )
        for booking_id, (center, history) in enumerate(histories.items())
        for step, (hours, outcome) in enumerate(history)
    ]
    assert sorted(rows(bookings.cancellation_notice(events(spark, *feed, *feed)))) == [
        ("a day ahead", 1, 0, 0.0),
        ("edited later", 1, 0, 0.0),
        ("taken back, then again", 1, 1, 100.0),
    ]


def test_survival_censors_open_bookings_at_end_of_feed(spark):
    def timestamp_at(day_offset: int) -> datetime:
        return DEFAULT_TIMESTAMP + timedelta(days=day_offset)

    created = [
        make_event(booking_id, booking_id, timestamp_at(0)) for booking_id in (1, 2, 3)
    ] + [make_event(4, 4, timestamp_at(8))]
    cancelled = [
        make_event(5, 1, timestamp_at(1), outcome="Cancelled"),
        make_event(6, 2, timestamp_at(3), outcome="Cancelled"),
    ]
    other_events = [
        make_event(7, 3, timestamp_at(3), outcome="Completed"),
        make_event(8, 5, timestamp_at(10), channel=None),
    ]
    assert sorted(
        rows(
            bookings.booking_survival(
                events(spark, *created, *cancelled, *cancelled, *other_events)
            )
        )
    ) == [
        ("Desk", 1, 4, 1, 1, 0.75, 0.25),
        ("Desk", 2, 3, 0, 0, 0.75, 0.25),
        ("Desk", 3, 2, 2, 1, 0.0, pytest.approx(0.25 + 0.75 / 2)),
    ]


def test_original_report_only_includes_events_received_by_report_date(spark):
    report_date = date(2025, 3, 31)
    midnight = datetime(2025, 4, 1)
    feed = [
        make_event(
            1,
            1,
            center="A",
            outcome="Completed",
            delay=midnight - DEFAULT_TIMESTAMP - timedelta(seconds=1),
        ),
        make_event(
            2, 1, center="B", outcome="Cancelled", delay=midnight - DEFAULT_TIMESTAMP
        ),
        make_event(3, 2, center="B", slot=datetime(2025, 1, 1)),
        make_event(4, 3, center="B", slot=datetime(2024, 12, 31, 23, 59)),
        make_event(5, 4, center="B", slot=midnight),
    ]
    assert sorted(
        rows(bookings.report_restatements(events(spark, *feed, *feed), [report_date]))
    ) == [
        (report_date, "A", 1, 0, "Low risk", 0, 0, None),
        (report_date, "B", 1, 0, "Low risk", 2, 1, "High risk"),
    ]
