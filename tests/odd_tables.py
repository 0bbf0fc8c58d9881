"""Small synthetic test tables covering nulls, boundary values, ties, duplicates and hot keys."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotlens.schema import APPOINTMENT_COLUMNS, TABLE_SCHEMAS
from slotlens.sources.intake import HEADER_LINE
from tests.builders import NAN, write_parquet

INFINITY = float("inf")
CENTERS = ["Ambervoss, ZB"] * 8 + ["Corvanmere, XE"] * 4 + ["Øby, XE"] * 2
CENTERS += [
    None,
    "",
    "NA",
    " Corvanmere, XE",
    'The "Yard", NA',
    "\uff5e, xe",
    "\U0001f527, ZB",
]
TYPES = ["Seasonal Wheel Swap"] * 6 + ["Glass Chip Mending"] * 4
TYPES += [None, "", " glass chip MENDING ", "Intégral", "INTÉGRAL", "x" * 3000]
CHANNELS = (
    ["Workshop Drop-off"] * 5
    + ["Doorstep Van"] * 3
    + [None, "", "doorstep van", "Doorstep\u00a0Van"]
)
OUTCOMES = ["Completed"] * 6 + ["Rescheduled"] * 2 + [None, "", "cancelled", "Canceled"]
EDGE_CASE_UTILIZATIONS = [
    0.0,
    10.0,
    40.0,
    60.0,
    80.0,
    100.0,
    72.25,
    0.04,
    -1.0,
    100.01,
    999.0,
    None,
    NAN,
    INFINITY,
    -INFINITY,
]
EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
    date(2025, 6, 30),
]

HEADERS = [HEADER_LINE] * 8 + [
    "channel,service_center,appointment_type,scheduled_date,technician_utilization_pct,outcome_status",
    HEADER_LINE.replace("channel,", ""),
    HEADER_LINE + ",bay_no",
    HEADER_LINE + ",channel",
    HEADER_LINE.upper(),
    "",
]
# Synthetic CSV lines that are intentionally malformed.
MALFORMED_LINES = [
    "",
    HEADER_LINE,
    '"Cut, off',
    'a"b,c,d,2025-03-01,5,Cancelled',
    '"a"b,c,d,2025-03-01,5,Cancelled',
    'a,b,c,2025-03-01,5,"Cancelled" ',
    "Town, XX,b,c,2025-03-01,5,Cancelled",
    *(
        f"a,b,c,{day},5,Cancelled"
        for day in (
            "2025-02-30",
            "2025-3-7",
            " 2025-03-01",
            "0000-01-01",
            "2025-03-01T1",
        )
    ),
    *(
        f"a,b,c,2025-03-01,{utilization},Cancelled"
        for utilization in ("87.5%", "NaN", "1e2", "5.", ".5", "+5", " 5", "5d")
    ),
    ",,,,,",
    '"","","","","",""',
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    files, lines = _generate_inbox(rng)
    tables = {
        "appointments": _generate_appointments(rng),
        "booking_events": _generate_booking_events(rng),
        "csv_files": files,
        "csv_lines": lines,
        "saved_filters": [
            (
                i,
                None,
                *(_sample_filter_values(rng, v) for v in (CENTERS, TYPES, CHANNELS)),
            )
            for i in range(60)
        ],
        "glossary_terms": [
            *(
                (term, "appointment_type", None)
                for term in ("Seasonal Wheel Swap", "Glass Chip Mending", "Intégral")
            ),
            *(
                (term, "channel", None)
                for term in ("Doorstep Van", "DOORSTEP VAN ", "Completed")
            ),
            *((term, "outcome_status", None) for term in ("Cancelled", "Rescheduled")),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    line_items = {
        "l_linestatus": rng.choices(["F", "O", "", None], k=400),
        "l_quantity": rng.choices(
            [0.0, 5.0, 5.5, 20.0, 40.0, 50.0, 51.0, NAN, None], k=400
        ),
        "l_returnflag": rng.choices(["R", "r", "N", None], k=400),
    }
    pq.write_table(pa.table(line_items), output_dir / "lineitem.parquet")


def _load(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_UTILIZATIONS)
        if rng.random() < 0.2
        else round(100 * rng.random() ** 0.35, rng.choice([1, 6]))
    )


def _generate_appointment(rng: random.Random) -> tuple:
    utilization = _load(rng)
    start_date = rng.choice([date(2025, 3, 25), date(2025, 5, 25)])
    scheduled_date = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.1
        else start_date + timedelta(days=rng.randrange(14))
    )
    outcome = (
        "Cancelled"
        if rng.random() * 340 < (utilization or 50)
        else rng.choice(OUTCOMES)
    )
    return (
        rng.choice(CENTERS),
        rng.choice(TYPES),
        rng.choice(CHANNELS),
        scheduled_date,
        utilization,
        outcome,
    )


def _generate_appointments(rng: random.Random) -> list[tuple]:
    duplicates = [
        (
            "Ambervoss, ZB",
            "Seasonal Wheel Swap",
            "Doorstep Van",
            date(2025, 4, 1),
            80.0,
            "Completed",
        )
    ] * 1500
    unique_center_rows = [
        (f"Lone {i}, QQ", *_generate_appointment(rng)[1:]) for i in range(40)
    ]
    return [
        *(_generate_appointment(rng) for _ in range(3000)),
        *duplicates,
        *unique_center_rows,
    ]


def _generate_booking_events(rng: random.Random) -> list[tuple]:
    booking_links = {1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: 10**12, 7: 6}
    booking_links |= {booking_id: booking_id - 1 for booking_id in range(11, 22)} | {
        booking_id: 30 for booking_id in range(31, 70)
    }
    rows = []
    for event_id, booking_id in enumerate(
        [*range(1, 150), *rng.choices(range(1, 150), k=150), *[99] * 150]
    ):
        changed_at = datetime(2025, 1, 31, 23, 59, 59) + timedelta(
            days=rng.choice([0, 0, 1, 30])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=72),
                timedelta(hours=72, seconds=1),
                timedelta(days=20),
            ]
        )
        center, appointment_type, channel, _, utilization, outcome = (
            _generate_appointment(rng)
        )
        slot_time = rng.choice(
            [
                None,
                datetime(2025, 3, 9, 2, 30),
                datetime(2025, 3, 10),
                datetime(2025, 3, 11, 23, 59),
            ]
        )
        state = (
            center,
            appointment_type,
            channel,
            slot_time,
            utilization,
            outcome,
            booking_links.get(booking_id),
            None,
        )
        rows.append((event_id, booking_id, changed_at, changed_at + delay, *state))
    return [*rows, *rng.choices(rows, k=40), *[rows[0]] * 100]


def _generate_inbox(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    timestamps = [
        datetime(2025, 5, 1),
        datetime(2025, 5, 31, 23, 59, 59),
        datetime(2025, 6, 1),
    ]
    files = [
        (file_id, f"inbox/{rng.randrange(25)}.csv", rng.choice(timestamps))
        for file_id in range(50)
    ]
    lines = []
    for file_id in range(3, 53):
        header = rng.choice(HEADERS)
        file_lines = [
            header,
            *(
                _generate_csv_line(rng, header)
                for _ in range(400 if file_id == 7 else rng.choice([0, 3, 40]))
            ),
        ]
        first_line_number = 2 if file_id % 17 == 0 else 1
        lines += [
            (file_id, line_number, text)
            for line_number, text in enumerate(file_lines, start=first_line_number)
        ]
    return files, lines


def _generate_csv_line(rng: random.Random, header: str) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    values = dict(zip(APPOINTMENT_COLUMNS, _generate_appointment(rng)))
    fields = [
        "" if values.get(name) is None else str(values[name])
        for name in header.split(",")
    ]
    needs_quotes = [
        bool(set(field) & set('",')) or rng.random() < 0.2 for field in fields
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if quoted else field
        for field, quoted in zip(fields, needs_quotes)
    )


def _sample_filter_values(rng: random.Random, values: list) -> list | None:
    return (
        None
        if rng.random() < 0.35
        else rng.choices([*values, "Unknown"], k=rng.choice([0, 1, 3, 3, 8, 8]))
    )
