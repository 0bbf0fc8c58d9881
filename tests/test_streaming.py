"""Test that streaming results match batch results across micro-batches, restarts and a mid-batch failure."""

import os
import time
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from slotlens.plans import streams
from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    BOOKING_EVENTS_SCHEMA,
    CENTER,
    TABLE_SCHEMAS,
)
from slotlens.sources.intake import HEADER_LINE
from slotlens.sources.tables import stream_parquet
from slotlens.streaming.bookings import BookingMatrix, DailyOutcomes
from slotlens.streaming.centers import CenterSeverity, HighRiskAlerts
from slotlens.streaming.ingest import CsvIngest
from slotlens.streaming.sessions import EditSessions
from tests.builders import (
    DEFAULT_DATE,
    DEFAULT_TIMESTAMP,
    make_event,
    events,
    group,
    rows,
    write_parquet,
)
from tests.comparison import assert_matches_sql
from tests.failures import stopped_before_publishing


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file to the source directory, runs the job to completion and reads its output."""
    source_dir = tmp_path / "source"

    def run_batch(job, schema, batch_rows):
        write_parquet(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            schema,
            batch_rows,
        )
        job.start(stream_parquet(spark, str(source_dir), schema)).awaitTermination()
        return job.read()

    return run_batch


@pytest.mark.parametrize(
    "job_type, table, last_output, statement",
    [
        (CenterSeverity, "appointments", "centers", streams.STREAM_CENTER_SEVERITY_SQL),
        (HighRiskAlerts, "appointments", "alerts", streams.STREAM_HIGH_RISK_ALERTS_SQL),
        (
            BookingMatrix,
            "booking_events",
            "bookings",
            streams.STREAM_CURRENT_BOOKING_CELLS_SQL,
        ),
        (DailyOutcomes, "booking_events", "days", streams.STREAM_DAILY_OUTCOMES_SQL),
        (CsvIngest, "csv_lines", "ledger", streams.STREAM_CSV_INGEST_SQL),
    ],
    ids=["severity", "alerts", "matrix", "daily", "ingest"],
)
def test_stream_matches_batch_sql_after_failure_and_restart(
    spark, odd_data, tmp_path, job_type, table, last_output, statement
):
    full_table = pq.read_table(f"{odd_data}/{table}.parquet")
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    ids = (
        full_table["file_id"].to_pylist()
        if table == "csv_lines"
        else range(full_table.num_rows)
    )

    def restart_with(*parts: int):
        for part in parts:
            pq.write_table(
                full_table.filter([i % 3 == part for i in ids]),
                source_dir / f"{part}.parquet",
            )
        job = job_type(spark, str(tmp_path / "out"))
        job.start(
            stream_parquet(
                spark, str(source_dir), TABLE_SCHEMAS[table], files_per_batch=1
            )
        ).awaitTermination()
        return job.read()

    restart_with(0)
    with stopped_before_publishing(last_output):
        restart_with(1)
    assert_matches_sql(restart_with(2), statement, odd_data)


def test_alerts_are_retracted_and_far_future_date_does_not_drop_rows(
    spark, tmp_path, deliver
):
    job = HighRiskAlerts(spark, str(tmp_path / "out"))
    initial_alerts = deliver(
        job, APPOINTMENTS_SCHEMA, group(10, 30) + group(1, 1, day=date(2099, 12, 31))
    )
    assert sorted(rows(initial_alerts, "window_end")) == [
        (DEFAULT_DATE + timedelta(days=i),) for i in range(7)
    ]
    updated_alerts = deliver(
        job, APPOINTMENTS_SCHEMA, group(0, 10, day=DEFAULT_DATE - timedelta(days=1))
    )
    assert rows(updated_alerts, "window_end", "n") == [
        (DEFAULT_DATE + timedelta(days=6), 30)
    ]


def test_booking_update_changes_cell_and_stale_event_is_ignored(
    spark, tmp_path, deliver
):
    job = BookingMatrix(spark, str(tmp_path / "out"))
    assert rows(
        deliver(job, BOOKING_EVENTS_SCHEMA, [make_event(1, 1, outcome="Cancelled")])
    ) == [("Check", "40-60", 1, 1, 100.0)]
    for event in (
        make_event(2, 1, load=120.0),
        make_event(3, 1, DEFAULT_TIMESTAMP - timedelta(days=30), load=10.0),
    ):
        assert rows(deliver(job, BOOKING_EVENTS_SCHEMA, [event])) == [
            ("Check", "80-100", 1, 0, 0.0)
        ]


def test_late_events_are_written_to_side_output_exactly_once(spark, tmp_path, deliver):
    job = DailyOutcomes(spark, str(tmp_path / "out"))
    on_time = make_event(1, 1, delay=timedelta(hours=72), outcome="Cancelled")
    late = make_event(2, 2, delay=timedelta(hours=72, seconds=1), outcome="Cancelled")
    for _ in range(2):
        assert rows(deliver(job, BOOKING_EVENTS_SCHEMA, [on_time, late, late])) == [
            (DEFAULT_DATE, "Desk", 1, 1, 0, 0, 1)
        ]
    assert rows(job.late_events.read(), "event_id") == [(2,)]


def test_csv_files_in_watched_folder_are_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "inbox"
    job = CsvIngest(spark, str(tmp_path / "out"))
    folder.mkdir()
    (folder / "a.csv").write_text(
        f'{HEADER_LINE}\n"A, XX",b,c,2025-03-01,5,Cancelled\ndamaged for the test\n'
    )
    job.watch(str(folder)).awaitTermination()
    (folder / "b.csv").write_text("B,b,c,2025-03-01,5,Cancelled\n")
    job.watch(str(folder)).awaitTermination()

    assert rows(job.appointments.read(), "line_no", CENTER) == [(2, "A, XX")]
    assert sorted(rows(job.quarantine.read(), "line_no", "reason")) == [
        (1, "bad_header"),
        (3, "bad_shape"),
    ]
    assert sorted(rows(job.read(), "loaded_n", "cancelled_n", "refused_n")) == [
        (0, 0, 1),
        (1, 1, 1),
    ]
    for table in (job.quarantine, job):
        assert sorted(rows(table.read(), "file_path")) == [
            (f"file:{folder}/a.csv",),
            (f"file:{folder}/b.csv",),
        ]


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    folder = tmp_path / "inbox"
    job = CsvIngest(spark, str(tmp_path / "out"))
    folder.mkdir()
    for name, age in (
        ("fresh.csv", timedelta(0)),
        ("from the archive.csv", timedelta(days=400)),
    ):
        (folder / name).write_text(f"{HEADER_LINE}\nA,b,c,,,d\n")
        os.utime(folder / name, (time.time() - age.total_seconds(),) * 2)
        job.watch(str(folder)).awaitTermination()
    assert job.appointments.row_count() == 2


def test_watermark_closes_sessions_and_late_events_produce_corrections(spark, tmp_path):
    job = EditSessions(
        spark, str(tmp_path / "out"), timedelta(hours=1), max_delay=timedelta(hours=10)
    )
    all_events = []

    def at_hour(hours: float):
        return DEFAULT_TIMESTAMP + timedelta(hours=hours)

    def run_and_get_state_metrics(*batch) -> tuple[int, int]:
        all_events.extend(batch)
        write_parquet(
            tmp_path / "source" / f"{len(all_events)}.parquet",
            BOOKING_EVENTS_SCHEMA,
            list(batch),
        )
        query = job.start(
            stream_parquet(spark, str(tmp_path / "source"), BOOKING_EVENTS_SCHEMA)
        )
        query.awaitTermination()
        operators_by_batch = [
            progress.stateOperators
            for progress in query.recentProgress
            if progress.stateOperators
        ]
        num_dropped = sum(
            op.numRowsDroppedByWatermark
            for operators in operators_by_batch
            for op in operators
        )
        return sum(op.numRowsTotal for op in operators_by_batch[-1]), num_dropped

    assert run_and_get_state_metrics(
        make_event(1, 7, at_hour(0)),
        make_event(2, 7, at_hour(2), outcome="Cancelled"),
        make_event(3, 8, at_hour(0)),
    ) == (6, 0)
    assert (
        run_and_get_state_metrics(
            make_event(4, 7, at_hour(1)), make_event(1, 7, at_hour(0))
        )
        == (6, 0)
        and rows(job.read()) == []
    )
    assert run_and_get_state_metrics(make_event(5, 9, at_hour(30))) == (2, 0)
    assert run_and_get_state_metrics(make_event(6, 8, at_hour(0.5))) == (2, 1)
    assert sorted(rows(job.read())) == [
        (7, at_hour(0), at_hour(2), 3, "Cancelled"),
        (8, at_hour(0), at_hour(0), 1, None),
    ]
    assert rows(job.corrections(events(spark, *all_events))) == [
        (8, at_hour(0), at_hour(0.5), 2, None)
    ]
