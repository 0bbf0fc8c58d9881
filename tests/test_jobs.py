"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotlens.jobs import dashboard, full_run, load, publish, summary, upsert
from slotlens.jobs.reload import InboxMirror
from slotlens.operators.prepare import Selection
from slotlens.operators.rates import EMPTY_NOTICE, kpi_summary
from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    CENTER,
    GLOSSARY_TERMS_SCHEMA,
    OUTCOME,
    TYPE,
    SchemaError,
)
from slotlens.sources.catalog import read_dataset
from slotlens.sources.inbox import FolderInbox, TableInbox
from slotlens.sources.intake import HEADER_LINE
from slotlens.sources.stored import VersionedTable
from tests.builders import (
    make_appointment,
    appointments,
    collect_multiset,
    make_event,
    events,
    make_df,
    group,
    inbox,
    rows,
    write_parquet,
)
from tests.failures import stopped_before_publishing


def make_csv_lines(*centers: str) -> list[str]:
    return [
        HEADER_LINE,
        *(f"{center},Check,Desk,2025-03-01,50,Cancelled" for center in centers),
    ]


def list_paths_recursively(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_load_uses_latest_file_per_path_and_reports_rejects(spark, tmp_path):
    source_inbox = inbox(
        spark,
        (1, "a.csv", make_csv_lines("old")),
        (2, "a.csv", [*make_csv_lines("A", "A"), "damaged for the test"]),
        (3, "b.csv", make_csv_lines("B")),
        (4, "b.csv", make_csv_lines("B")[1:]),
        (5, "c.csv", []),
    )
    with stopped_before_publishing():
        load.load_inbox(source_inbox, str(tmp_path))
    for _ in range(2):
        report = load.load_inbox(source_inbox, str(tmp_path))
        assert rows(load.query_rate_by_center(spark)) == [("A", 100.0, 2)]
    assert sorted(rows(report.refused_files, "file_path")) == [("b.csv",), ("c.csv",)]
    assert str(report).startswith(
        "3 files, 2 refused; 5 lines: 1 headers, 2 good, 2 refused"
    )
    assert rows(load.query_stored_bucket_rates(spark.newSession(), str(tmp_path))) == [
        ("40-60", 100.0, 2, 2)
    ]


def test_dashboard_writes_all_panels_with_consistent_riskiest_cell(spark, tmp_path):
    selected_rows = group(3, 30, load=45.0), group(9, 30, kind="Tow", load=55.0)
    source_df = appointments(
        spark, *selected_rows, group(30, 30, kind="Rim", channel="Van")
    )
    snapshot = dashboard.refresh_dashboard(
        source_df, Selection(channels=["Desk"]), str(tmp_path)
    )
    assert [
        name for name in snapshot.panel_names if snapshot.panel(name).isEmpty()
    ] == ["notice"]
    assert {"Van", "Rim"} < {
        row.value for row in snapshot.panel("filter_options").collect()
    }
    assert rows(snapshot.panel("heatmap").filter("is_highest"), TYPE) == [("Tow",)]
    assert rows(
        snapshot.panel("kpis"), "total_appointments", "riskiest_type", "riskiest_rate"
    ) == [(60, "Tow", 30.0)]
    findings = (
        snapshot.panel("findings")
        .filter("kind IN ('headline', 'riskiest_cell')")
        .collect()
    )
    assert len(findings) == 3 and all("Tow at 40-60%" in row.text for row in findings)


def test_refresh_detects_source_change_and_shows_only_notice_for_empty_selection(
    spark, tmp_path
):
    source_path = tmp_path / "source.parquet"
    output_dir = str(tmp_path / "out")
    selection = Selection(centers=["A"])
    for center in ("A", "B"):
        write_parquet(source_path, APPOINTMENTS_SCHEMA, group(1, 2, center=center))
        dashboard.refresh_dashboard(
            spark.read.parquet(str(source_path)), selection, output_dir
        )
    snapshot = dashboard.Dashboard(spark, output_dir)
    assert rows(snapshot.panel("notice")) == [(EMPTY_NOTICE,)]
    assert snapshot.panel("findings").isEmpty() and snapshot.overview().isEmpty()


@pytest.mark.parametrize("is_large", [False, True])
def test_single_band_produces_findings_and_no_trend_notice(
    spark, request, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    source_df = appointments(
        spark, group(3, 30), *(group(0, 4, center=f"{i}", load=90.0) for i in range(7))
    )
    snapshot = dashboard.refresh_dashboard(source_df, Selection(), str(tmp_path))
    assert (
        "trend cannot be drawn" in snapshot.panel("notice").first().text
        and snapshot.panel("findings").count() == 11
    )


def test_refresh_spark_job_count_is_bounded(spark, small_data, tmp_path):
    source_df = spark.read.parquet(f"{small_data}/appointments.parquet")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    dashboard.refresh_dashboard(source_df, Selection(), str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        10
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name))
        <= 30
    )


def test_inbox_dashboard_resolves_columns_by_name_and_reports_missing_columns(
    spark, tmp_path
):
    reordered_csv = [
        "note,note," + ",".join(reversed(HEADER_LINE.split(","))),
        "x,y,Completed,50,,Van,Tow,B",
        "too,short",
    ]
    no_channel_csv = [HEADER_LINE.replace("channel,", ""), "C,Check,,50,Cancelled"]
    source_inbox = inbox(
        spark,
        (1, "a", make_csv_lines("old")),
        (2, "a", make_csv_lines("A")),
        (3, "b", reordered_csv),
        (4, "c", no_channel_csv),
    )
    snapshot, report = dashboard.refresh_from_inbox(
        source_inbox, Selection(), str(tmp_path)
    )
    assert sorted(
        rows(snapshot.chart_points().filter("panel IN ('overall', 'center')"))
    ) == [
        ("center", "A", 1, 100.0),
        ("center", "B", 1, 0.0),
        ("overall", "all", 2, 50.0),
    ]
    assert rows(snapshot.panel("refused_files"), "file_path", "missing_columns") == [
        ("c", ["channel"])
    ]
    assert (report.refused_file_n, report.refused_line_n) == (1, 3)


def test_dashboard_rejects_source_missing_required_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="channel"):
        dashboard.refresh_dashboard(
            appointments(spark).drop("channel"), Selection(), str(tmp_path)
        )


def test_interrupted_run_resumes_and_skips_completed_stages(spark, tmp_path):
    events_df = events(
        spark,
        make_event(1, 1, outcome="Cancelled"),
        make_event(2, 2, center=""),
        make_event(3, 3, kind=None, center=None),
    )
    with stopped_before_publishing("matrix_report"):
        full_run.run_reports(events_df, str(tmp_path), "monday")
    completed_stage_paths = {
        stage: list_paths_recursively(tmp_path / stage)
        for stage in ("export", "load", "center_report")
    }

    run_summary_df = full_run.run_reports(events(spark), str(tmp_path), "monday")
    expected_row_counts = {
        "export": 3,
        "load": 3,
        "center_report": 1,
        "matrix_report": 2,
        "bucket_query": 3,
    }
    assert collect_multiset(run_summary_df) == Counter(
        (stage, n, 1) for stage, n in expected_row_counts.items()
    )
    assert all(
        list_paths_recursively(tmp_path / stage) == paths
        for stage, paths in completed_stage_paths.items()
    )
    assert collect_multiset(
        full_run.run_reports(events(spark), str(tmp_path), "tuesday"), "n"
    ) == {(0,): 5}


def test_run_fails_on_row_count_mismatch(spark, tmp_path):
    VersionedTable(spark, tmp_path / "load").replace(
        appointments(spark, group(0, 1)), "monday"
    )
    with pytest.raises(full_run.RowCountError, match="exported 2 rows but loaded 1"):
        full_run.run_reports(
            events(spark, make_event(1, 1), make_event(2, 2)), str(tmp_path), "monday"
        )


def test_mirror_replaces_changed_paths_and_keeps_existing_rows_for_rejected_files(
    spark, tmp_path
):
    initial_files = [
        (1, "same", make_csv_lines("S")),
        (2, "fixed", make_csv_lines("F1", "F1")),
        (3, "broken", make_csv_lines("B")),
    ]
    initial_files.append((4, "emptied", make_csv_lines("E")))
    new_files = [
        (5, "fixed", make_csv_lines("F2")),
        (6, "broken", ["no header"]),
        (7, "emptied", make_csv_lines()),
        (8, "new", []),
    ]
    mirror = InboxMirror(spark, str(tmp_path))
    mirror.sync(inbox(spark, *initial_files))
    assert sorted(rows(mirror.sync(inbox(spark, *initial_files, *new_files)))) == [
        ("broken", "refused", 3, 1, 1),
        ("emptied", "loaded", 7, 0, 0),
        ("fixed", "loaded", 5, 1, 1),
        ("new", "refused", None, 0, 0),
        ("same", "unchanged", 1, 1, 1),
    ]

    paths_before = list_paths_recursively(tmp_path)
    assert collect_multiset(
        mirror.sync(inbox(spark, *initial_files, *new_files)), "action"
    ) == {("unchanged",): 5}
    assert list_paths_recursively(tmp_path) == paths_before
    mirror.compact()
    assert (
        sorted(rows(mirror.read(), CENTER)) == [("B",), ("F2",), ("S",)]
        and mirror.rows.row_count() == 3
    )


def test_interrupted_folder_sync_does_not_lose_or_duplicate_rows(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    mirror = InboxMirror(spark, str(tmp_path / "mirror"))
    inbox_dir.mkdir()

    def write_to_inbox(name: str, *centers: str) -> FolderInbox:
        (inbox_dir / name).write_text("\n".join(make_csv_lines(*centers)))
        return FolderInbox(spark, str(inbox_dir))

    mirror.sync(write_to_inbox("a.csv", "A1"))
    with stopped_before_publishing("paths"):
        mirror.sync(write_to_inbox("a.csv", "A2", "A2"))
    assert rows(mirror.read(), CENTER) == [("A1",)]
    mirror.sync(write_to_inbox("b b.csv", "B"))
    assert sorted(rows(mirror.read(), CENTER)) == [("A2",), ("A2",), ("B",)]


def test_sync_skips_unchanged_files_between_min_and_max_changed_ids(spark, tmp_path):
    unchanged_files = [(i, f"{i}.csv", make_csv_lines("same")) for i in range(2, 9)]
    mirror = InboxMirror(spark, str(tmp_path))
    mirror.sync(inbox(spark, *unchanged_files))
    updated_inbox = inbox(
        spark,
        (1, "low.csv", make_csv_lines("low")),
        *unchanged_files,
        (9, "high.csv", make_csv_lines("high")),
    )
    guarded_text = F.when(
        F.col("file_id").between(2, 8), F.raise_error("read again")
    ).otherwise(F.col("line_text"))
    guarded_inbox = TableInbox(
        updated_inbox.files,
        updated_inbox.lines.checkpoint().withColumn("line_text", guarded_text),
    )
    assert collect_multiset(mirror.sync(guarded_inbox), "action") == {
        ("unchanged",): 7,
        ("loaded",): 2,
    }


def test_folder_sync_opens_only_changed_files_and_rejects_empty_files(spark, tmp_path):
    inbox_dir = tmp_path / "in box"
    mirror = InboxMirror(spark, str(tmp_path / "mirror"))
    inbox_dir.mkdir()
    for name in ("same.csv", "cut 100%.csv"):
        (inbox_dir / name).write_text("\n".join(make_csv_lines(name)))
    mirror.sync(FolderInbox(spark, str(inbox_dir)))

    (inbox_dir / "cut 100%.csv").write_text("")
    (inbox_dir / "OLD.CSV").write_text("\n".join(make_csv_lines("old")))
    os.utime(inbox_dir / "OLD.CSV", (1000, 1000))
    folder_inbox = FolderInbox(spark, str(inbox_dir))
    folder_inbox.files = folder_inbox.files.checkpoint()
    # Delete the unchanged file so that any attempt to open it fails.
    (inbox_dir / "same.csv").unlink()
    actions = {
        Path(path).name: action
        for path, action in rows(mirror.sync(folder_inbox), "file_path", "action")
    }
    assert actions == {
        "same.csv": "unchanged",
        "cut%20100%25.csv": "refused",
        "OLD.CSV": "loaded",
    }
    assert sorted(rows(mirror.read(), CENTER)) == [
        ("cut 100%.csv",),
        ("old",),
        ("same.csv",),
    ]


def test_upsert_resumes_and_ignores_stale_late_arriving_events(spark, tmp_path):
    january = datetime(2025, 1, 10)
    february = datetime(2025, 2, 10)
    event_rows = [
        make_event(1, 1, january, outcome="Cancelled"),
        make_event(2, 1, february, outcome=None),
        make_event(3, 1, january, delay=timedelta(days=60), outcome="Completed"),
        make_event(4, 2, january, delay=timedelta(days=60), outcome="Completed"),
    ]
    upsert.upsert_by_month(events(spark, event_rows[0]), str(tmp_path))
    with stopped_before_publishing(tmp_path.name):
        upsert.upsert_by_month(events(spark, *event_rows), str(tmp_path))
    assert rows(
        upsert.open_bookings_table(spark, str(tmp_path)).read(), "event_id"
    ) == [(1,)]

    table = upsert.upsert_by_month(events(spark, *event_rows), str(tmp_path))
    assert table.versions.number() == 3
    assert sorted(rows(table.read(), "booking_id", "event_id", OUTCOME)) == [
        (1, 2, None),
        (2, 4, "Completed"),
    ]

    updated_table = upsert.upsert_by_month(
        events(spark, *event_rows, make_event(5, 2, february)), str(tmp_path)
    )
    assert updated_table.versions.number() == 4 and sorted(
        rows(updated_table.read(), "event_id")
    ) == [(2,), (5,)]


def test_upsert_does_not_treat_new_batch_with_same_month_and_count_as_replay(
    spark, tmp_path
):
    for booking_id in (1, 2):
        table = upsert.upsert_by_month(
            events(spark, make_event(booking_id, booking_id)), str(tmp_path)
        )
    assert sorted(rows(table.read(), "booking_id")) == [(1,), (2,)]


def test_summary_merge_is_atomic_and_idempotent(spark, tmp_path):
    second_batch_df = appointments(spark, group(0, 2, center=None), group(0, 1))
    table = summary.merge_appointments(
        appointments(spark, group(1, 1, center=None)), str(tmp_path), "one"
    )
    with stopped_before_publishing():
        summary.merge_appointments(second_batch_df, str(tmp_path), "two")
    assert rows(table.read(), "n") == [(1,)]
    for _ in range(2):
        summary.merge_appointments(second_batch_df, str(tmp_path), "two")
    assert set(rows(table.read(), CENTER, "n")) == {(None, 3), ("A, XX", 1)}
    assert rows(kpi_summary(table.read())) == [(4, 25.0, "Watch", 50.0)]


def test_scorecards_are_partitioned_by_region_and_overwrite_previous_output(
    spark, tmp_path
):
    for centers in (["Gone, QQ"], ["A, NA", "B, NA", "c, xx", "D, XX\n"]):
        publish.publish_scorecards(
            appointments(spark, [make_appointment(center=name) for name in centers]),
            str(tmp_path),
        )
    assert {path.name for path in tmp_path.glob("current/region=*")} == {
        "region=NA",
        "region=unknown",
    }
    assert collect_multiset(read_dataset(spark, str(tmp_path)), "region") == {
        ("NA",): 2,
        ("unknown",): 2,
    }
    assert Counter(pq.read_table(tmp_path / "current")["region"].to_pylist()) == {
        "NA": 2,
        "unknown": 2,
    }


def test_standardized_output_preserves_all_rows_and_unmatched_values(spark, tmp_path):
    glossary_df = make_df(
        spark,
        GLOSSARY_TERMS_SCHEMA,
        [("Cancelled", OUTCOME, None), ("Check", TYPE, None)],
    )
    raw_outcomes = [
        " CANCELLED ",
        " CANCELLED ",
        "Canceled",
        "\tcancelled",
        "check",
        None,
    ]
    source_df = appointments(
        spark,
        [make_appointment(kind="check", outcome=outcome) for outcome in raw_outcomes],
    )
    publish.publish_standardized(source_df, glossary_df, str(tmp_path))
    expected = [
        make_appointment(outcome=outcome)
        for outcome in ["Cancelled", "Cancelled", *raw_outcomes[2:]]
    ]
    assert collect_multiset(VersionedTable(spark, tmp_path).read()) == Counter(expected)
