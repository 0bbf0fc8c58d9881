"""End-to-end tests of CLI commands in typical workflows."""

import re

import pytest

from slotlens.cli import main
from slotlens.sources.intake import HEADER_LINE
from slotlens.sources.stored import VersionedTable


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_dashboard_refreshes_from_summary(run, small_data, tmp_path):
    run(
        "merge-summary",
        f"{small_data}/appointments.parquet",
        tmp_path / "summary",
        "--batch",
        "first",
    )
    output = run(
        "dashboard",
        tmp_path / "summary",
        tmp_path / "dashboard",
        "--from-summary",
        "--channels",
    )
    assert "holds no appointments" in output


def test_sync_mirrors_folder_and_quarantine_reports_source_file(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(
        f'{HEADER_LINE}\n"Town, XX",b,c,,50,d\ndamaged for the test\n'
    )
    assert "loaded" in run("sync", tmp_path / "inbox", tmp_path / "mirror", "--compact")
    assert "Town, XX" in run("scorecards", tmp_path / "mirror", tmp_path / "scorecards")
    assert re.search(
        r"monday.csv\| +3\|bad_shape",
        run("quarantine", tmp_path / "inbox", tmp_path / "quarantine"),
    )


def test_by_header_reads_single_file_with_reordered_columns(run, tmp_path):
    (tmp_path / "own.csv").write_text(
        ",".join(reversed(HEADER_LINE.split(","))) + "\nCancelled,50,,c,b,Town\n"
    )
    assert re.search(
        r"Town\| +100.0", run("center-report", tmp_path / "own.csv", "--by-header")
    )
    output = run(
        "dashboard", tmp_path / "own.csv", tmp_path / "dashboard", "--by-header"
    )
    assert (
        "1 good" in output
        and "trend cannot be drawn" in output
        and "Appointments: 1" in output
    )


def test_publish_reports_output_path_and_row_count(run, small_data, tmp_path):
    assert re.search(
        r"/current\| +10000\|",
        run("publish", f"{small_data}/appointments.parquet", tmp_path),
    )


def test_save_writes_full_query_result(spark, run, small_data, tmp_path):
    run("--rows", 1, "--save", tmp_path, "query", "booking_cap_sweep", small_data)
    assert VersionedTable(spark, tmp_path).read().count() == 99


def test_missing_table_exits_with_error_message(spark, capsys, tmp_path):
    assert main(["bucket-rates", str(tmp_path)]) == 1
    assert "no table has been loaded" in capsys.readouterr().err


def test_stored_table_can_be_queried_by_name(run, small_data, tmp_path):
    assert re.search(
        r"terms\| +16\|",
        run("store", f"{small_data}/glossary_terms.parquet", tmp_path, "terms"),
    )
    assert "16|" in run("ask", tmp_path, "SELECT count(*) FROM terms")


def test_changes_and_history_report_their_results(run, odd_data, tmp_path):
    assert re.search("(?s)refused.*unchanged_n.*old_n", run("changes", odd_data))
    assert "valid_from" in run(
        "history",
        f"{odd_data}/booking_events.parquet",
        tmp_path,
        "--as-of",
        "2025-03-02",
    )
