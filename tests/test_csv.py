"""Test CSV reading and writing. The malformed lines are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from slotlens.jobs.inbox_reports import quarantine_lines, read_all_layouts
from slotlens.sources.inbox import FolderInbox
from slotlens.sources.intake import HEADER_LINE, CsvBatch, get_valid_rows
from slotlens.sources.stored import VersionedTable
from tests.builders import (
    DEFAULT_DATE,
    appointments,
    collect_multiset,
    csv_lines,
    group,
    rows,
)

SWAPPED_HEADER = HEADER_LINE.replace(
    "appointment_type,channel", "channel,appointment_type"
)

EXPECTED_STATUS_BY_LINE = {
    '"Town, XX","19"" rim", NA ,2024-02-29,-1.50,Cancelled': "good",
    ',"",,"","",': "good",
    "": "bad_shape",
    '"Town, XX,a,b,2025-03-01,5,c': "bad_shape",
    "Town, XX,a,b,2025-03-01,5,c": "bad_shape",
    '19" rim,a,b,2025-03-01,5,c': "bad_shape",
    'a,b,c,2025-03-01,5,"d"e': "bad_shape",
    "a,b,c,2025-02-29,NaN,d": "bad_date",
    "a,b,c,2025-3-7,5,d": "bad_date",
    HEADER_LINE: "bad_date",
    "a,b,c,2025-03-01,87.5%,d": "bad_number",
    "a,b,c,2025-03-01,1e2,d": "bad_number",
}

special_char_text = st.text(alphabet=' a,"\\#\t\u00e9\U0001f527', max_size=6)


def test_each_line_gets_first_matching_validation_status(spark):
    validated_df = CsvBatch(
        csv_lines(spark, {1: [HEADER_LINE, *EXPECTED_STATUS_BY_LINE]})
    ).lines.orderBy("line_no")
    assert [row.verdict for row in validated_df.collect()] == [
        "header",
        *EXPECTED_STATUS_BY_LINE.values(),
    ]
    assert rows(get_valid_rows(validated_df)) == [
        (1, 2, "Town, XX", '19" rim', " NA ", date(2024, 2, 29), -1.5, "Cancelled"),
        (1, 3, None, None, None, None, None, None),
    ]


def test_long_fields_are_not_truncated(spark):
    lines = [HEADER_LINE, '"' + 'a,""' * 200_000 + '",b,c,,,d', '"' + '""' * 200_000]
    assert rows(
        get_valid_rows(CsvBatch(csv_lines(spark, {1: lines})).lines), "service_center"
    ) == [('a,"' * 200_000,)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(special_char_text, special_char_text, special_char_text),
        min_size=60,
        max_size=60,
    ),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, text_fields, quote_all):
    records = [
        (center, appointment_type, "Desk", DEFAULT_DATE, 5.5, outcome)
        for center, appointment_type, outcome in text_fields
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    parsed_df = get_valid_rows(
        CsvBatch(
            csv_lines(spark, {1: [HEADER_LINE, *buffer.getvalue().splitlines()]})
        ).lines
    )
    assert [row[2:] for row in sorted(rows(parsed_df))] == [
        tuple(value or None for value in row) for row in records
    ]


def test_quarantine_report_accounts_for_every_line(spark, tmp_path):
    lines_df = csv_lines(
        spark,
        {1: [HEADER_LINE, *EXPECTED_STATUS_BY_LINE], 2: [SWAPPED_HEADER, "a,b,c,,,d"]},
    )
    quarantined_df, report = quarantine_lines(lines_df, str(tmp_path))
    assert report.lines_by_verdict == Counter(
        ["header", *EXPECTED_STATUS_BY_LINE.values(), "bad_header", "bad_header"]
    )
    assert (
        report.refused_line_n
        == quarantined_df.count()
        == VersionedTable(spark, tmp_path).row_count()
    )
    assert (report.file_n, report.refused_file_n, rows(report.refused_files)) == (
        2,
        1,
        [(2,)],
    )


def test_header_mapping_reads_alternate_layouts_and_records_rejected_files(
    spark, tmp_path
):
    files = {
        1: [SWAPPED_HEADER, "A,Desk,Check,,,x"],
        2: ["bay_no," + HEADER_LINE.replace("channel,", ""), "7,A,Check,,,x"],
        3: [HEADER_LINE + ",channel", "A,Check,Desk,,,x,Desk"],
        4: ["A,Check,Desk,,,x"],
    }
    parsed_df = read_all_layouts(csv_lines(spark, files), str(tmp_path))
    assert sorted(rows(parsed_df, "file_id", "appointment_type", "channel")) == [
        (1, "Check", "Desk"),
        (2, "Check", None),
    ]
    assert sorted(rows(VersionedTable(spark, tmp_path).read())) == [(3,), (4,)]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    lines_by_file = {
        "big.csv": [f"line {i}" if i % 50 else "" for i in range(1, 3000)],
        "deep/small.csv": ["x", "y"],
    }
    (tmp_path / "deep").mkdir()
    (tmp_path / "notes.txt").write_text("not a delivery")
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    configure({"spark.sql.files.maxPartitionBytes": 2000})

    folder = FolderInbox(spark, str(tmp_path))
    lines = folder.read_lines().join(folder.files, ["file_id", "file_path"])
    assert collect_multiset(lines, "file_path", "line_no", "line_text") == Counter(
        (f"file:{tmp_path / name}", line_no, text)
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=1)
    )


def test_rejects_file_with_missing_first_line(spark):
    batch = CsvBatch(
        csv_lines(spark, {1: ["lost", HEADER_LINE, "a,b,c,,,d"]}).filter("line_no > 1")
    )
    assert collect_multiset(batch.lines, "verdict") == {("bad_header",): 2} and rows(
        batch.refused_files
    ) == [(1,)]
