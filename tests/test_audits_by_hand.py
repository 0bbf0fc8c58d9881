"""Test CSV audits and data quality checks against hand-computed values. The malformed input is synthetic."""

from datetime import date

from slotlens.operators import csv_audit, quality
from slotlens.schema import (
    CENTER,
    CHANNEL,
    DATE,
    GLOSSARY_TERMS_SCHEMA,
    OUTCOME,
    TYPE,
    UTILIZATION,
)
from slotlens.sources.intake import HEADER_LINE
from tests.builders import (
    DEFAULT_DATE,
    NAN,
    make_appointment,
    appointments,
    csv_lines,
    make_df,
    inbox,
    rows,
)


def test_detects_schema_drift_against_expected_columns_and_previous_version(spark):
    reordered = ",".join(reversed(HEADER_LINE.split(",")))
    headers = [
        HEADER_LINE,
        HEADER_LINE,
        reordered,
        HEADER_LINE.replace("channel", "Channel,bay_no"),
    ]
    source = inbox(
        spark,
        *((i, "a.csv", [header]) for i, header in enumerate(headers)),
        (9, "b.csv", [])
    )
    assert [
        row[2:]
        for row in sorted(
            rows(csv_audit.detect_schema_drift(source.files, source.lines))
        )
    ] == [
        ("ok", "", 0, None),
        ("ok", "", 0, False),
        ("reordered", "", 0, True),
        ("changed", "channel", 2, True),
        ("no_header", HEADER_LINE, 0, None),
    ]


def test_type_inference_falls_back_to_string_on_one_mismatch_and_ignores_malformed_lines(
    spark,
):
    lines = [
        "a,b,c,outcome_status",
        '1.5,2025-03-01,5,""',
        '"-2",,5%,',
        "x,y,z",
        'x,y,z,"open',
    ]
    types_df = csv_audit.infer_column_types(
        csv_lines(spark, {1: lines, 2: ["a,b", "1,2"]})
    )
    assert [row[2:] for row in sorted(rows(types_df))] == [
        ("a", "double", 0, 2),
        ("b", "date", 1, 1),
        ("c", "string", 0, 2),
        ("outcome_status", "unknown", 2, 0),
    ]


def test_quality_checks_count_failed_rows_independently(spark):
    terms = [
        ("Check", TYPE, None),
        ("Desk", CHANNEL, None),
        ("Completed", OUTCOME, None),
    ]
    glossary_df = make_df(spark, GLOSSARY_TERMS_SCHEMA, terms)
    utilization_rows = [
        make_appointment(load=utilization)
        for utilization in (0.0, 100.0, 100.1, -1.0, NAN)
    ]
    invalid_rows = [
        make_appointment(
            center="",
            kind="Desk",
            channel="",
            day=date(2025, 3, 2),
            outcome="completed",
        ),
        (None,) * 6,
    ]
    checks = rows(
        quality.run_quality_checks(
            appointments(spark, utilization_rows, invalid_rows),
            glossary_df,
            DEFAULT_DATE,
            DEFAULT_DATE,
        )
    )
    assert {n for *_, n in checks} == {7}
    assert {(column, problem): failed_n for column, problem, failed_n, _ in checks} == {
        **{(column, "missing"): 1 for column in (CENTER, TYPE, CHANNEL, DATE, OUTCOME)},
        **{(column, "unknown_term"): 1 for column in (TYPE, CHANNEL, OUTCOME)},
        (UTILIZATION, "missing"): 2,
        (UTILIZATION, "out_of_range"): 2,
        (UTILIZATION, "zero"): 1,
        (DATE, "out_of_range"): 1,
    }
