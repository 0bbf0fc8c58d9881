"""Test the minimum sample size rules for headline metrics and the findings text generated from them."""

from collections import defaultdict

import pytest

from slotlens.operators import matrix, workload
from slotlens.operators.centers import top_risk_cells
from slotlens.operators.findings import UNNAMED_LABEL, findings
from slotlens.operators.prepare import Selection, filter_dimensions
from slotlens.plans import dashboard, selections
from slotlens.schema import TYPE
from slotlens.sources.tables import read_appointments
from tests.builders import appointments, group, rows
from tests.comparison import connect_duckdb

BUCKET_UTILIZATIONS = (20.0, 50.0, 70.0, 90.0)


def make_appointments_by_bucket(spark, *bucket_counts):
    """Build appointments from a (cancelled, n) pair for each of the four buckets. Pass None for an empty bucket."""
    return appointments(
        spark,
        *(
            group(*counts, load=utilization)
            for counts, utilization in zip(bucket_counts, BUCKET_UTILIZATIONS)
            if counts
        ),
    )


def texts(df) -> dict[tuple[str, str], str]:
    return {(row.section, row.kind): row.text for row in df.collect()}


def test_small_sample_cell_is_shown_but_excluded_from_headline(spark):
    source_df = appointments(spark, group(29, 29, kind="A"), group(3, 30, kind="B"))
    assert rows(matrix.riskiest_cell(source_df)) == [("B", "40-60", 10.0, 30, False)]
    assert sorted(rows(matrix.heatmap_cells(source_df))) == [
        (
            "A",
            "40-60",
            100.0,
            29,
            None,
            1.0,
            False,
            "100.0% cancelled (29 appointments)",
        ),
        (
            "B",
            "40-60",
            10.0,
            30,
            10.0,
            0.1,
            True,
            "10.0% cancelled (30 appointments) (highest in the dataset)",
        ),
    ]
    assert rows(top_risk_cells(source_df), "position", TYPE, "used_fallback") == [
        (1, "B", False)
    ]


def test_riskiest_cell_falls_back_to_small_sample_cells(spark):
    source_df = appointments(
        spark,
        group(1, 4, kind="A"),
        group(1, 2, kind="B", load=90.0),
        group(1, 2, kind="B"),
    )
    assert rows(matrix.riskiest_cell(source_df)) == [("B", "40-60", 50.0, 2, True)]


def test_color_scale_maximum_is_at_least_one_percent(spark):
    assert rows(
        matrix.heatmap_cells(appointments(spark, group(1, 200))), "intensity"
    ) == [(0.5,)]


def test_sparse_pivot_has_all_columns_with_null_for_missing_cells(spark):
    source_df = appointments(
        spark, group(0, 3, kind="B", load=90.0), group(1, 2, kind="A", load=20.0)
    )
    assert matrix.rate_pivot(source_df).columns == [
        TYPE,
        "b_0_40",
        "b_40_60",
        "b_60_80",
        "b_80_100",
    ]
    assert rows(matrix.rate_pivot(source_df)) == [
        ("A", 50.0, None, None, None),
        ("B", None, None, None, 0.0),
    ]
    assert rows(matrix.count_pivot(source_df)) == [
        ("A", 2, None, None, None),
        ("B", None, None, None, 3),
    ]


@pytest.mark.parametrize(
    "shares, expected",
    [
        (
            ((99, 99), (10, 100), (50, 100), (11, 100)),
            ("40-60", "80-100", True, False, False),
        ),
        (
            ((1, 100), (99, 99), (2, 100), (3, 100)),
            ("0-40", "80-100", True, True, False),
        ),
        (((1, 100), (2, 100), (2, 100), None), ("0-40", "60-80", True, False, False)),
        (((1, 2), None, None, (20, 100)), ("0-40", "80-100", False, False, True)),
        ((None, None, None, (20, 100)), ("80-100", "80-100", False, False, True)),
        (((333, 1000), None, None, (100, 300)), ("0-40", "80-100", True, True, False)),
    ],
)
def test_workload_effect_compares_unrounded_rates_of_lowest_and_highest_well_sampled_buckets(
    spark, shares, expected
):
    columns = (
        "low_bucket",
        "high_bucket",
        "rises_with_workload",
        "rises_at_every_step",
        "used_fallback",
    )
    assert rows(
        workload.compare_buckets(make_appointments_by_bucket(spark, *shares)), *columns
    ) == [expected]


def test_headline_reports_rate_increase_with_workload(spark):
    source_df = appointments(
        spark,
        group(100, 1000, load=20.0),
        group(80, 200, kind="Tow", channel="Van", load=90.0),
    )
    findings_df = findings(source_df)
    assert rows(findings_df, "section", "position") == list(
        zip(
            ["headline"] * 2 + ["kpi"] * 4 + ["caption"] + ["insight"] * 4, range(1, 12)
        )
    )
    text = texts(findings_df)
    assert (
        text["headline", "headline"]
        == "Cancellations go up with technician workload, from 10.0% to 40.0%"
    )
    assert text["kpi", "total_appointments"] == "Appointments: 1,200"
    assert text["kpi", "cancellation_rate"] == "Cancellation rate: 15.0% (Low risk)"
    assert text["kpi", "avg_utilization"] == "Mean technician utilization: 31.7%"
    assert (
        "Van cancels most (40.0%) and Desk least (10.0%)"
        in text["insight", "channel_effect"]
    )
    for key in [
        ("headline", "sub_line"),
        ("kpi", "riskiest_cell"),
        ("insight", "riskiest_cell"),
    ]:
        assert "Tow at 80-100% utilization" in text[key] and "40.0%" in text[key]


def test_headline_falls_back_to_riskiest_cell(spark):
    source_df = appointments(
        spark, group(1, 16, kind="100% {odd}", channel=None, load=20.0)
    )
    text = texts(findings(source_df))
    assert (
        text["headline", "headline"]
        == "Cancellations peak at 6.2%, for 100% {odd} at 0-40% utilization"
    )
    assert (
        text["insight", "channel_effect"]
        == "None of these appointments names its channel."
    )
    assert "no other workload" in text["insight", "workload_effect"]
    assert len(text) == 11 and all(text.values())


def test_findings_omit_workload_comparison_for_single_bucket(spark):
    source_df = appointments(spark, group(12, 40, kind="", channel=" "), group(4, 40))
    assert list(texts(findings(source_df)).values()) == [
        "Cancellations peak at 30.0%, for (unnamed) at 40-60% utilization",
        "Only 40-60% utilization is observed here, so workloads cannot be compared.",
        "Appointments: 80",
        "Cancellation rate: 20.0% (Watch)",
        "Mean technician utilization: 50.0%",
        "Riskiest combination: 30.0% ((unnamed) at 40-60% utilization)",
        "At 40-60% utilization, the only workload here, the rate is highest for (unnamed).",
        "20.0% of appointments are cancelled at 40-60% utilization, and there is no other workload to compare that "
        "with.",
        "(unnamed) at 40-60% utilization loses 30.0% of its 40 appointments, so it is the first place to add slack.",
        "By channel, (unnamed) cancels most (30.0%) and Desk least (10.0%).",
        "Overall 20.0% of appointments are cancelled; whether workload plays a part cannot be told.",
    ]


def test_findings_do_not_compare_a_channel_with_itself(spark):
    text = texts(
        findings(make_appointments_by_bucket(spark, (3, 4), None, None, (1, 4)))
    )
    assert (
        text["insight", "channel_effect"]
        == "The only channel here, Desk, has a rate of 50.0%."
    )
    assert text["insight", "workload_effect"].endswith(
        "and 25.0% at 80-100%, so there is no rise with workload."
    )


@pytest.mark.parametrize(
    "groups", [[], [group(1, 2, load=0.0)]], ids=["no rows", "no buckets"]
)
def test_findings_are_empty_without_cells(spark, groups):
    assert rows(findings(appointments(spark, *groups))) == []


def test_findings_match_dashboard_panel_values(spark, odd_data):
    with connect_duckdb(odd_data) as conn:
        [(total, rate, severity, utilization)] = conn.sql(
            dashboard.KPI_SUMMARY_SQL
        ).fetchall()
        [(appointment_type, bucket, cell_rate, _, _)] = conn.sql(
            dashboard.RISKIEST_CELL_SQL
        ).fetchall()
        [(selected_n, _)] = conn.sql(dashboard.SELECTION_STATUS_SQL).fetchall()
    text = texts(dashboard.dashboard_findings(spark, odd_data))
    assert text["kpi", "total_appointments"].endswith(f" {total:,}")
    assert text["kpi", "cancellation_rate"].endswith(f" {rate:.1f}% ({severity})")
    assert text["kpi", "avg_utilization"].endswith(f" {utilization:.1f}%")
    assert text["kpi", "riskiest_cell"].endswith(
        f" {cell_rate:.1f}% ({appointment_type or UNNAMED_LABEL} at {bucket}% utilization)"
    )
    assert texts(dashboard.findings(spark, odd_data))[
        "kpi", "total_appointments"
    ].endswith(f" {selected_n:,}")


def test_batched_saved_filter_findings_match_per_filter_results(
    spark, odd_data, as_if_large
):
    findings_by_filter = defaultdict(list)
    for filter_id, *finding in selections.saved_filter_findings(
        spark, odd_data
    ).collect():
        findings_by_filter[filter_id].append(tuple(finding))
    with connect_duckdb(odd_data) as conn:
        assert set(findings_by_filter) == {
            row[0]
            for row in conn.sql(selections.SAVED_FILTER_RISKIEST_CELLS_SQL).fetchall()
        }
        saved_filters = conn.sql(
            "SELECT * EXCLUDE (filter_name) FROM saved_filters"
        ).fetchall()

    filter_by_null_pattern = {
        tuple(values is None for values in row[1:]): row
        for row in saved_filters
        if row[0] in findings_by_filter
    }
    for filter_id, *dimension_values in filter_by_null_pattern.values():
        expected_df = findings(
            filter_dimensions(
                read_appointments(spark, odd_data), Selection(*dimension_values)
            )
        )
        assert findings_by_filter[filter_id] == rows(expected_df)
