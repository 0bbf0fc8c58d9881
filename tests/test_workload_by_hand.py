"""Test boundary cases of the workload and statistics operators against hand-calculated values."""

import math

import pytest

from slotlens.models.drilldown import risk_segment_drilldown
from slotlens.operators import estimates, matrix, statistics, workload
from tests.builders import NAN, make_appointment, appointments, group, rows


def test_center_specific_baseline_requires_100_rows(spark):
    at_min_n = group(10, 100, center="own", load=80.0) + group(
        5, 10, center="own", load=80.1
    )
    below_min_n = (
        group(0, 99, center="thin")
        + group(1, 10, center="thin", load=100.0)
        + group(0, 9, center="thin", load=0.0)
    )
    under_cap = group(30, 51, center=None) + group(20, 50, center="calm")
    assert sorted(
        rows(
            workload.estimate_cap_savings(
                appointments(spark, at_min_n, below_min_n, under_cap)
            )
        )
    ) == [
        ("own", 10, 5, 100, 10, False, 4.0),
        ("thin", 10, 1, 300, 60, True, -1.0),
    ]


def test_cap_sweep_breaks_ties_by_lowest_cap(spark):
    source = appointments(
        spark, group(1, 4, load=60.0), group(3, 4, load=70.5), group(5, 5, load=101.0)
    )
    caps = {cap: metrics for cap, *metrics in rows(workload.sweep_caps(source))}
    assert list(caps) == list(range(1, 100)) and [
        cap for cap in caps if caps[cap][-1]
    ] == [60]
    assert caps[59] == [8, 4, 0, 0, 50.0, None, False] and caps[71] == [
        0,
        0,
        8,
        4,
        None,
        50.0,
        False,
    ]
    assert caps[70] == [4, 3, 4, 1, 75.0, 25.0, False]


def test_slopes_fit_two_workload_levels_and_break_ties_by_name(spark):
    def make_two_point_rows(
        kind: str, low_load_hits: int, high_load_hits: int, n: int = 50
    ) -> list[tuple]:
        return group(low_load_hits, 50, kind=kind, load=40.0) + group(
            high_load_hits, n, kind=kind, load=90.0
        )

    rows_by_type = (
        make_two_point_rows("b", 5, 30),
        make_two_point_rows("a", 0, 25),
        make_two_point_rows("flat", 0, 0),
        make_two_point_rows("thin", 0, 49, 49),
        group(9, 200, kind="one"),
    )
    assert sorted(
        rows(workload.fit_slopes_by_type(appointments(spark, *rows_by_type)))
    ) == [
        ("a", 100, pytest.approx(10), pytest.approx(40), True),
        ("b", 100, pytest.approx(10), pytest.approx(50), False),
        ("flat", 100, 0, 0, False),
    ]


def test_tied_values_share_decile_and_empty_deciles_are_omitted(spark):
    loads = (
        group(0, 1, load=0.0),
        group(1, 1, load=5.0),
        group(4, 16),
        group(1, 2, load=100.0),
        group(1, 1, load=NAN),
    )
    expected = [
        (1, 0.0, 5.0, 2, 50.0),
        (2, 50.0, 50.0, 16, 25.0),
        (10, 100.0, 100.0, 2, 50.0),
    ]
    assert rows(workload.decile_rates(appointments(spark, *loads))) == expected


def test_bucket_rules_differ_on_boundaries_and_invalid_values(spark):
    source = appointments(
        spark,
        *(
            group(1, 1, load=load)
            for load in (0.0, 39.9, 40.0, 80.0, 100.0, 101.0, None, NAN)
        )
    )
    assert sorted(rows(workload.reconcile_bucket_rules(source))) == [
        ("0-40", "0-40", 1, 1, True),
        ("0-40", "40-60", 1, 1, False),
        ("60-80", "80-100", 1, 1, False),
        ("80-100", "80-100", 1, 1, True),
        ("none", "0-40", 1, 1, False),
        ("none", "80-100", 3, 3, False),
    ]


def test_outcome_mix_counts_unrecognized_and_null_outcomes_as_other(spark):
    outcomes = (
        ["Completed"] * 10
        + ["Cancelled"] * 2
        + ["Rescheduled", "Canceled", "No Show", None]
    )
    source = appointments(
        spark,
        [make_appointment(outcome=outcome) for outcome in outcomes],
        group(1, 1, load=0.0),
    )
    assert rows(matrix.outcome_mix(source)) == [
        ("Check", "40-60", 16, 10, 2, 1, 3, 6.2, 18.8)
    ]


def test_chi_square_of_2x2_contingency_table(spark):
    """All four cells differ by 10 from their expected counts of 20 or 30: 2 * (100/20 + 100/30) = 50/3."""
    source = appointments(
        spark,
        group(10, 50, center="A", channel=None),
        group(30, 50, center="B", channel=None),
    )
    assert sorted(rows(statistics.factor_strength(source))) == [
        ("appointment_type", 100, 1, 0, 0),
        (
            "service_center",
            100,
            2,
            pytest.approx(50 / 3),
            pytest.approx(math.sqrt(1 / 6)),
        ),
        ("utilization_bucket", 100, 1, 0, 0),
    ]


def test_wilson_bounds_reach_exactly_0_and_100(spark):
    source = appointments(
        spark,
        group(0, 10, center="A"),
        group(10, 10, center="B"),
        group(5, 10, center="C"),
    )
    assert [row[3:] for row in sorted(rows(statistics.rate_intervals(source)))] == [
        (0.0, 0.0, pytest.approx(27.754, abs=1e-3), "below"),
        (100.0, pytest.approx(72.246, abs=1e-3), 100.0, "above"),
        (
            50.0,
            pytest.approx(23.659, abs=1e-3),
            pytest.approx(76.341, abs=1e-3),
            "unclear",
        ),
    ]


def test_centers_differing_only_in_mix_have_same_adjusted_rate(spark):
    low_risk = group(9, 90, center="A", kind="easy") + group(
        1, 10, center="B", kind="easy"
    )
    high_risk = group(5, 10, center="A", kind=None) + group(
        45, 90, center="B", kind=None
    )
    assert sorted(
        rows(statistics.mix_adjusted_rates(appointments(spark, low_risk, high_risk)))
    ) == [
        ("A", 100, 14, pytest.approx(14), pytest.approx(30)),
        ("B", 100, 46, pytest.approx(46), pytest.approx(30)),
    ]


def test_drilldown_skips_segments_with_fewer_than_100_rows(spark):
    high_load = group(60, 100, channel="Van", load=90.0) + group(20, 100, load=90.0)
    normal_load = (
        group(0, 300, channel="Van") + group(99, 99, kind="Rim") + group(1, 301)
    )
    assert rows(
        risk_segment_drilldown(appointments(spark, high_load, normal_load))
    ) == [
        (0, None, None, 900, 20.0),
        (1, "utilization_bucket", "80-100", 200, 40.0),
        (2, "channel", "Van", 100, 60.0),
    ]


def test_hotspots_meet_min_share_of_cancellations(spark):
    centers = (
        group(5, 50, center="A"),
        group(2, 2, center="B"),
        group(1, 9, center="C"),
        group(7, 7, center=None),
    )
    hotspots = estimates.find_cancellation_hotspots(
        appointments(spark, *centers), min_share=0.25
    )
    assert sorted(rows(hotspots)) == [
        ("A", "Check", "Desk", 5, 8),
        ("B", "Check", "Desk", 2, 8),
    ]
