import pytest
from pyspark.sql import functions as F

from slotlens.functions.binning import Bins
from slotlens.functions.outcomes import has_outcome
from slotlens.jobs.load import query_rate_by_bucket, query_rate_by_center
from slotlens.operators import matrix, rates, workload
from slotlens.operators.counts import add_count_columns, summarize
from slotlens.operators.prepare import bucket_right_closed
from slotlens.schema import BUCKET, CENTER, CHANNEL, RATE
from slotlens.sources.tables import read_appointments
from tests.builders import (
    NAN,
    make_appointment,
    appointments,
    collect_multiset,
    group,
    rows,
)


def test_denominator_includes_all_appointments(spark):
    outcomes = ["Cancelled", "Rescheduled", "Completed", "cancelled", None]
    loads = [10.0, 110.0, None, NAN, float("inf")]
    source = appointments(
        spark,
        [
            make_appointment(outcome=outcome, load=load)
            for outcome, load in zip(outcomes, loads)
        ],
    )
    assert rows(rates.kpi_summary(source)) == [(5, 20.0, "Watch", 60.0)]


def test_dashboard_rounds_half_even_and_sql_report_rounds_half_up(spark):
    counts_by_center = {
        "a": (1, 16),
        "b": (5, 16),
        "c": (23, 80),
        "d": (17, 2000),
        "e": (9, 2000),
    }
    source = appointments(
        spark,
        *(group(k, n, center=center) for center, (k, n) in counts_by_center.items())
    )
    source.createOrReplaceTempView("ties")
    assert rows(rates.rate_by_center(source), CENTER, RATE) == list(
        zip("bcade", [31.2, 28.7, 6.2, 0.8, 0.4])
    )
    assert rows(query_rate_by_center(spark, "ties"), CENTER, RATE) == list(
        zip("bcade", [31.3, 28.7, 6.3, 0.9, 0.5])
    )


def test_only_sql_report_keeps_null_center(spark):
    source = appointments(spark, group(1, 2, center=None), group(1, 2, center="A"))
    source.createOrReplaceTempView("with_null")
    assert rows(rates.rate_by_center(source)) == [("A", 50.0, 2)]
    assert rows(rates.rank_centers(query_rate_by_center(spark, "with_null"))) == [
        ("A", 50.0, 2, 1),
        (None, 50.0, 2, 2),
    ]


def test_sql_bucket_report_ignores_stored_bucket_column_and_sorts_by_label(spark):
    source = appointments(
        spark, group(0, 1, load=None), group(1, 1, load=40.0), group(0, 2, load=0.0)
    )
    bucket_right_closed(source).createOrReplaceTempView("bucketed")
    expected = [("0-40", 0.0, 2, 0), ("40-60", 100.0, 1, 1), ("80-100", 0.0, 1, 0)]
    assert rows(query_rate_by_bucket(spark, "bucketed")) == expected


def test_ranking_orders_by_rounded_rate_then_name(spark):
    source = appointments(
        spark, group(1, 3, channel="B"), group(333, 1000, channel="A")
    )
    flagged = rates.flag_worst(rates.rate_by_channel(source), CHANNEL)
    assert rows(flagged) == [("A", 33.3, 1000, True), ("B", 33.3, 3, False)]
    assert rows(rates.channel_extremes(source)) == [("A", 33.3, "B", 33.3)]


def test_single_channel_is_both_worst_and_best(spark):
    assert rows(rates.channel_extremes(appointments(spark, group(1, 4)))) == [
        ("Desk", 25.0, "Desk", 25.0)
    ]


def test_buckets_sort_ascending_and_ties_flag_lowest_bucket(spark):
    source = appointments(
        spark, group(2, 3, load=90.0), group(2, 3, load=50.0), group(0, 1, load=5.0)
    )
    flags = rows(rates.rate_by_bucket(source), BUCKET, "bucket_ord", "is_worst")
    assert flags == [("0-40", 1, False), ("40-60", 2, True), ("80-100", 4, False)]
    assert rows(rates.fraction_by_bucket(source)) == [
        ("0-40%", 0.0, 1),
        ("40-60%", 0.667, 3),
        ("80-100%", 0.667, 3),
    ]


def test_channel_mix_sorts_by_count_descending_and_excludes_null_from_total(spark):
    source = appointments(
        spark, group(0, 80, channel=""), group(0, 1200), group(0, 7, channel=None)
    )
    assert rows(rates.channel_mix(source)) == [
        ("Desk", 1200, 93.8, "1,200 (93.8%)", 1),
        ("", 80, 6.2, "80 (6.2%)", 2),
    ]


def test_filter_options_are_sorted_by_code_point(spark):
    names = ["", "B", "a", "\uff5e", "\U0001f527"]
    source = appointments(
        spark, [make_appointment(center=name) for name in [None, *reversed(names), "a"]]
    )
    assert rows(rates.dimension_values(source, [CENTER]), "value", "position") == list(
        zip(names, range(1, 6))
    )


def test_trend_drops_bands_below_min_n_and_requires_two_to_plot(spark):
    one_band = appointments(spark, group(3, 30, load=5.0), group(29, 29, load=95.0))
    assert rows(rates.add_trend_annotations(rates.rate_trend(one_band))) == [
        ("0-10%", 0, 10, 5, 10.0, 30, False, False, "10.0%")
    ]
    annotated = rates.add_trend_annotations(rates.rate_trend(one_band, min_n=29))
    assert rows(annotated, "in_risk_zone", "is_plottable", "end_label") == [
        (False, True, ""),
        (True, True, "100.0%"),
    ]


def test_watch_severity_bounds_are_inclusive(spark):
    source = spark.range(1).select(
        F.explode(F.lit([19.96, 20.0, 25.0, 25.04, None])).alias(RATE)
    )
    levels = [row.severity for row in rates.severity(source).collect()]
    assert levels == ["Low risk", "Watch", "Watch", "High risk", None]


def test_empty_input_returns_zero_count_or_no_rows(spark):
    empty_df = appointments(spark)
    assert rows(rates.kpi_summary(empty_df)) == [(0, None, None, None)]
    assert rows(rates.get_selection_status(empty_df)) == [(0, True)]
    for analysis in (
        rates.channel_extremes,
        rates.channel_mix,
        rates.rate_subtotals,
        workload.workload_effect,
    ):
        assert rows(analysis(empty_df)) == []


def test_rate_supports_custom_hit_condition(spark):
    source = appointments(spark, group(3, 3), [make_appointment(outcome="Rescheduled")])
    assert rows(
        rates.rate_by_center(add_count_columns(source, hit=has_outcome("Rescheduled"))),
        RATE,
    ) == [(25.0,)]


@pytest.mark.parametrize(
    "analysis",
    [
        rates.rate_by_center,
        rates.rate_trend,
        rates.channel_mix,
        matrix.heatmap_cells,
        workload.workload_effect,
    ],
)
def test_preaggregated_and_raw_inputs_give_same_results(spark, odd_data, analysis):
    source = read_appointments(spark, odd_data)
    assert collect_multiset(
        analysis(summarize(source.repartition(5)))
    ) == collect_multiset(analysis(source))


def test_custom_bins_regroup_rows_instead_of_relabeling(spark):
    source = appointments(spark, group(1, 2, load=45.0), group(1, 4, load=55.0))
    custom_bins = Bins.between((0, 50, 100))
    assert rows(rates.rate_by_bucket(source, custom_bins), BUCKET, RATE) == [
        ("0-50", 50.0),
        ("50-100", 25.0),
    ]
    assert rows(
        matrix.count_pivot(source, buckets=custom_bins), "b_0_50", "b_50_100"
    ) == [(2, 4)]
    assert rows(
        rates.rate_trend(source, 1, Bins.equal_width(width=20)), "label", "n"
    ) == [("40-60%", 6)]


def test_guarded_rate_cells_supports_arbitrary_column_names(spark):
    concerts = spark.sql(
        "VALUES ('Quartet', 3, 'off'), ('Quartet', 4, 'on') AS t(band, cancelled_n, `the.status`)"
    )
    cells = matrix.guarded_rate_cells(
        concerts, "band", "cancelled_n", Bins((0, 5), ["small"]), "the.status", "off"
    )
    assert rows(cells, "band", "bucket", "n", "rate", "is_highest") == [
        ("Quartet", "small", 2, 50.0, True)
    ]
