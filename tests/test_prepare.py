from datetime import date, datetime

import pytest

from slotlens.functions.binning import Bins
from slotlens.operators import prepare
from slotlens.operators.bookings import FEED_MAPPING
from slotlens.operators.prepare import Selection
from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    CENTER,
    DATE,
    UTILIZATION,
    SchemaError,
    require_schema,
)
from tests.builders import NAN, make_appointment, appointments, make_event, events, rows

# Each case is (utilization, expected dashboard bucket, expected left-closed bucket, expected band).
BIN_BOUNDARY_CASES = [
    (-1.0, None, "0-40", None),
    (0.0, None, "0-40", "0-10%"),
    (10.0, "0-40", "0-40", "0-10%"),
    (40.0, "0-40", "40-60", "30-40%"),
    (40.000001, "40-60", "40-60", "40-50%"),
    (60.0, "40-60", "60-80", "50-60%"),
    (80.0, "60-80", "80-100", "70-80%"),
    (100.0, "80-100", "80-100", "90-100%"),
    (101.0, None, "80-100", None),
    (None, None, "80-100", None),
    (NAN, None, "80-100", None),
]


def test_binning_rules_differ_at_boundaries(spark):
    labelled_df = prepare.label_appointments(
        appointments(
            spark, [make_appointment(load=case[0]) for case in BIN_BOUNDARY_CASES]
        )
    )
    assert rows(
        labelled_df, "utilization_bucket", "left_closed_bucket", "band_label"
    ) == [case[1:] for case in BIN_BOUNDARY_CASES]


def test_custom_width_bands_cover_full_range(spark):
    source_df = appointments(
        spark, [make_appointment(load=0.0), make_appointment(load=95.0)]
    )
    banded_df = prepare.band_equal_width(source_df, bands=Bins.equal_width(width=30))
    assert rows(banded_df, "label", "low", "high", "midpoint") == [
        ("0-30%", 0, 30, 15),
        ("90-100%", 90, 100, 95),
    ]


def test_supports_open_ended_bins(spark):
    bins = Bins((float("-inf"), 0.5, float("inf")), ("idle", "busy"))
    source_df = appointments(
        spark,
        [make_appointment(load=utilization) for utilization in (-9.0, 0.5, 999.0, NAN)],
    )
    assert rows(prepare.bucket_right_closed(source_df, buckets=bins), "bucket_ord") == [
        (1,),
        (1,),
        (2,),
        (None,),
    ]


@pytest.mark.parametrize(
    "edges, labels", [((1,), ()), ((0, 5, 5), "ab"), ((0, 5), "ab"), ((0, 5, 9), "aa")]
)
def test_rejects_invalid_bins(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, tuple(labels))


def test_conform_clamps_rounds_and_is_idempotent(spark):
    events_df = events(
        spark,
        *(
            make_event(i, i, load=utilization)
            for i, utilization in enumerate([-5.0, 105.0, 72.25, 72.75, None, NAN])
        ),
    )
    conformed_df = prepare.conform(events_df, FEED_MAPPING)
    assert rows(conformed_df, UTILIZATION) == [
        (0,),
        (100,),
        (72.2,),
        (72.8,),
        (None,),
        (None,),
    ]
    assert rows(prepare.conform(conformed_df, {})) == rows(conformed_df)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_conform_dates_are_independent_of_session_time_zone(spark, configure, zone):
    events_df = events(
        spark,
        make_event(1, 1, slot=datetime(2025, 3, 9)),
        make_event(2, 2, slot=datetime(2025, 3, 9, 23, 59)),
    )
    configure({"spark.sql.session.timeZone": zone})
    assert (
        rows(prepare.conform(events_df, FEED_MAPPING), DATE)
        == [(date(2025, 3, 9),)] * 2
    )


@pytest.mark.parametrize(
    "wrong, named", [({CENTER: "site"}, "site"), ({"center": CENTER}, "center")]
)
def test_conform_reports_unknown_column_in_mapping(spark, wrong, named):
    with pytest.raises(SchemaError, match=f"'{named}'"):
        prepare.conform(events(spark), {**FEED_MAPPING, **wrong})


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark):
    source_df = appointments(spark)
    with pytest.raises(SchemaError, match="missing columns .'channel'"):
        require_schema(source_df.drop("channel"), APPOINTMENTS_SCHEMA)
    with pytest.raises(SchemaError, match="scheduled_date is string, expected date"):
        require_schema(
            source_df.withColumn(DATE, source_df[DATE].cast("string")),
            APPOINTMENTS_SCHEMA,
        )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), ["A", "A", "a", None]),
        (Selection(centers=["A", None]), ["A", "A"]),
        (Selection(centers=[]), []),
        (Selection(centers=["A"], channels=["Van"]), []),
    ],
)
def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(
    spark, selection, expected
):
    source_df = appointments(
        spark, [make_appointment(center=center) for center in ("A", "A", "a", None)]
    )
    assert [
        row[CENTER] for row in prepare.filter_dimensions(source_df, selection).collect()
    ] == expected


def test_filter_rejects_string_instead_of_list(spark):
    with pytest.raises(TypeError):
        prepare.filter_dimensions(appointments(spark), Selection(centers="A, XX"))


def test_outcome_flag_requires_exact_match_and_is_never_null(spark):
    source_df = appointments(
        spark,
        [
            make_appointment(outcome=o)
            for o in ("Cancelled", "cancelled", "Cancelled ", None)
        ],
    )
    assert rows(prepare.flag_outcome(source_df), "is_cancelled") == [
        (True,),
        (False,),
        (False,),
        (False,),
    ]
