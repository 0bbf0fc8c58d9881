"""Test saved selection panels against hand-calculated values."""

from slotlens.operators import selections
from slotlens.operators.joins import Lookup
from slotlens.schema import SAVED_FILTERS_SCHEMA
from tests.builders import appointments, make_df, group, rows


def make_saved_filters(spark, *center_lists):
    return make_df(
        spark,
        SAVED_FILTERS_SCHEMA,
        [(i, None, centers, None, None) for i, centers in enumerate(center_lists)],
    )


def test_channel_shares_exclude_null_channel_and_break_ties_by_name(spark):
    center_a = (
        group(1, 4, center="A")
        + group(3, 12, center="A", channel="Van")
        + group(5, 5, center="A", channel=None)
    )
    source = appointments(spark, center_a, group(4, 4, center=None))
    assert sorted(
        rows(
            selections.selection_channel_rates(
                make_saved_filters(spark, ["A", "A", None], None, []), source
            )
        )
    ) == [
        (0, "Desk", 4, 25.0, 25.0, True, False),
        (0, "Van", 12, 75.0, 25.0, False, True),
        (1, "Desk", 8, 40.0, 62.5, True, False),
        (1, "Van", 12, 60.0, 25.0, False, True),
    ]


def test_trend_emits_notice_unless_two_bands_have_at_least_30_rows(spark):
    center_a = group(3, 30, center="A", load=0.0) + group(14, 29, center="A", load=90.0)
    source = appointments(
        spark,
        center_a,
        group(1, 1, center="B", load=80.1),
        group(0, 40, center="B", load=None),
    )
    filters = make_saved_filters(spark, ["A"], ["A", "B"], ["B"], [], ["unknown"])
    assert sorted(rows(selections.selection_trends(filters, source))) == [
        (0, "0-10%", 0, 10, 5, 10.0, 30, False, False, "10.0%"),
        (1, "0-10%", 0, 10, 5, 10.0, 30, False, True, ""),
        (1, "80-90%", 80, 90, 85, 50.0, 30, True, True, "50.0%"),
    ]
    assert [
        row[:4] for row in sorted(rows(selections.selection_notices(filters, source)))
    ] == [
        (0, "no_trend", 59, 1),
        (2, "no_trend", 41, 0),
        (3, "no_appointments", 0, 0),
        (4, "no_appointments", 0, 0),
    ]


def test_notice_counts_include_duplicates_null_keys_and_unbanded_rows(spark):
    unbanded = group(0, 31, center="A", load=None) + group(
        0, 2, center="A", channel=None, load=100.1
    )
    source = appointments(spark, unbanded, group(0, 30, center=None, load=100.0))
    filters = make_saved_filters(spark, ["A", "A", None], None, [None])
    assert [
        row[:4] for row in sorted(rows(selections.selection_notices(filters, source)))
    ] == [
        (0, "no_trend", 33, 0),
        (1, "no_trend", 63, 1),
        (2, "no_appointments", 0, 0),
    ]
    assert (
        rows(selections.selection_notices(filters, source.limit(0)), "notice", "n")
        == [("no_appointments", 0)] * 3
    )


def test_notices_join_one_row_per_key_regardless_of_band_count(spark, monkeypatch):
    join_calls, original_join = [], Lookup.join

    def spy_join(lookup, *args):
        join_calls.append((lookup.metrics["rows"], lookup.is_small))
        return original_join(lookup, *args)

    monkeypatch.setattr(Lookup, "join", spy_join)
    source = appointments(
        spark,
        *(group(0, 1, center="A", load=float(load)) for load in range(5, 100, 10))
    )
    assert rows(
        selections.selection_notices(make_saved_filters(spark, ["A"]), source), "n"
    ) == [(10,)]
    assert join_calls == [(8, False)]
