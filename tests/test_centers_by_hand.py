"""Test per-center time series metrics against hand-computed values."""

from datetime import date, timedelta

import pytest

from slotlens.models.forecast import forecast_workload
from slotlens.operators import centers
from slotlens.plans import models
from slotlens.plans.preparation import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY
from slotlens.sources.tables import read_appointments
from tests.builders import DEFAULT_DATE, NAN, appointments, group, rows


def day(offset: int) -> date:
    return DEFAULT_DATE + timedelta(days=offset)


def test_trailing_window_spans_seven_calendar_days(spark):
    groups = (
        group(1, 1, load=30.0),
        group(0, 1, load=NAN),
        group(0, 2, day=day(6)),
        group(3, 4, day=day(7), load=None),
    )
    assert [
        row[1:]
        for row in sorted(
            rows(centers.compute_daily_workload(appointments(spark, *groups)))
        )
    ] == [
        (day(0), 2, 1, 30.0, 2, 50.0),
        (day(6), 2, 0, 50.0, 4, 25.0),
        (day(7), 4, 3, None, 6, 50.0),
    ]


def test_worsened_flag_requires_thirty_rows_in_both_periods(spark):
    def make_period_rows(center: str, previous_n: int) -> list[tuple]:
        out_of_range = group(9, 9, center=center, day=day(1)) + group(
            9, 9, center=center, day=day(-180)
        )
        return (
            group(6, 30, center=center, day=day(-89))
            + group(0, previous_n, center=center, day=day(-90))
            + out_of_range
        )

    source_df = appointments(
        spark,
        make_period_rows("A", 30),
        make_period_rows("B", 29),
        make_period_rows("C", 0),
    )
    assert sorted(rows(centers.compare_periods(source_df, DEFAULT_DATE))) == [
        ("A", 30, 30, 20.0, 0.0, "Watch", "Low risk", True),
        ("B", 30, 29, 20.0, 0.0, "Watch", "Low risk", False),
        ("C", 30, 0, 20.0, None, "Watch", None, False),
    ]


def test_overload_streak_ends_on_missing_or_evenly_split_day(spark):
    overloaded = [
        group(1, 2, day=day(offset), load=80.1) for offset in (0, 1, 3, 4, 5, 6, 7, 8)
    ]
    source_df = appointments(
        spark, *overloaded, group(0, 2, day=day(6), load=80.0), group(0, 1, day=day(3))
    )
    assert [row[1:] for row in rows(centers.find_overload_streaks(source_df))] == [
        (day(3), day(5), 3, 7, 3)
    ]


def test_backlog_is_fifo_and_unused_capacity_does_not_carry_over(spark):
    utilization_by_offset = {0: 40.0, 1: 100.0, 2: 100.0, 5: 60.0, 6: 80.0, 7: 0.0}
    source_df = appointments(
        spark,
        *(
            group(0, 10, day=day(offset), load=utilization)
            for offset, utilization in utilization_by_offset.items()
        )
    )
    assert [
        row[1:]
        for row in sorted(rows(centers.simulate_cap_backlog(source_df, day(0), day(9))))
    ] == [
        (day(0), 10, 20, 10, 0, day(0)),
        (day(1), 10, 8, 8, 2, day(2)),
        (day(2), 10, 8, 8, 4, day(5)),
        (day(5), 10, 13, 13, 1, day(6)),
        (day(6), 10, 10, 10, 1, None),
    ]


def test_forecasts_use_weekday_seasonality_without_lookahead(spark):
    train_groups = [group(0, 7, day=day(offset)) for offset in (0, 7)]
    test_groups = group(0, 15, day=day(14), load=79.0), group(
        0, 9, center="new", day=day(14)
    )
    backtest = forecast_workload(
        appointments(spark, *train_groups, *test_groups), day(0), day(14), day(15)
    )
    assert [row[1:] for row in sorted(rows(backtest.forecasts))] == [
        (day(14), 15, 79.0, 7.0, 50.0),
        (day(15), 0, None, 0.0, pytest.approx(65 + 0.8 * 14 * 15 / 20)),
    ]
    assert backtest.errors == {
        "forecast_n": 8**2,
        "plain_n": 14**2 + 1,
        "forecast_utilization_pct": 15 * 29**2,
        "plain_utilization_pct": 15 * 29**2,
    }


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_forecasts_outperform_mean_baseline(spark, request, tables):
    source_df = read_appointments(spark, request.getfixturevalue(tables))
    backtest = forecast_workload(
        source_df, FIRST_BUSINESS_DAY, models.TEST_PERIOD_START, LAST_BUSINESS_DAY
    )
    forecasts = backtest.forecasts.toPandas()
    assert set(forecasts.groupby("service_center").size()) == {30}
    assert (
        forecasts.forecast_n >= 0
    ).all() and forecasts.forecast_utilization_pct.between(0, 100).all()
    assert backtest.errors["forecast_n"] < 0.85 * backtest.errors["plain_n"]
    assert (
        backtest.errors["forecast_utilization_pct"]
        < 0.97 * backtest.errors["plain_utilization_pct"]
    )
