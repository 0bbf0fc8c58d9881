"""Day-ahead forecasts of appointments and utilization per center, backtested against a historical mean baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions.numbers import clamp
from slotlens.operators.counts import (
    mean_utilization,
    tally_non_null,
    filter_valid_utilization,
)
from slotlens.schema import CENTER, DATE
from slotlens.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Use whole weeks so that weekday seasonality does not bias the level.
_LEVEL_WINDOW_DAYS = 28
# Most of a recent deviation from mean utilization persists, but it is shrunk towards zero when the sample is small.
_RECENT_DAYS, _CARRY_OVER, _DOUBT_N = 3, 0.8, 5


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts alongside actuals, and the sums of squared errors for both the forecasts and the baseline."""

    forecasts: DataFrame
    errors: dict[str, float | None]


def forecast_workload(
    appointments: DataFrame, first_day: date, test_from: date, last_day: date
) -> BacktestResult:
    """Forecast each day from `test_from` to `last_day` using only prior days, for every center seen before `test_from`.

    The appointment forecast is the center's trailing daily mean times the network-wide weekday factor. The utilization
    forecast is the center's expanding mean plus most of its recent deviation from that mean. Only rows with a
    utilization in [0, 100] are used.
    """
    day = F.col(DATE)
    is_history = F.col(DATE) < test_from
    valid_df = filter_valid_utilization(appointments).filter(
        day.between(first_day, last_day)
    )
    daily_counts, weekday_totals = materialize_with_metrics(
        tally_non_null(valid_df, CENTER, DATE),
        **{
            str(weekday): F.sum(
                F.when(is_history & (F.weekday(day) == weekday), F.col("n"))
            )
            for weekday in range(7)
        },
    )
    history_days = (test_from - first_day).days
    factors = _weekday_factors(
        [weekday_totals[str(weekday)] or 0 for weekday in range(7)],
        first_day,
        history_days,
    )

    test_days = F.explode(F.sequence(F.lit(test_from), F.lit(last_day))).alias(DATE)
    date_spine = (
        daily_counts.filter(is_history)
        .select(CENTER)
        .distinct()
        .select(CENTER, test_days)
    )
    filled_df = tally_non_null(
        daily_counts.unionByName(date_spine, allowMissingColumns=True), CENTER, DATE
    ).fillna(0)

    def trailing_sum(measure: str, lookback_days: int) -> Column:
        window = (
            Window.partitionBy(CENTER)
            .orderBy(F.unix_date(day))
            .rangeBetween(-lookback_days, -1)
        )
        return F.coalesce(F.sum(measure).over(window), F.lit(0))

    def history_sum(measure: str) -> Column:
        return F.sum(F.when(is_history, F.col(measure))).over(
            Window.partitionBy(CENTER)
        )

    span_days = (last_day - first_day).days
    expanding_mean = F.try_divide(
        trailing_sum("utilization_sum", span_days), trailing_sum("n", span_days)
    )
    recent_n = trailing_sum("n", _RECENT_DAYS)
    deviation = (
        trailing_sum("utilization_sum", _RECENT_DAYS) - expanding_mean * recent_n
    ) / (recent_n + _DOUBT_N)
    level = F.try_divide(
        trailing_sum("n", _LEVEL_WINDOW_DAYS),
        F.least(F.datediff(day, F.lit(first_day)), F.lit(_LEVEL_WINDOW_DAYS)),
    )
    backtest_df = filled_df.select(
        CENTER,
        day.alias("forecast_date"),
        "n",
        mean_utilization().alias("avg_utilization_pct"),
        (level * F.lit(factors)[F.weekday(day)]).alias("forecast_n"),
        clamp(expanding_mean + _CARRY_OVER * deviation, 0, 100).alias(
            "forecast_utilization_pct"
        ),
        F.try_divide(history_sum("n"), F.lit(history_days)).alias("plain_n"),
        (history_sum("utilization_sum") / history_sum("n")).alias(
            "plain_utilization_pct"
        ),
    ).filter((F.col("forecast_date") >= test_from) & F.col("plain_n").isNotNull())

    squared_errors = {}
    for method in ("forecast", "plain"):
        squared_errors[f"{method}_n"] = F.sum((F.col(f"{method}_n") - F.col("n")) ** 2)
        utilization_error = F.col(f"{method}_utilization_pct") - F.col(
            "avg_utilization_pct"
        )
        squared_errors[f"{method}_utilization_pct"] = F.sum(
            F.col("n") * utilization_error**2
        )
    backtest_df, errors = materialize_with_metrics(backtest_df, **squared_errors)
    log.info("Summed squared errors of the forecasts and of plain averages: %s", errors)
    return BacktestResult(backtest_df.drop("plain_n", "plain_utilization_pct"), errors)


def _weekday_factors(totals: list[int], first_day: date, num_days: int) -> list[float]:
    """Return each weekday's volume relative to the daily mean, Monday first. Weekdays outside the period get 1.0."""
    weekdays = [(first_day.weekday() + offset) % 7 for offset in range(num_days)]
    return [
        (
            total / weekdays.count(weekday) / (sum(totals) / num_days)
            if weekday in weekdays and sum(totals)
            else 1.0
        )
        for weekday, total in enumerate(totals)
    ]
