"""Per-center scorecards, risk cells and time series metrics.

Window functions in this module run over a center's aggregated days or cells, never over raw appointment rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions.binning import RISK_ZONE
from slotlens.functions.numbers import exact_product, percent
from slotlens.functions.outcomes import is_cancelled, is_more_severe, classify_severity
from slotlens.operators.counts import (
    MIN_CELL_N,
    as_counts,
    bucket_label,
    buckets_of,
    exact_rate,
    all_not_null,
    mean_utilization,
    rounded_rate,
    sum_if,
    tally_non_null,
    filter_valid_utilization,
)
from slotlens.operators.matrix import rate_cells, risk_sort_keys
from slotlens.operators.ranking import with_row_number
from slotlens.schema import CENTER, DATE, RATE, TYPE, UTILIZATION

_REGION_SUFFIX = r", ([A-Z]{2})\z"


def center_kpis(df: DataFrame) -> DataFrame:
    """Return each center's appointment count, rounded cancellation rate, severity and mean utilization."""
    return tally_non_null(df, CENTER).select(
        CENTER,
        "n",
        rounded_rate().alias(RATE),
        classify_severity(exact_rate()).alias("severity"),
        mean_utilization().alias("avg_utilization_pct"),
    )


def scorecards(df: DataFrame) -> DataFrame:
    """Return `center_kpis` with each center's region, parsed from a name like `Town, XX`, and its rank in that region."""
    region = F.coalesce(
        F.nullif(F.regexp_extract(CENTER, _REGION_SUFFIX, 1), F.lit("")),
        F.lit("unknown"),
    )
    kpis = center_kpis(df)
    kpis_with_region = kpis.select(CENTER, region.alias("region"), *kpis.columns[1:])
    return with_row_number(
        kpis_with_region, [F.desc(RATE), CENTER], by=["region"], name="region_position"
    )


def top_risk_cells(df: DataFrame, top: int = 3, min_n: int = MIN_CELL_N) -> DataFrame:
    """Return each center's `top` riskiest cells, falling back to cells below `min_n` only if the center has no others."""
    risk_window = Window.partitionBy(CENTER).orderBy(*risk_sort_keys(min_n))
    is_small_sample = F.col("n") < min_n
    return (
        rate_cells(df, by=[CENTER])
        .withColumn("position", F.row_number().over(risk_window))
        .filter(F.col("position") <= top)
        .withColumn(
            "used_fallback", F.min(is_small_sample).over(Window.partitionBy(CENTER))
        )
        .filter(is_small_sample == F.col("used_fallback"))
        .select(
            CENTER,
            "position",
            TYPE,
            bucket_label(buckets_of(df)),
            "rate",
            "n",
            "used_fallback",
        )
    )


def compute_daily_workload(appointments: DataFrame) -> DataFrame:
    """Return daily workload and cancellations per center, with the trailing seven-day cancellation rate."""
    week_window = (
        Window.partitionBy(CENTER).orderBy(F.unix_date(DATE)).rangeBetween(-6, 0)
    )
    return tally_non_null(appointments, CENTER, DATE).select(
        CENTER,
        DATE,
        "n",
        "cancelled_n",
        mean_utilization().alias("avg_utilization_pct"),
        F.sum("n").over(week_window).alias("week_n"),
        percent(
            F.sum("cancelled_n").over(week_window), F.sum("n").over(week_window)
        ).alias("week_rate_pct"),
    )


def compare_periods(
    appointments: DataFrame, last_day: date, days: int = 90, min_n: int = MIN_CELL_N
) -> DataFrame:
    """Compare each center's `days` up to `last_day` with the preceding period. `worsened` requires `min_n` rows in both."""
    current_start = last_day - timedelta(days=days - 1)
    is_current = F.col(DATE) >= current_start
    periods = {"current": is_current, "previous": ~is_current}
    meets_min_n = (F.col("current_n") >= min_n) & (F.col("previous_n") >= min_n)
    return (
        as_counts(appointments)
        .filter(
            all_not_null(CENTER)
            & F.col(DATE).between(current_start - timedelta(days=days), last_day)
        )
        .groupBy(CENTER)
        .agg(
            *(
                sum_if(in_period, "n").alias(f"{period}_n")
                for period, in_period in periods.items()
            ),
            *(
                percent(sum_if(in_period, "cancelled_n"), sum_if(in_period, "n")).alias(
                    f"{period}_rate_pct"
                )
                for period, in_period in periods.items()
            ),
        )
        .withColumns(
            {
                f"{period}_severity": classify_severity(F.col(f"{period}_rate_pct"))
                for period in periods
            }
        )
        .withColumn(
            "worsened",
            meets_min_n
            & is_more_severe(F.col("current_severity"), F.col("previous_severity")),
        )
    )


def find_overload_streaks(
    appointments: DataFrame, threshold: float = RISK_ZONE[0], min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days when most of a center's appointments exceed `threshold` utilization."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    streak_id = F.unix_date(DATE) - F.row_number().over(
        Window.partitionBy(CENTER).orderBy(DATE)
    )
    return (
        filter_valid_utilization(appointments)
        .filter(all_not_null(CENTER, DATE))
        .groupBy(CENTER, DATE)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_cancelled()).alias("cancelled_n"),
            F.count_if(F.col(UTILIZATION) > threshold).alias("over_n"),
        )
        .filter(2 * F.col("over_n") > F.col("n"))
        .withColumn("streak", streak_id)
        .groupBy(CENTER, "streak")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("n").alias("n"),
            F.sum("cancelled_n").alias("cancelled_n"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def simulate_cap_backlog(
    appointments: DataFrame, first_day: date, last_day: date, cap: int = RISK_ZONE[0]
) -> DataFrame:
    """Simulate each center's daily backlog when bookings above `cap` percent utilization wait in a FIFO queue.

    Daily capacity assumes utilization is proportional to bookings. Days without appointments have no capacity, and
    unused capacity does not carry over. `cleared_on` is the date by which all bookings up to and including the row's
    date are served, or null if that does not happen within the date range.
    """
    utilization = F.col(UTILIZATION)
    utilization_tenths = F.greatest(F.rint(utilization * 10).cast("long"), F.lit(1))
    running_window = Window.partitionBy(CENTER).orderBy(DATE)
    # The backlog is the cumulative excess of bookings over capacity minus its running minimum, which starts at zero.
    waiting_n = F.col("excess") - F.least(
        F.min("excess").over(running_window), F.lit(0)
    )
    daily_backlog = (
        appointments.filter(
            all_not_null(CENTER) & F.col(DATE).between(first_day, last_day)
        )
        .filter((utilization > 0) & (utilization <= 100))
        .groupBy(CENTER, DATE)
        .agg(F.count("*").alias("n"), F.sum(utilization_tenths).alias("tenths"))
        .withColumn(
            "capacity_n",
            F.call_function(
                "div", exact_product("n", "n") * (10 * cap), F.col("tenths")
            ),
        )
        .withColumn(
            "excess", F.sum(F.col("n") - F.col("capacity_n")).over(running_window)
        )
        .withColumns(
            {"waiting_n": waiting_n, "booked": F.sum("n").over(running_window)}
        )
        .withColumn(
            "served_n",
            F.col("n")
            + F.lag("waiting_n", default=0).over(running_window)
            - F.col("waiting_n"),
        )
    )
    # Explode each day into cumulative booked and served totals, so one window finds the first date served covers booked.
    cumulative_totals = F.posexplode(
        F.array("booked", F.col("booked") - F.col("waiting_n"))
    ).alias("is_served", "total")
    totals_window = Window.partitionBy(CENTER).orderBy(F.desc("total"))
    return (
        daily_backlog.select("*", cumulative_totals)
        .withColumn(
            "cleared_on",
            F.min(F.when(F.col("is_served") == 1, F.col(DATE))).over(totals_window),
        )
        .filter(F.col("is_served") == 0)
        .select(CENTER, DATE, "n", "capacity_n", "served_n", "waiting_n", "cleared_on")
    )
