"""Cancellation rates, shares and trends by one dimension at a time, computed from appointments or their summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import RISK_ZONE, Bins
from slotlens.functions.numbers import (
    format_count,
    round_half_even,
    percent,
    format_percent,
)
from slotlens.functions.outcomes import (
    WATCH_MIN_RATE,
    WATCH_MAX_RATE,
    classify_severity,
)
from slotlens.operators.counts import (
    MIN_BAND_N,
    as_counts,
    bands_of,
    bucket_label,
    buckets_of,
    exact_rate,
    all_not_null,
    mean_utilization,
    rounded_rate,
    tally,
    tally_non_null,
)
from slotlens.operators.prepare import band_columns
from slotlens.operators.ranking import (
    is_first,
    overall,
    rank_with_group_aggregates,
    with_row_number,
)
from slotlens.schema import BAND, BUCKET, BUCKET_ORD, CENTER, CHANNEL, DIMENSIONS, RATE
from slotlens.scratch import materialize

EMPTY_NOTICE = (
    "The selection holds no appointments, so choose more centers, types or channels."
)
NO_TREND_NOTICE = "The trend cannot be drawn, because fewer than two utilization bands hold {} appointments."


def dimension_values(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the filter options: each dimension's distinct non-null values, numbered in code point order."""
    values = (
        df.unpivot([], list(dimensions), "dimension", "value")
        .filter(all_not_null("value"))
        .distinct()
    )
    return with_row_number(values, ["value"], by=["dimension"]).orderBy(
        "dimension", "position"
    )


def kpi_columns() -> dict[str, Column]:
    """Return the KPI expressions for an aggregated group. For empty input the count is 0 and the rest are null."""
    return {
        "total_appointments": F.coalesce("n", F.lit(0)),
        RATE: exact_rate(),
        "severity": classify_severity(exact_rate()),
        "avg_utilization_pct": mean_utilization(),
    }


def kpi_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the appointment count, unrounded rate, severity and mean utilization, overall or per group."""
    return tally(df, *by).select(
        *by, *(column.alias(name) for name, column in kpi_columns().items())
    )


def get_selection_status(df: DataFrame) -> DataFrame:
    """Return one row with the selection's appointment count and whether it is empty."""
    n = F.coalesce("n", F.lit(0))
    return tally(df).select(n.alias("n"), (n == 0).alias("is_empty"))


def severity(
    df: DataFrame,
    rate_col: str = RATE,
    low: float = WATCH_MIN_RATE,
    high: float = WATCH_MAX_RATE,
) -> DataFrame:
    """Add the severity level of `rate_col`, which should be unrounded."""
    return df.withColumn("severity", classify_severity(F.col(rate_col), low, high))


def rate_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rounded rate and count for each group of non-null `keys`, unordered."""
    return tally_non_null(df, *keys).select(*keys, rounded_rate().alias(RATE), "n")


def rate_by_center(df: DataFrame) -> DataFrame:
    """Return the rate for each center, highest first."""
    return rate_by(df, CENTER).orderBy(F.desc(RATE), CENTER)


def rate_by_channel(df: DataFrame) -> DataFrame:
    """Return the rate for each channel, highest first."""
    return rate_by(df, CHANNEL).orderBy(F.desc(RATE), CHANNEL)


def rank_centers(rates: DataFrame) -> DataFrame:
    """Rank and sort centers by descending rate. Ties are broken by name, with nulls last."""
    return with_row_number(rates, [F.desc(RATE), F.asc_nulls_last(CENTER)]).orderBy(
        "position"
    )


def flag_worst(rates: DataFrame, tiebreaker: str) -> DataFrame:
    """Flag the single row with the highest rounded rate. Ties are broken by the lowest value of `tiebreaker`."""
    rates = materialize(rates)
    return rates.withColumn("is_worst", is_first(rates, -F.col(RATE), tiebreaker))


def rate_by_bucket(df: DataFrame, buckets: Bins | None = None) -> DataFrame:
    """Return the rate for each observed utilization bucket in bucket order, flagging the highest rate."""
    worst_bucket = F.min_by(BUCKET_ORD, F.struct(-F.col(RATE), BUCKET_ORD))
    counts = as_counts(df, buckets)
    rates = rank_with_group_aggregates(
        rate_by(counts, BUCKET_ORD), [BUCKET_ORD], worst=worst_bucket
    )
    is_worst = F.col(BUCKET_ORD) == F.col("worst")
    return rates.select(
        bucket_label(buckets_of(counts)),
        BUCKET_ORD,
        RATE,
        "n",
        is_worst.alias("is_worst"),
    )


def fraction_by_bucket(df: DataFrame) -> DataFrame:
    """Return each bucket's cancelled fraction as a sanity check on new data. It should increase with utilization."""
    fraction = round_half_even(F.col("cancelled_n") / F.col("n"), 3)
    buckets = tally_non_null(df, BUCKET_ORD).orderBy(BUCKET_ORD)
    label = F.concat(bucket_label(buckets_of(df)), F.lit("%")).alias(BUCKET)
    return buckets.select(label, fraction.alias("cancelled_fraction"), "n")


def channel_mix(df: DataFrame, key: str = CHANNEL) -> DataFrame:
    """Return the count, share and a chart label like `12,345 (6.0%)` for each value of `key`, largest first."""
    counts = with_row_number(
        tally_non_null(df, key).select(key, "n"), [F.desc("n"), key]
    )
    label = F.format_string("%s (%s)", format_count("n"), format_percent("pct"))
    return (
        counts.withColumn(
            "pct", round_half_even(percent("n", overall(counts, F.sum("n"))))
        )
        .select(key, "n", "pct", label.alias("label"), "position")
        .orderBy("position")
    )


def channel_extremes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first and last channel of `rate_by_channel`, overall or per group, or no row if there is no channel."""
    sort_key = F.struct(-F.col(RATE), CHANNEL, RATE)
    return (
        rate_by(df, *by, CHANNEL)
        .groupBy(*by)
        .agg(F.min(sort_key).alias("worst"), F.max(sort_key).alias("best"))
        .filter(all_not_null("worst"))
        .select(
            *by,
            F.col("worst")[CHANNEL].alias("worst_channel"),
            F.col("worst")[RATE].alias("worst_rate"),
            F.col("best")[CHANNEL].alias("best_channel"),
            F.col("best")[RATE].alias("best_rate"),
        )
    )


def rate_trend(
    df: DataFrame,
    min_n: int = MIN_BAND_N,
    bands: Bins | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rate for each utilization band with at least `min_n` appointments, in band order."""
    counts = as_counts(df, bands=bands)
    band_cols = [
        column.alias(name)
        for name, column in band_columns(bands_of(counts), F.col(BAND)).items()
    ]
    reliable_bands = tally_non_null(counts, *by, BAND).filter(F.col("n") >= min_n)
    return reliable_bands.select(
        *by, *band_cols, rounded_rate().alias("rate"), "n"
    ).orderBy(*by, "midpoint")


def add_trend_annotations(
    trend: DataFrame, risk_zone: tuple[float, float] = RISK_ZONE, by: Sequence[str] = ()
) -> DataFrame:
    """Add the trend chart's annotations: a risk zone flag, whether a line can be plotted, and the last point's label."""
    return rank_with_group_aggregates(
        trend, ["midpoint"], by, points=F.count("*")
    ).select(
        *trend.columns,
        F.col("midpoint").between(*risk_zone).alias("in_risk_zone"),
        (F.col("points") >= 2).alias("is_plottable"),
        F.when(F.col("place") == F.col("points"), format_percent("rate"))
        .otherwise("")
        .alias("end_label"),
    )


def chart_notices(
    df: DataFrame, min_n: int = MIN_BAND_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return a missing-chart notice, overall or per group, only where fewer than two bands have `min_n` appointments."""
    is_empty = F.col("n") == 0
    return (
        tally(df, *by, BAND)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.count_if(all_not_null(BAND) & (F.col("n") >= min_n))
            .cast("int")
            .alias("reliable_band_n"),
        )
        .filter(F.col("reliable_band_n") < 2)
        .select(
            *by,
            F.when(is_empty, "no_appointments").otherwise("no_trend").alias("notice"),
            "n",
            "reliable_band_n",
            F.when(is_empty, EMPTY_NOTICE)
            .otherwise(NO_TREND_NOTICE.format(min_n))
            .alias("message"),
        )
    )


def rate_subtotals(df: DataFrame) -> DataFrame:
    """Return rates for all 16 grouping sets of center, type, channel and bucket.

    `grouped_by` has a 1 for each column that the row is grouped by, which distinguishes a null value from a subtotal.
    The input is pre-aggregated, so the cube's 16x expansion applies to groups rather than individual appointments.
    """
    keys = [*DIMENSIONS, BUCKET_ORD]
    grouped_by = F.concat(*((1 - F.grouping(key)).cast("string") for key in keys))
    return (
        tally(df, *keys)
        .cube(*keys)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("n").alias("n"),
            F.sum("cancelled_n").alias("cancelled_n"),
        )
        .select(
            "grouped_by",
            *DIMENSIONS,
            bucket_label(buckets_of(df)),
            "n",
            "cancelled_n",
            rounded_rate().alias(RATE),
        )
    )
