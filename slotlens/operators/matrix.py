"""The matrix of appointment type by utilization bucket, and its highest-risk cell.

A cell with a small sample can reach an extreme rate by chance. It stays visible in the matrix, but is reported as the
highest-risk cell only when no cell has at least `min_n` appointments.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import BUCKETS, Bins
from slotlens.functions.numbers import round_half_even, percent, format_percent
from slotlens.functions.outcomes import CANCELLED, COMPLETED, RESCHEDULED, has_outcome
from slotlens.operators.counts import (
    MIN_CELL_N,
    as_counts,
    bucket_label,
    buckets_of,
    add_count_columns,
    all_not_null,
    rounded_rate,
    tally_non_null,
)
from slotlens.operators.ranking import first_row, is_first, overall
from slotlens.schema import BUCKET_ORD, TYPE, UTILIZATION, require_columns
from slotlens.scratch import materialize


def rate_cells(df: DataFrame, by: Sequence[str] = (), index: str = TYPE) -> DataFrame:
    """Return the observed cells in long format, with rounded `rate` and `n`, overall or grouped by `by`."""
    keys = [*by, index, BUCKET_ORD]
    return tally_non_null(df, *keys).select(*keys, rounded_rate().alias("rate"), "n")


def risk_sort_keys(min_n: int, index: str = TYPE) -> list[Column]:
    """Return ascending sort keys that put the highest-risk cell first. The first key alone enforces the `min_n` rule."""
    return [F.col("n") < min_n, -F.col("rate"), F.col(index), F.col(BUCKET_ORD)]


def riskiest_cell(
    df: DataFrame, min_n: int = MIN_CELL_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-risk cell, overall or per group. `used_fallback` is true if no cell reached `min_n`."""
    top_cells = first_row(rate_cells(df, by), risk_sort_keys(min_n), by)
    used_fallback = (F.col("n") < min_n).alias("used_fallback")
    return top_cells.select(
        *by, TYPE, bucket_label(buckets_of(df)), "rate", "n", used_fallback
    )


def _reliable_rate(min_n: int) -> Column:
    return F.when(F.col("n") >= min_n, F.col("rate")).alias("reliable_rate")


def reliable_cells(df: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """Return every cell with a `reliable_rate` column: its rate, or null if it has fewer than `min_n` appointments."""
    return rate_cells(df).select(
        TYPE, bucket_label(buckets_of(df)), "rate", "n", _reliable_rate(min_n)
    )


def heatmap_cells(df: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """Return every cell with its color intensity (0 to 1) and tooltip text, and flag the highest-risk cell."""
    cells = materialize(rate_cells(df))
    intensity = F.col("rate") / F.greatest(overall(cells, F.max("rate")), F.lit(1.0))
    suffix = F.when(F.col("is_highest"), " (highest in the dataset)").otherwise("")
    tooltip = F.format_string(
        "%s cancelled (%d appointments)%s", format_percent("rate"), "n", suffix
    )
    return cells.select(
        TYPE,
        bucket_label(buckets_of(df)),
        "rate",
        "n",
        _reliable_rate(min_n),
        intensity.alias("intensity"),
        is_first(cells, *risk_sort_keys(min_n)).alias("is_highest"),
    ).withColumn("note", tooltip)


def _pivot_by_bucket(
    df: DataFrame,
    index: str,
    value: Column,
    buckets: Bins | None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one column per bucket, named like `b_0_40`, including unobserved buckets. Missing cells are null."""
    counts = as_counts(df, buckets)
    bucket_cols = [
        F.max(F.when(F.col(BUCKET_ORD) == ordinal, value)).alias(
            "b_" + "_".join(re.findall(r"\w+", label))
        )
        for ordinal, label in enumerate(buckets_of(counts).labels, start=1)
    ]
    total_cols = [F.sum(name).alias(name) for name in totals]
    return (
        tally_non_null(counts, index, BUCKET_ORD)
        .groupBy(index)
        .agg(*bucket_cols, *total_cols)
        .orderBy(index)
    )


def rate_pivot(
    df: DataFrame,
    index: str = TYPE,
    buckets: Bins | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Pivot the rounded rates to one row per value of `index`, followed by the row sums of the `totals` counts."""
    return _pivot_by_bucket(df, index, rounded_rate(), buckets, totals)


def count_pivot(
    df: DataFrame, index: str = TYPE, buckets: Bins | None = None
) -> DataFrame:
    """Return the sample size of each cell in `rate_pivot`, in the same layout."""
    return _pivot_by_bucket(df, index, F.col("n"), buckets)


def guarded_rate_cells(
    df: DataFrame,
    dimension: str,
    measure: str,
    buckets: Bins,
    outcome: str,
    hit_value: str,
    min_n: int = MIN_CELL_N,
) -> DataFrame:
    """Compute rate cells for any table: how often `outcome` is `hit_value`, by `dimension` and bucket of `measure`."""
    require_columns(df, [dimension, measure, outcome])
    projected = df.select(
        *(f"`{name}`" for name in (dimension, measure, outcome))
    ).toDF("item", "measure", "outcome")
    counts = add_count_columns(
        projected, "measure", has_outcome(hit_value, "outcome"), buckets
    )
    cells = materialize(rate_cells(counts, index="item"))
    return cells.select(
        F.col("item").alias(dimension),
        buckets.label(F.col(BUCKET_ORD)).alias("bucket"),
        BUCKET_ORD,
        "n",
        "rate",
        is_first(cells, *risk_sort_keys(min_n, "item")).alias("is_highest"),
    )


def outcome_mix(appointments: DataFrame) -> DataFrame:
    """Count each cell's appointments by outcome, with the reschedule and fall-through (cancelled or rescheduled) rates."""
    fall_through_n = F.col("cancelled_n") + F.col("rescheduled_n")
    return (
        appointments.groupBy(TYPE, BUCKETS.ordinal(UTILIZATION).alias(BUCKET_ORD))
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_outcome(COMPLETED)).alias("completed_n"),
            F.count_if(has_outcome(CANCELLED)).alias("cancelled_n"),
            F.count_if(has_outcome(RESCHEDULED)).alias("rescheduled_n"),
        )
        .filter(all_not_null(TYPE, BUCKET_ORD))
        .select(
            TYPE,
            bucket_label(BUCKETS),
            "n",
            "completed_n",
            "cancelled_n",
            "rescheduled_n",
            (F.col("n") - F.col("completed_n") - fall_through_n).alias("other_n"),
            round_half_even(percent("rescheduled_n", "n")).alias("reschedule_rate_pct"),
            round_half_even(percent(fall_through_n, "n")).alias("fall_through_pct"),
        )
    )
