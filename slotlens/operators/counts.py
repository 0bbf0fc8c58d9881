"""Additive counts shared by all analyses.

Rates cannot be averaged, but counts can be summed. Every analysis therefore starts with `tally`, which accepts either
appointment rows or counts pre-aggregated by at least the required keys. Spark partially aggregates within each task
before the shuffle, so a center that holds a third of the rows does not cause skew.
"""

from __future__ import annotations

import json
import operator
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import BANDS, BUCKETS, Bins, is_percentage
from slotlens.functions.numbers import round_half_even, is_finite, percent
from slotlens.functions.outcomes import is_cancelled
from slotlens.schema import BAND, BUCKET, BUCKET_ORD, DIMENSIONS, UTILIZATION

MEASURES = ("n", "cancelled_n", "utilization_n", "utilization_sum")
SUMMARY_KEYS = (*DIMENSIONS, BUCKET_ORD, BAND)

# Minimum sample sizes for a matrix cell, a trend band and a bucket to be considered reliable.
MIN_CELL_N = 30
MIN_BAND_N = 30
MIN_BUCKET_N = 100


def add_count_columns(
    df: DataFrame,
    measure: str = UTILIZATION,
    hit: Column | None = None,
    buckets: Bins = BUCKETS,
    bands: Bins = BANDS,
) -> DataFrame:
    """Add the bucket, band and additive measure columns, treating each row as a group of one.

    Call this first to analyze a different measure, a `hit` condition other than cancellation, or custom bins. Catalyst
    prunes any added columns that a query does not use. Bin definitions are stored in column metadata, which is
    preserved through aggregations and table writes, so downstream steps label the bins correctly.
    """
    value = F.col(measure)
    has_finite_value = is_finite(value)
    ordinals = [
        bins.ordinal(measure).alias(name, metadata={"bins": json.dumps(asdict(bins))})
        for name, bins in ((BUCKET_ORD, buckets), (BAND, bands))
    ]
    measures = {
        "n": F.lit(1),
        "cancelled_n": F.when(is_cancelled() if hit is None else hit, 1).otherwise(0),
        "utilization_n": F.when(has_finite_value, 1).otherwise(0),
        "utilization_sum": F.when(has_finite_value, value).otherwise(0.0),
    }
    passthrough_columns = [
        f"`{name}`" for name in df.columns if name not in (BUCKET_ORD, BAND, *measures)
    ]
    return df.select(
        *passthrough_columns,
        *ordinals,
        *(column.alias(name) for name, column in measures.items()),
    )


def buckets_of(df: DataFrame) -> Bins:
    """Return the buckets used by the counts in `df`, or the default buckets for raw appointment rows."""
    return _bins_from_metadata(df, BUCKET_ORD, BUCKETS)


def bands_of(df: DataFrame) -> Bins:
    return _bins_from_metadata(df, BAND, BANDS)


def _bins_from_metadata(df: DataFrame, column: str, default: Bins) -> Bins:
    bins_json = (
        df.schema[column].metadata.get("bins")
        if {column, "cancelled_n"} <= set(df.columns)
        else None
    )
    return Bins(**json.loads(bins_json)) if bins_json else default


def as_counts(
    df: DataFrame, buckets: Bins | None = None, bands: Bins | None = None
) -> DataFrame:
    """Convert appointment rows to counts in the given bins. Return existing counts as is, or raise if their bins differ."""
    if "cancelled_n" not in df.columns:
        return add_count_columns(df, buckets=buckets or BUCKETS, bands=bands or BANDS)
    for requested_bins, get_bins in ((buckets, buckets_of), (bands, bands_of)):
        if requested_bins is not None and requested_bins != get_bins(df):
            raise ValueError(
                f"counts in {get_bins(df)} cannot be given in {requested_bins}; count the appointments again"
            )
    return df


def tally(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures grouped by `keys`, keeping groups with null keys."""
    counts = as_counts(df)
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES if name in counts.columns)
    )


def tally_non_null(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate like `tally`, dropping groups with a null key."""
    return tally(df, *keys).filter(all_not_null(*keys))


def summarize(df: DataFrame) -> DataFrame:
    """Pre-aggregate counts at a grain that supports every dashboard panel and filter selection."""
    return tally(df, *SUMMARY_KEYS)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def filter_valid_utilization(appointments: DataFrame) -> DataFrame:
    """Return the appointments with utilization in [0, 100]."""
    return appointments.filter(is_percentage(F.col(UTILIZATION)))


def sum_if(condition: Column, measure: str) -> Column:
    """Sum `measure` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0))


def exact_rate() -> Column:
    """Return the unrounded cancellation percentage of an aggregated group."""
    return percent("cancelled_n", "n")


def rounded_rate() -> Column:
    """Return the cancellation rate used for display and ranking, rounded half to even at one decimal place."""
    return round_half_even(exact_rate())


def mean_utilization() -> Column:
    """Return the mean of an aggregated group's finite utilization values, or null if there are none."""
    return F.try_divide("utilization_sum", "utilization_n")


def bucket_label(buckets: Bins) -> Column:
    return buckets.label(F.col(BUCKET_ORD)).alias(BUCKET)
