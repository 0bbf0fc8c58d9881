"""Row-level transformations that conform a source to the schema and filter and label appointments, without shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import BANDS, BUCKETS, Bins
from slotlens.functions.numbers import clamp, round_half_even, nan_to_null
from slotlens.functions.outcomes import CANCELLED, has_outcome
from slotlens.schema import (
    APPOINTMENT_COLUMNS,
    APPOINTMENTS_SCHEMA,
    BUCKET,
    BUCKET_ORD,
    DIMENSIONS,
    UTILIZATION,
    SchemaError,
    require_columns,
)


@dataclass(frozen=True)
class Selection:
    """A filter on centers, types and channels. None matches everything, including nulls; an empty list matches nothing."""

    centers: Sequence[str] | None = None
    types: Sequence[str] | None = None
    channels: Sequence[str] | None = None

    def condition(self) -> Column:
        """Build a predicate that requires center, type and channel to each match a value in their list exactly."""
        predicate = F.lit(True)
        for name, allowed_values in zip(
            DIMENSIONS, (self.centers, self.types, self.channels)
        ):
            if isinstance(allowed_values, str):
                raise TypeError(
                    f"expected a list of values for {name}, got the single text {allowed_values!r}"
                )
            if allowed_values is not None:
                predicate &= F.col(name).isin(list(allowed_values))
        return predicate


def conform(
    source: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Project `source` onto `keep` and the six appointments columns.

    `mapping` maps appointments columns to source columns where the names differ. Timestamps are truncated to dates,
    and utilization is clamped to [0, 100] and rounded to one decimal. Strings are left unchanged.
    """
    unknown_cols = sorted(set(mapping) - set(APPOINTMENT_COLUMNS))
    if unknown_cols:
        raise SchemaError(
            f"{unknown_cols} are not among the appointments columns {list(APPOINTMENT_COLUMNS)}"
        )
    source_names = {name: mapping.get(name, name) for name in APPOINTMENT_COLUMNS}
    require_columns(source, [*keep, *source_names.values()])

    columns = {
        field.name: F.col(f"`{source_names[field.name]}`").cast(field.dataType)
        for field in APPOINTMENTS_SCHEMA
    }
    columns[UTILIZATION] = round_half_even(clamp(columns[UTILIZATION], 0, 100))
    return source.select(
        *keep, *(column.alias(name) for name, column in columns.items())
    )


def filter_dimensions(df: DataFrame, selection: Selection) -> DataFrame:
    """Keep the rows, raw or aggregated, that match the selection. The predicates are pushed down to the scan."""
    return df.filter(selection.condition())


def without_nan(appointments: DataFrame) -> DataFrame:
    """Replace NaN utilization with null, so that missing values have a single representation downstream."""
    return appointments.withColumn(UTILIZATION, nan_to_null(F.col(UTILIZATION)))


def flag_outcome(
    df: DataFrame, value: str = CANCELLED, name: str = "is_cancelled"
) -> DataFrame:
    """Add a non-null flag that is true where the outcome is exactly `value`."""
    return df.withColumn(name, has_outcome(value))


def bucket_right_closed(
    df: DataFrame, column: str = UTILIZATION, buckets: Bins = BUCKETS
) -> DataFrame:
    """Add the dashboard's bucket (low, high] and its ordinal. Values outside every bucket get null."""
    return _with_bucket(df, buckets, buckets.ordinal(column))


def bucket_left_closed(
    df: DataFrame, column: str = UTILIZATION, buckets: Bins = BUCKETS
) -> DataFrame:
    """Add the stored-table report's bucket [low, high) and its ordinal. Every row is assigned a bucket."""
    return _with_bucket(df, buckets, buckets.left_closed_ordinal(column))


def _with_bucket(df: DataFrame, buckets: Bins, ordinal: Column) -> DataFrame:
    return df.withColumns({BUCKET: buckets.label(ordinal), BUCKET_ORD: ordinal})


def band_equal_width(
    df: DataFrame, column: str = UTILIZATION, bands: Bins = BANDS
) -> DataFrame:
    """Add the label, edges and midpoint of the trend band that `column` falls in."""
    return df.withColumns(band_columns(bands, bands.ordinal(column)))


def band_columns(bands: Bins, ordinal: Column) -> dict[str, Column]:
    low = bands.low(ordinal)
    high = bands.high(ordinal)
    return {
        "label": bands.label(ordinal),
        "low": low,
        "high": high,
        "midpoint": (low + high) / 2,
    }


def label_appointments(appointments: DataFrame) -> DataFrame:
    """Add the cancellation flag, the right-closed and left-closed buckets and the band to every appointment."""
    return bucket_right_closed(flag_outcome(without_nan(appointments))).withColumns(
        {
            "left_closed_bucket": BUCKETS.label(
                BUCKETS.left_closed_ordinal(UTILIZATION)
            ),
            "band_label": BANDS.label(BANDS.ordinal(UTILIZATION)),
        }
    )
