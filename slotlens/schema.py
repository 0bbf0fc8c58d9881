"""Column names and the declared schemas of the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CENTER = "service_center"
TYPE = "appointment_type"
CHANNEL = "channel"
DATE = "scheduled_date"
UTILIZATION = "technician_utilization_pct"
OUTCOME = "outcome_status"

BUCKET = "utilization_bucket"
BUCKET_ORD = "bucket_ord"
BAND = "band"
RATE = "cancellation_rate_pct"

DIMENSIONS = (CENTER, TYPE, CHANNEL)


class SchemaError(ValueError):
    """Raised when a source column is missing or has the wrong data type."""


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


APPOINTMENTS_SCHEMA = _build_schema(
    {
        CENTER: StringType(),
        TYPE: StringType(),
        CHANNEL: StringType(),
        DATE: DateType(),
        UTILIZATION: DoubleType(),
        OUTCOME: StringType(),
    }
)
APPOINTMENT_COLUMNS = tuple(APPOINTMENTS_SCHEMA.fieldNames())

BOOKING_EVENTS_SCHEMA = _build_schema(
    {
        "event_id": LongType(),
        "booking_id": LongType(),
        "changed_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
        CENTER: StringType(),
        TYPE: StringType(),
        CHANNEL: StringType(),
        "scheduled_at": TimestampNTZType(),
        "utilization_raw": DoubleType(),
        OUTCOME: StringType(),
        "rebooked_from": LongType(),
        "desk_note": StringType(),
    }
)

CSV_FILES_SCHEMA = _build_schema(
    {
        "file_id": LongType(),
        "file_path": StringType(),
        "modified_at": TimestampNTZType(),
    }
)

CSV_LINES_SCHEMA = _build_schema(
    {"file_id": LongType(), "line_no": LongType(), "line_text": StringType()}
)

SAVED_FILTERS_SCHEMA = _build_schema(
    {
        "filter_id": LongType(),
        "filter_name": StringType(),
        "service_centers": ArrayType(StringType()),
        "appointment_types": ArrayType(StringType()),
        "channels": ArrayType(StringType()),
    }
)

GLOSSARY_TERMS_SCHEMA = _build_schema(
    {"term": StringType(), "field_name": StringType(), "meaning": StringType()}
)

TABLE_SCHEMAS = {
    "appointments": APPOINTMENTS_SCHEMA,
    "booking_events": BOOKING_EVENTS_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "saved_filters": SAVED_FILTERS_SCHEMA,
    "glossary_terms": GLOSSARY_TERMS_SCHEMA,
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if any of `columns` is missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; the source has {df.columns}")


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` from `df`, raising `SchemaError` on a missing column or type mismatch."""
    require_columns(df, schema.fieldNames())
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaError("; ".join(type_mismatches))
    return df if df.columns == schema.fieldNames() else df.select(*schema.fieldNames())
