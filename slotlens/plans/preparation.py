"""Queries that conform, filter, label, validate and standardize appointments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs.publish import publish_standardized
from slotlens.operators import prepare
from slotlens.operators.bookings import BOOKING_ID, FEED_MAPPING, current_appointments
from slotlens.operators.prepare import Selection
from slotlens.operators.quality import run_quality_checks
from slotlens.plans import sql_parts as sql
from slotlens.plans.dashboard import MAIN_CHANNELS, MAIN_CHANNELS_SQL
from slotlens.schema import APPOINTMENT_COLUMNS
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_appointments, read_events, read_table

FIRST_BUSINESS_DAY = date(2025, 1, 1)
LAST_BUSINESS_DAY = date(2025, 6, 30)

QUICK_JOBS_AT_LARGE_CENTERS = Selection(
    centers=("Ambervoss, ZB", "Corvanmere, XE", "Eldrithal, ZB"),
    types=("Seasonal Wheel Swap", "Coolant Flush/Refill", "Glass Chip Mending"),
    channels=MAIN_CHANNELS.channels,
)


def _read_appointment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.without_nan(read_appointments(spark, data_dir))


def conform_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each booking event to the six-column appointments schema."""
    return prepare.conform(
        read_events(spark, data_dir), FEED_MAPPING, keep=["event_id"]
    )


CONFORM_BOOKINGS_SQL = f"SELECT event_id, {sql.APPOINTMENT_COLUMN_LIST} FROM {sql.conform_events('booking_events')}"


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each booking, mapped to the appointments schema."""
    return current_appointments(read_events(spark, data_dir), keep=[BOOKING_ID])


CONFORM_SQL = f"SELECT booking_id, {sql.APPOINTMENT_COLUMN_LIST} FROM {sql.BOOKINGS}"


def filter_appointments(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = QUICK_JOBS_AT_LARGE_CENTERS,
) -> DataFrame:
    """Filter appointments to the selected centers, types and channels."""
    return prepare.filter_dimensions(_read_appointment_rows(spark, data_dir), selection)


FILTER_APPOINTMENTS_SQL = f"""
SELECT {sql.APPOINTMENT_COLUMN_LIST} FROM {MAIN_CHANNELS_SQL}
WHERE service_center IN {QUICK_JOBS_AT_LARGE_CENTERS.centers}
  AND appointment_type IN {QUICK_JOBS_AT_LARGE_CENTERS.types}"""


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter appointments to the main channels, keeping all centers and types, including nulls."""
    return filter_appointments(spark, data_dir, MAIN_CHANNELS)


FILTER_DIMENSIONS_SQL = f"SELECT {sql.APPOINTMENT_COLUMN_LIST} FROM {MAIN_CHANNELS_SQL}"


def flag_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a cancellation flag to each appointment."""
    return prepare.flag_outcome(_read_appointment_rows(spark, data_dir))


_IS_CANCELLED_SQL = "outcome_status IS NOT DISTINCT FROM 'Cancelled' AS is_cancelled"
FLAG_OUTCOME_SQL = (
    f"SELECT {sql.APPOINTMENT_COLUMN_LIST}, {_IS_CANCELLED_SQL} FROM {sql.APPOINTMENTS}"
)


def bucket_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appointment to the right-closed utilization bucket used by the dashboard."""
    return prepare.bucket_right_closed(_read_appointment_rows(spark, data_dir))


BUCKET_RIGHT_CLOSED_SQL = f"SELECT {sql.APPOINTMENT_COLUMN_LIST}, utilization_bucket, bucket_ord FROM {sql.APPOINTMENTS}"


def bucket_left_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appointment to the left-closed utilization bucket used by the stored-table report."""
    return prepare.bucket_left_closed(_read_appointment_rows(spark, data_dir))


BUCKET_LEFT_CLOSED_SQL = f"""
SELECT {sql.APPOINTMENT_COLUMN_LIST}, left_closed_bucket AS utilization_bucket,
       list_position(['0-40', '40-60', '60-80', '80-100'], left_closed_bucket) AS bucket_ord
FROM {sql.APPOINTMENTS}"""


def band_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appointment to a 10-point utilization band."""
    return prepare.band_equal_width(_read_appointment_rows(spark, data_dir))


_BAND_LABEL_SQL = "(band * 10 - 10) || '-' || (band * 10) || '%'"
BAND_EQUAL_WIDTH_SQL = f"""
SELECT {sql.APPOINTMENT_COLUMN_LIST}, {_BAND_LABEL_SQL} AS label, (band * 10 - 10)::DOUBLE AS low, (band * 10)::DOUBLE AS high,
       (band * 10 - 5)::DOUBLE AS midpoint
FROM {sql.APPOINTMENTS}"""


def label_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cancellation flag, right- and left-closed buckets and utilization band to each appointment."""
    return prepare.label_appointments(read_appointments(spark, data_dir))


LABEL_APPOINTMENTS_SQL = f"""
SELECT {sql.APPOINTMENT_COLUMN_LIST}, {_IS_CANCELLED_SQL}, utilization_bucket, bucket_ord, left_closed_bucket,
       {_BAND_LABEL_SQL} AS band_label
FROM {sql.APPOINTMENTS}"""


def appointment_quality_checks(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_BUSINESS_DAY,
    end_date: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Count the missing, unknown and out-of-range values that silently skew the rates or are excluded from them."""
    glossary = read_table(spark, data_dir, "glossary_terms")
    return run_quality_checks(
        read_appointments(spark, data_dir), glossary, start_date, end_date
    )


_QUALITY_CHECKS = [
    *((name, "missing", f"{name} IS NULL") for name in APPOINTMENT_COLUMNS),
    *(
        (
            name,
            "unknown_term",
            f"{name} IS NOT NULL AND ('{name}', {name}) NOT IN (SELECT (field_name, term) FROM g)",
        )
        for name in ("appointment_type", "channel", "outcome_status")
    ),
    ("technician_utilization_pct", "out_of_range", "u < 0 OR u > 100"),
    (
        "scheduled_date",
        "out_of_range",
        f"scheduled_date NOT BETWEEN '{FIRST_BUSINESS_DAY}' AND '{LAST_BUSINESS_DAY}'",
    ),
    ("technician_utilization_pct", "zero", "u = 0"),
]
APPOINTMENT_QUALITY_CHECKS_SQL = f"WITH a AS {sql.APPOINTMENTS}, g AS (FROM glossary_terms)\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS field_name, '{problem}' AS problem, (SELECT count(*) FROM a WHERE {predicate}) AS failed_n, "
    "count(*) AS n FROM a"
    for name, problem, predicate in _QUALITY_CHECKS
)


def standardize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the appointments with case and whitespace normalized to the glossary, and return the mapping."""
    glossary = read_table(spark, data_dir, "glossary_terms")
    return publish_standardized(
        read_appointments(spark, data_dir), glossary, new_folder(spark, "standardized")
    )


_NORMALIZE_TEXT_SQL = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
STANDARDIZE_TERMS_SQL = f"""
SELECT v.field_name, raw_value, min(term) AS term, n
FROM (SELECT field_name, raw_value, count(*) AS n
      FROM appointments UNPIVOT (raw_value FOR field_name IN (appointment_type, channel, outcome_status))
      GROUP BY ALL) v
LEFT JOIN glossary_terms g ON g.field_name = v.field_name AND {_NORMALIZE_TEXT_SQL.format("term")} = {_NORMALIZE_TEXT_SQL.format("raw_value")}
GROUP BY ALL"""
