"""Streaming jobs, each run until all available data in its source table is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.plans import sql_parts as sql
from slotlens.plans.centers import CENTER_SCORECARDS_SQL
from slotlens.scratch import new_folder
from slotlens.sources.tables import stream_table
from slotlens.streaming.bookings import BookingMatrix, DailyOutcomes
from slotlens.streaming.centers import CenterSeverity, HighRiskAlerts
from slotlens.streaming.ingest import CsvIngest
from slotlens.streaming.sessions import EditSessions


def _run_streaming_job(
    job_class: type, spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    job = job_class(spark, new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, table_name)).awaitTermination()
    return job.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV files to a table exactly once and return loaded, cancelled and rejected counts per file."""
    return _run_streaming_job(CsvIngest, spark, data_dir, "csv_lines")


STREAM_CSV_INGEST_SQL = f"""
SELECT file_id, count(*) FILTER (verdict = 'good') AS loaded_n,
       count(*) FILTER (verdict = 'good' AND outcome_status = 'Cancelled') AS cancelled_n,
       count(*) FILTER (verdict LIKE 'bad%') AS refused_n
FROM {sql.VALIDATED_LINES} GROUP BY file_id"""


def stream_center_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each center's cancellation rate, severity and mean utilization."""
    return _run_streaming_job(CenterSeverity, spark, data_dir, "appointments")


STREAM_CENTER_SEVERITY_SQL = (
    f"SELECT * EXCLUDE (region, region_position) FROM ({CENTER_SCORECARDS_SQL})"
)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's seven-day windows that have a high-risk cancellation rate and meet the minimum sample size."""
    return _run_streaming_job(HighRiskAlerts, spark, data_dir, "appointments")


STREAM_HIGH_RISK_ALERTS_SQL = f"""
SELECT service_center, window_end, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n, {sql.EXACT_RATE} AS cancellation_rate_pct
FROM (SELECT *, scheduled_date + unnest(range(7))::INT AS window_end FROM appointments)
WHERE service_center IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL HAVING n >= 30 AND cancellation_rate_pct > 25"""


def stream_current_booking_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the type-by-workload matrix from booking events, moving updated bookings between cells."""
    return _run_streaming_job(BookingMatrix, spark, data_dir, "booking_events")


STREAM_CURRENT_BOOKING_CELLS_SQL = f"""
SELECT appointment_type, utilization_bucket, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n,
       {sql.RATE} AS cancellation_rate_pct
FROM {sql.BOOKINGS} WHERE appointment_type IS NOT NULL AND bucket_ord IS NOT NULL GROUP BY ALL"""


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated booking events per day, channel and outcome, counting very late events separately."""
    return _run_streaming_job(DailyOutcomes, spark, data_dir, "booking_events")


STREAM_DAILY_OUTCOMES_SQL = """
SELECT changed_at::DATE AS change_date, channel, count(*) FILTER (NOT late) AS event_n,
       count(*) FILTER (NOT late AND outcome_status = 'Cancelled') AS cancelled_n,
       count(*) FILTER (NOT late AND outcome_status = 'Rescheduled') AS rescheduled_n,
       count(*) FILTER (NOT late AND outcome_status = 'Completed') AS completed_n, count(*) FILTER (late) AS late_n
FROM (SELECT DISTINCT ON (event_id) *, received_at > changed_at + INTERVAL 72 HOUR AS late FROM booking_events)
GROUP BY ALL"""


def booking_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each booking's change events and return the closed sessions with their final outcome."""
    return _run_streaming_job(EditSessions, spark, data_dir, "booking_events")


BOOKING_EDIT_SESSIONS_SQL = """
SELECT booking_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS event_n,
       last(outcome_status ORDER BY changed_at, event_id) AS outcome_status
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY booking_id ORDER BY changed_at) AS session
      FROM (SELECT *, changed_at - INTERVAL 1 DAY > lag(changed_at) OVER (PARTITION BY booking_id ORDER BY changed_at)
                          AS is_new
            FROM (SELECT DISTINCT ON (event_id) * FROM booking_events)))
GROUP BY booking_id, session HAVING ended_at + INTERVAL 22 DAY <= (SELECT max(changed_at) FROM booking_events)"""
