"""Queries over the booking system's change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.jobs.archive import archive_feed, compare_to_final_state
from slotlens.jobs.export import export_and_check
from slotlens.jobs.full_run import run_reports
from slotlens.jobs.history import BookingHistory
from slotlens.jobs.upsert import upsert_by_month
from slotlens.models.edit_patterns import mine_cancellation_patterns
from slotlens.operators import bookings, overlap, refills
from slotlens.plans import sql_parts as sql
from slotlens.plans.tables import SECOND_QUARTER_START
from slotlens.schema import CHANNEL
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_events, read_table

MONTH_ENDS = tuple(
    date(2025, month + 1, 1) - timedelta(days=1) for month in range(1, 7)
)


def booking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a table in monthly batches and return each booking's current state."""
    return (
        upsert_by_month(read_events(spark, data_dir), new_folder(spark, "bookings"))
        .read()
        .drop("changed_at")
    )


BOOKING_UPSERT_SQL = (
    f"SELECT booking_id, event_id, {sql.APPOINTMENT_COLUMN_LIST} FROM {sql.BOOKINGS}"
)


def cancellation_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each center's short-notice cancellations (under 24 hours before the slot), which leave the bay empty."""
    return bookings.cancellation_notice(read_events(spark, data_dir))


CANCELLATION_NOTICE_SQL = f"""
SELECT service_center, count(*) AS cancelled_n,
       count(*) FILTER (epoch(scheduled_at - cancelled_at) < 24 * 3600) AS short_notice_n,
       {sql.round_half_even("short_notice_n / cancelled_n * 100")} AS short_notice_pct
FROM {sql.LATEST_EVENTS}
JOIN (SELECT booking_id, min(changed_at) AS cancelled_at
      FROM (FROM booking_events
            QUALIFY bool_and(outcome_status IS NOT DISTINCT FROM 'Cancelled')
                    OVER (PARTITION BY booking_id ORDER BY changed_at DESC, event_id DESC))
      GROUP BY ALL) USING (booking_id)
WHERE outcome_status = 'Cancelled' AND service_center IS NOT NULL AND scheduled_at IS NOT NULL
GROUP BY service_center"""


def booking_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's cumulative cancellation incidence by days since booking, censoring open bookings."""
    return bookings.booking_survival(read_events(spark, data_dir))


BOOKING_SURVIVAL_SQL = f"""
WITH aged AS (
    SELECT channel, outcome_status,
           (if(outcome_status IS NULL, max(last_day) OVER (), last_day) - first_day)::INT AS age_days
    FROM {sql.LATEST_EVENTS}
    JOIN (SELECT booking_id, min(changed_at)::DATE AS first_day, max(changed_at)::DATE AS last_day
          FROM booking_events GROUP BY ALL) USING (booking_id)
), ages AS (
    SELECT channel, age_days,
           (SELECT count(*) FROM aged o WHERE o.channel = a.channel AND o.age_days >= a.age_days) AS at_risk_n,
           count(outcome_status) AS closed_n, {sql.CANCELLED_COUNT} AS cancelled_n
    FROM aged a WHERE channel IS NOT NULL GROUP BY channel, age_days)
SELECT * EXCLUDE (open_before), open_before * (at_risk_n - closed_n) / at_risk_n AS open_share,
       sum(open_before * cancelled_n / at_risk_n) OVER (PARTITION BY channel ORDER BY age_days) AS cancelled_share
FROM (SELECT *, coalesce(product((at_risk_n - closed_n) / at_risk_n) OVER (
                    PARTITION BY channel ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ), 1) AS open_before
      FROM ages)"""


def report_restatements(
    spark: SparkSession, data_dir: str, report_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Compare the 90-day center report as of each report date with its restatement after later events."""
    return bookings.report_restatements(read_events(spark, data_dir), report_dates)


REPORT_RESTATEMENTS_SQL = f"""
WITH views AS (
    SELECT report_date, is_final, service_center, scheduled_at, outcome_status = 'Cancelled' AS hit
    FROM booking_events, (SELECT last_day(make_date(2025, range, 1)) AS report_date FROM range(1, 7)),
         (VALUES (false), (true)) AS kinds(is_final)
    WHERE is_final OR received_at::DATE <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, is_final, booking_id ORDER BY changed_at DESC, event_id DESC) = 1)
SELECT report_date, service_center,
       count(*) FILTER (NOT is_final) AS reported_n, count(*) FILTER (NOT is_final AND hit) AS reported_cancelled_n,
       {sql.severity("reported_cancelled_n / nullif(reported_n, 0) * 100")} AS reported_severity,
       count(*) FILTER (is_final) AS final_n, count(*) FILTER (is_final AND hit) AS final_cancelled_n,
       {sql.severity("final_cancelled_n / nullif(final_n, 0) * 100")} AS final_severity
FROM views WHERE service_center IS NOT NULL AND scheduled_at::DATE BETWEEN report_date - 89 AND report_date
GROUP BY report_date, service_center"""


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of rescheduled bookings to its last booking and final outcome."""
    return bookings.resolve_reschedule_chains(read_events(spark, data_dir))


RESCHEDULE_CHAINS_SQL = f"""
WITH RECURSIVE bookings AS {sql.LATEST_EVENTS}, members AS (
    SELECT booking_id AS first_booking_id, booking_id, outcome_status, 0::BIGINT AS depth
    FROM bookings WHERE rebooked_from IS NULL OR rebooked_from NOT IN (SELECT booking_id FROM bookings)
    UNION ALL
    SELECT first_booking_id, b.booking_id, b.outcome_status, depth + 1
    FROM members m JOIN bookings b ON b.rebooked_from = m.booking_id)
SELECT first_booking_id, count(*) OVER (PARTITION BY first_booking_id) AS booking_n, depth AS hops,
       booking_id AS last_booking_id, outcome_status AS final_outcome
FROM members
QUALIFY depth > 0 AND row_number() OVER (PARTITION BY first_booking_id ORDER BY depth DESC, booking_id DESC) = 1"""


def export_appointments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bookings to the appointments CSV and check that its cancellation rates rise with workload."""
    return export_and_check(read_events(spark, data_dir), new_folder(spark, "export"))


EXPORT_APPOINTMENTS_CSV_SQL = sql.bucket_fractions(sql.BOOKINGS)


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (export, load and reports) on the change feed and return the row counts per stage."""
    return run_reports(
        read_events(spark, data_dir), new_folder(spark, "reports"), run_id="first"
    )


FULL_REPORT_RUN_SQL = f"WITH bookings AS {sql.BOOKINGS}\n" + "\nUNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n FROM bookings WHERE {predicate}"
    for stage, predicate in {
        "export": "true",
        "load": "true",
        "center_report": "service_center <> ''",
        "matrix_report": "appointment_type <> '' AND u > 0",
        "bucket_query": "true",
    }.items()
)


def booking_history(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_QUARTER_START
) -> DataFrame:
    """Merge the events received before `cutoff`, then the rest, into a history table and return its versions."""
    events = read_events(spark, data_dir)
    history = BookingHistory(spark, new_folder(spark, "history"))
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    history.merge(events.filter(is_before_cutoff))
    history.merge(events.filter(~is_before_cutoff))
    return history.read()


_STATE_COLUMNS_SQL = "service_center, appointment_type, channel, scheduled_at, technician_utilization_pct, outcome_status"
_DEDUPED_EVENTS_SQL = sql.conform_events(
    "(SELECT DISTINCT ON (event_id) * FROM booking_events)"
)
_BOOKING_WINDOW_SQL = "(PARTITION BY booking_id ORDER BY changed_at, event_id)"

BOOKING_HISTORY_SQL = f"""
SELECT booking_id, version_no, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY booking_id ORDER BY version_no) AS valid_to,
       count(*) AS event_n, {_STATE_COLUMNS_SQL}
FROM (SELECT *, count(*) FILTER (is_change) OVER {_BOOKING_WINDOW_SQL} AS version_no
      FROM (SELECT *, ({_STATE_COLUMNS_SQL}) IS DISTINCT FROM lag(({_STATE_COLUMNS_SQL})) OVER {_BOOKING_WINDOW_SQL} AS is_change
            FROM {_DEDUPED_EVENTS_SQL}))
GROUP BY booking_id, version_no, {_STATE_COLUMNS_SQL}"""


def freed_place_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each slot freed by a cancellation or reschedule to the later booking that refilled it, if any."""
    return refills.match_slot_refills(read_events(spark, data_dir))


FREED_PLACE_REFILLS_SQL = f"""
WITH bookings AS (
    SELECT booking_id, last.service_center, last.scheduled_at::DATE AS scheduled_date, last.outcome_status,
           min(each.changed_at) AS made_at,
           min(each.changed_at) FILTER (each.outcome_status = last.outcome_status) AS freed_at
    FROM {sql.LATEST_EVENTS} last JOIN booking_events each USING (booking_id)
    WHERE last.service_center IS NOT NULL AND last.scheduled_at IS NOT NULL GROUP BY ALL
), takers AS (
    SELECT service_center, scheduled_date, booking_id AS refilled_by, made_at AS refilled_at,
           row_number() OVER (PARTITION BY service_center, scheduled_date ORDER BY made_at, booking_id) AS turn
    FROM bookings
), places AS (
    SELECT *, row_number() OVER (PARTITION BY service_center, scheduled_date ORDER BY freed_at, booking_id) AS place
    FROM (SELECT bookings.*, count(*) FILTER (refilled_at <= freed_at) AS too_early
          FROM bookings JOIN takers USING (service_center, scheduled_date)
          WHERE outcome_status IN ('Cancelled', 'Rescheduled') GROUP BY ALL)
)
SELECT booking_id, service_center, scheduled_date, outcome_status, freed_at, refilled_by, refilled_at
FROM (SELECT *, place + max(too_early - place + 1) OVER (PARTITION BY service_center, scheduled_date ORDER BY place)
             AS turn FROM places)
LEFT JOIN takers USING (service_center, scheduled_date, turn)"""


def bucketed_booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed as a bucketed table, then compare each event to its booking's final state without a shuffle."""
    archive_path = new_folder(spark, "archive")
    archive_feed(read_events(spark, data_dir), archive_path)
    return compare_to_final_state(spark, archive_path)


BUCKETED_BOOKING_HISTORY_SQL = f"""
SELECT own.event_id, booking_id, last.outcome_status AS final_outcome_status,
       datesub('second', own.changed_at, last.changed_at) AS seconds_to_final,
       last.technician_utilization_pct - own.technician_utilization_pct AS utilization_drift,
       own.service_center IS DISTINCT FROM last.service_center AS center_moved,
       own.scheduled_at IS DISTINCT FROM last.scheduled_at AS slot_moved
FROM {_DEDUPED_EVENTS_SQL} own JOIN {sql.conform_events(sql.LATEST_EVENTS)} last USING (booking_id)"""


def cancellation_event_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of edits to open bookings and compute the cancellation rate and lift of each."""
    return mine_cancellation_patterns(read_events(spark, data_dir))


CANCELLATION_EVENT_PATTERNS_SQL = f"""
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT booking_id, position, unnest(list_distinct(edits)) AS edit FROM (
        SELECT booking_id, row_number() OVER in_order AS position, outcome_status, [
            if(service_center IS DISTINCT FROM lag(service_center) OVER in_order, 'center_changed', NULL),
            if(appointment_type IS DISTINCT FROM lag(appointment_type) OVER in_order, 'type_changed', NULL),
            if(channel IS DISTINCT FROM lag(channel) OVER in_order, 'channel_changed', NULL),
            if(scheduled_at IS DISTINCT FROM lag(scheduled_at) OVER in_order, 'slot_moved', NULL),
            CASE sign(technician_utilization_pct - lag(technician_utilization_pct) OVER in_order)
                WHEN 1 THEN 'load_rose' WHEN -1 THEN 'load_fell' END] AS edits
        FROM {_DEDUPED_EVENTS_SQL} WINDOW in_order AS {_BOOKING_WINDOW_SQL})
    WHERE position > 1 AND outcome_status IS NULL
), held(booking_id, pattern, edit_n, reached) AS (
    SELECT booking_id, edit, 1, position FROM edits
    UNION
    SELECT booking_id, pattern || ' > ' || edit, edit_n + 1, position
    FROM held JOIN edits USING (booking_id) WHERE position > reached AND edit_n < 3
), closed AS (
    SELECT booking_id, outcome_status FROM {sql.LATEST_EVENTS} WHERE outcome_status IS NOT NULL
)
SELECT pattern, edit_n, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n, {sql.EXACT_RATE} AS cancellation_rate_pct,
       {sql.EXACT_RATE} / (SELECT nullif({sql.EXACT_RATE}, 0) FROM closed) AS lift
FROM (SELECT DISTINCT booking_id, pattern, edit_n FROM held) JOIN closed USING (booking_id)
GROUP BY pattern, edit_n HAVING n >= 30"""


def channel_booking_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of glossary channels, count the bookings that moved between them and so are counted in both."""
    channel_terms = read_table(spark, data_dir, "glossary_terms").filter(
        F.col("field_name") == CHANNEL
    )
    return overlap.booking_overlap(
        read_events(spark, data_dir), [row.term for row in channel_terms.collect()]
    )


CHANNEL_BOOKING_OVERLAP_SQL = """
WITH sets AS (
    SELECT channel, list(DISTINCT booking_id) AS ids FROM booking_events
    WHERE channel IN (SELECT term FROM glossary_terms WHERE field_name = 'channel') GROUP BY channel)
SELECT a.channel, b.channel AS other_channel, len(a.ids) AS n, len(b.ids) AS other_n,
       len(list_distinct(a.ids || b.ids)) AS either_n, len(list_intersect(a.ids, b.ids)) AS both_n,
       len(list_intersect(a.ids, b.ids)) / either_n AS jaccard
FROM sets a JOIN sets b ON a.channel < b.channel"""
