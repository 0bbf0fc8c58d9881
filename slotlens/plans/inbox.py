"""Queries that read, audit, load and report on the CSV inbox."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.jobs import inbox_reports, load
from slotlens.jobs.changes import compare_exports
from slotlens.jobs.dashboard import refresh_from_inbox
from slotlens.jobs.reload import InboxMirror
from slotlens.operators import csv_audit
from slotlens.operators.prepare import Selection
from slotlens.operators.ranking import first_row
from slotlens.operators.rates import rank_centers
from slotlens.plans import sql_parts as sql
from slotlens.scratch import new_folder
from slotlens.sources.inbox import TableInbox
from slotlens.sources.intake import CsvBatch, get_valid_rows
from slotlens.sources.tables import read_table

FIRST_SYNC_DAY = date(2025, 6, 1)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of files with the expected header into typed rows, with source file and line number."""
    return get_valid_rows(CsvBatch(read_table(spark, data_dir, "csv_lines")).lines)


CSV_SCAN_TYPED_SQL = f"SELECT file_id, line_no, {sql.APPOINTMENT_COLUMN_LIST} FROM {sql.VALIDATED_LINES} WHERE verdict = 'good'"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid lines with their rejection reason, so that senders can fix their files."""
    lines = read_table(spark, data_dir, "csv_lines")
    return inbox_reports.quarantine_lines(lines, new_folder(spark, "quarantine")).result


CSV_QUARANTINE_SQL = f"""
SELECT file_id, line_no, verdict AS reason, line_text FROM {sql.VALIDATED_LINES} WHERE verdict LIKE 'bad%'"""


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files with old and new schemas into typed rows, resolving columns by header name."""
    return inbox_reports.read_all_layouts(
        read_table(spark, data_dir, "csv_lines"), new_folder(spark, "unread-files")
    )


_FIELD_BY_HEADER_SQL = "nullif(fields[list_position(names, '{}')], '')"
_ROWS_BY_HEADER_SQL = f"""
SELECT file_id, line_no, {_FIELD_BY_HEADER_SQL.format("service_center")} AS service_center,
       {_FIELD_BY_HEADER_SQL.format("appointment_type")} AS appointment_type, {_FIELD_BY_HEADER_SQL.format("channel")} AS channel,
       try_cast(d AS DATE) AS scheduled_date, try_cast(u AS DOUBLE) AS technician_utilization_pct,
       {_FIELD_BY_HEADER_SQL.format("outcome_status")} AS outcome_status
FROM (SELECT *, string_split(header, ',') AS names, {_FIELD_BY_HEADER_SQL.format("scheduled_date")} AS d,
             {_FIELD_BY_HEADER_SQL.format("technician_utilization_pct")} AS u
      FROM {sql.PARSED_LINES})
WHERE line_no <> 1 AND len(fields) = len(names)
  AND (d IS NULL OR {sql.is_valid_date("d")}) AND (u IS NULL OR {sql.is_number("u")})"""
CSV_SCAN_BY_HEADER_SQL = f"""{_ROWS_BY_HEADER_SQL}
  AND list_unique(names) = len(names)
  AND list_has_all(list_append(names, 'channel'), string_split('{sql.CSV_HEADER}', ','))"""


def inbox_dashboard(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute and write all panels directly from the inbox, resolving columns by name, and return the chart data."""
    snapshot, _ = refresh_from_inbox(
        TableInbox.read(spark, data_dir), selection, new_folder(spark, "dashboard")
    )
    return snapshot.chart_points()


_COMPLETE_HEADER_ROWS_SQL = sql.with_utilization_bins(
    f"""({_ROWS_BY_HEADER_SQL}
  AND list_bool_and([len([n FOR n IN names IF n = c]) = 1 FOR c IN string_split('{sql.CSV_HEADER}', ',')])
  AND file_id IN (SELECT arg_max(file_id, (modified_at, file_id)) FROM csv_files GROUP BY file_path))"""
)
INBOX_DASHBOARD_SQL = f"""
SELECT panel, item, count(*) AS n, {sql.RATE} AS cancellation_rate_pct
FROM (SELECT outcome_status, 'all' AS overall, service_center AS center, channel, utilization_bucket AS bucket,
             format('{{}}-{{}}%', band * 10 - 10, band * 10) AS trend
      FROM {_COMPLETE_HEADER_ROWS_SQL})
UNPIVOT (item FOR panel IN (overall, center, channel, bucket, trend))
GROUP BY ALL HAVING panel <> 'trend' OR n >= 30"""


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each file, relative to the expected columns and to the file's previous version."""
    inbox = TableInbox.read(spark, data_dir)
    return csv_audit.detect_schema_drift(inbox.files, inbox.lines)


CSV_SCHEMA_DRIFT_SQL = f"""
SELECT file_id, file_path,
       CASE WHEN names = expected THEN 'ok' WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            WHEN NOT list_has_any(names, expected) THEN 'no_header' ELSE 'changed' END AS status,
       coalesce(array_to_string([e FOR e IN expected IF NOT list_contains(names, e)], ','), '') AS missing_columns,
       len([n FOR n IN names IF NOT list_contains(expected, n)]) AS extra_n,
       names <> lag(names) OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS differs_from_previous
FROM (SELECT *, coalesce(string_split(line_text, ','), []) AS names, string_split('{sql.CSV_HEADER}', ',') AS expected
      FROM csv_files LEFT JOIN (FROM csv_lines WHERE line_no = 1) USING (file_id))"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its records, to reveal invalid text in numeric or date columns."""
    return csv_audit.infer_column_types(read_table(spark, data_dir, "csv_lines"))


CSV_INFER_SCHEMA_SQL = f"""
SELECT file_id, i::INT AS column_no, names[i] AS column_name,
       CASE WHEN count(*) FILTER (f <> '') = 0 THEN 'unknown'
            WHEN bool_and({sql.is_number("f")}) FILTER (f <> '') THEN 'double'
            WHEN bool_and({sql.is_valid_date("f")}) FILTER (f <> '') THEN 'date' ELSE 'string' END AS inferred_type,
       count(*) FILTER (f = '') AS empty_n, count(*) FILTER (f <> '') AS filled_n
FROM (SELECT *, if(line_no <> 1 AND len(fields) = len(names), fields[i], NULL) AS f
      FROM (SELECT *, generate_subscripts(names, 1) AS i
            FROM (SELECT *, string_split(header, ',') AS names FROM {sql.PARSED_LINES})))
WHERE list_contains(names, 'outcome_status') GROUP BY 1, 2, 3"""


def center_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per center, highest first, from the latest version of each inbox file."""
    return inbox_reports.center_report(TableInbox.read(spark, data_dir)).result


CENTER_RATE_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY cancellation_rate_pct DESC, service_center) AS position
FROM (SELECT service_center, {sql.RATE} AS cancellation_rate_pct, count(*) AS n
      FROM {sql.INBOX_ROWS} WHERE service_center IS NOT NULL GROUP BY ALL)"""


def type_bucket_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cancellation rates by type and utilization bucket, using the latest version of each inbox file."""
    return inbox_reports.matrix_report(TableInbox.read(spark, data_dir)).result


TYPE_BUCKET_RATE_REPORT_SQL = sql.pivot_by_bucket(sql.INBOX_ROWS, "rate")


def load_table_center_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox into a table, then query it with SQL to rank centers by cancellation rate."""
    load.load_inbox(TableInbox.read(spark, data_dir), new_folder(spark, "appointments"))
    return rank_centers(load.query_rate_by_center(spark))


LOAD_TABLE_CENTER_RATES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY cancellation_rate_pct DESC, service_center NULLS LAST) AS position
FROM (SELECT service_center, {sql.RATE_HALF_UP} AS cancellation_rate_pct, count(*) AS n
      FROM {sql.INBOX_ROWS} GROUP BY ALL)"""


def reload_changed_files(
    spark: SparkSession, data_dir: str, first_sync: date = FIRST_SYNC_DAY
) -> DataFrame:
    """Load earliest file versions dated before `first_sync`, then return the per-path result of an incremental sync."""
    inbox = TableInbox.read(spark, data_dir)
    earliest_files = first_row(
        inbox.files, ["modified_at", "file_id"], by=["file_path"]
    )
    mirror = InboxMirror(spark, new_folder(spark, "mirror"))
    mirror.sync(
        TableInbox(
            earliest_files.filter(F.col("modified_at").cast("date") < first_sync),
            inbox.lines,
        )
    )
    return mirror.sync(inbox)


RELOAD_CHANGED_FILES_SQL = f"""
WITH accepted AS (
    SELECT file_id, count(*) FILTER (verdict = 'good') AS n,
           count(*) FILTER (verdict = 'good' AND outcome_status = 'Cancelled') AS hits
    FROM {sql.VALIDATED_LINES} GROUP BY file_id HAVING bool_or(verdict = 'header')
), paths AS (
    SELECT file_path, arg_max(file_id, (modified_at, file_id)) AS last_id,
           if(min(modified_at) < '{FIRST_SYNC_DAY}', arg_min(file_id, (modified_at, file_id)), NULL) AS first_id
    FROM csv_files GROUP BY file_path)
SELECT file_path,
       CASE WHEN first_id = last_id THEN 'unchanged' WHEN b.file_id IS NULL THEN 'refused' ELSE 'loaded' END AS action,
       coalesce(b.file_id, a.file_id) AS loaded_file_id, coalesce(b.n, a.n, 0) AS n,
       coalesce(b.hits, a.hits, 0) AS cancelled_n
FROM paths LEFT JOIN accepted a ON a.file_id = first_id LEFT JOIN accepted b ON b.file_id = last_id"""


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointments added or removed between versions of each export, to explain why a report changed."""
    return compare_exports(TableInbox.read(spark, data_dir)).records


EXPORT_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT file_path, file_id,
           lag(file_id) OVER (PARTITION BY file_path ORDER BY modified_at, file_id) AS previous_file_id
    FROM csv_files WHERE file_id IN (SELECT file_id FROM csv_lines WHERE line_no = 1 AND line_text = '{sql.CSV_HEADER}')
    QUALIFY previous_file_id IS NOT NULL)
SELECT file_path, file_id, previous_file_id, {sql.APPOINTMENT_COLUMN_LIST},
       count(*) FILTER (side = previous_file_id) AS old_n, count(*) FILTER (side = file_id) AS new_n
FROM (SELECT *, unnest([file_id, previous_file_id]) AS side FROM pairs)
JOIN (SELECT * RENAME (file_id AS side) FROM (FROM {sql.VALIDATED_LINES} WHERE verdict = 'good')) USING (side)
GROUP BY ALL HAVING old_n <> new_n"""
