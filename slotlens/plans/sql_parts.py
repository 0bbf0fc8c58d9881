"""DuckDB SQL fragments shared by the `_SQL` constants."""

from slotlens.schema import APPOINTMENT_COLUMNS

APPOINTMENT_COLUMN_LIST = ", ".join(APPOINTMENT_COLUMNS)
CSV_HEADER = ",".join(APPOINTMENT_COLUMNS)
CANCELLED_COUNT = "count(*) FILTER (outcome_status = 'Cancelled')"
EXACT_RATE = f"{CANCELLED_COUNT} / nullif(count(*), 0) * 100"
MEAN_UTILIZATION = "avg(u) FILTER (isfinite(u))"


def round_half_even(value: str, scale: int = 10) -> str:
    return f"round_even(({value}) * {scale}, 0) / {scale}"


def severity(rate: str) -> str:
    return f"CASE WHEN {rate} < 20 THEN 'Low risk' WHEN {rate} <= 25 THEN 'Watch' WHEN {rate} > 25 THEN 'High risk' END"


RATE = round_half_even(EXACT_RATE)
RATE_HALF_UP = f"round({EXACT_RATE} * 10, 0) / 10"


def with_utilization_bins(source: str) -> str:
    """Build a subquery that replaces NaN utilization with null, aliases it as `u`, and adds both buckets and the band."""
    return f"""(
    SELECT * REPLACE (u AS technician_utilization_pct),
           CASE WHEN u > 0 AND u <= 100 THEN 1 + (u > 40)::INT + (u > 60)::INT + (u > 80)::INT END AS bucket_ord,
           ['0-40', '40-60', '60-80', '80-100'][bucket_ord] AS utilization_bucket,
           CASE WHEN u < 40 THEN '0-40' WHEN u < 60 THEN '40-60' WHEN u < 80 THEN '60-80' ELSE '80-100' END
               AS left_closed_bucket,
           CASE WHEN u BETWEEN 0 AND 100 THEN greatest(ceil(u / 10), 1)::INT END AS band
    FROM (SELECT *, if(isnan(technician_utilization_pct), NULL, technician_utilization_pct) AS u FROM {source}))"""


def conform_events(source: str) -> str:
    """Build a subquery that derives the appointment date and utilization columns from the events in `source`."""
    return f"""(
    SELECT *, scheduled_at::DATE AS scheduled_date,
           CASE WHEN NOT isnan(utilization_raw) THEN {round_half_even("least(greatest(utilization_raw, 0), 100)")} END
               AS technician_utilization_pct
    FROM {source})"""


APPOINTMENTS = with_utilization_bins("appointments")
VALID_APPOINTMENTS = f"(FROM {APPOINTMENTS} WHERE u BETWEEN 0 AND 100)"
LATEST_EVENTS = """(
    FROM booking_events
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, event_id DESC) = 1)"""
BOOKINGS = with_utilization_bins(conform_events(LATEST_EVENTS))


def rank_cells(source: str, group_key: str = "1") -> str:
    """Build a subquery that ranks the matrix cells per `grp` by descending rate (`place`), with small samples last."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY n < 30, rate DESC, appointment_type, bucket_ord) AS place
    FROM (SELECT {group_key} AS grp, appointment_type, utilization_bucket, bucket_ord, {RATE} AS rate, count(*) AS n
          FROM {source} WHERE appointment_type IS NOT NULL AND bucket_ord IS NOT NULL GROUP BY ALL))"""


def pivot_by_bucket(source: str, value: str) -> str:
    return f"""
    SELECT appointment_type,
           max({value}) FILTER (bucket_ord = 1) AS b_0_40, max({value}) FILTER (bucket_ord = 2) AS b_40_60,
           max({value}) FILTER (bucket_ord = 3) AS b_60_80, max({value}) FILTER (bucket_ord = 4) AS b_80_100
    FROM {rank_cells(source)} GROUP BY ALL"""


def trend(source: str, group_key: str = "1") -> str:
    """Build a subquery for the annotated rate trend per `grp`, excluding bands below the minimum sample size."""
    return f"""(
    SELECT grp, format('{{}}-{{}}%', band * 10 - 10, band * 10) AS label, (band * 10 - 10)::DOUBLE AS low,
           (band * 10)::DOUBLE AS high, (band * 10 - 5)::DOUBLE AS midpoint, rate, n, midpoint >= 80 AS in_risk_zone,
           count(*) OVER (PARTITION BY grp) >= 2 AS is_plottable,
           if(band = max(band) OVER (PARTITION BY grp), format('{{:.1f}}%', rate), '') AS end_label
    FROM (SELECT {group_key} AS grp, band, {RATE} AS rate, count(*) AS n FROM {source} WHERE band IS NOT NULL GROUP BY ALL)
    WHERE n >= 30)"""


def bucket_fractions(source: str) -> str:
    return f"""
    SELECT utilization_bucket || '%' AS utilization_bucket,
           {round_half_even(f"{CANCELLED_COUNT} / count(*)", 1000)} AS cancelled_fraction, count(*) AS n
    FROM {source} WHERE bucket_ord IS NOT NULL GROUP BY ALL"""


def bucket_comparison(source: str, group_key: str = "1") -> str:
    """Build a subquery that compares the rates of the lowest and highest eligible utilization buckets per `grp`."""
    return f"""(
    WITH compared AS (
        SELECT *, count(*) FILTER (n >= 100) OVER (PARTITION BY grp) < 2 AS used_fallback
        FROM (SELECT {group_key} AS grp, utilization_bucket, bucket_ord, {EXACT_RATE} AS rate, count(*) AS n
              FROM {source} WHERE bucket_ord IS NOT NULL GROUP BY ALL)
        QUALIFY used_fallback OR n >= 100)
    SELECT grp, arg_min(utilization_bucket, bucket_ord) AS low_bucket,
           arg_max(utilization_bucket, bucket_ord) AS high_bucket,
           arg_min(rate, bucket_ord) AS low_rate, arg_max(rate, bucket_ord) AS high_rate,
           high_rate > low_rate AS rises_with_workload, coalesce(bool_and(rose), false) AS rises_at_every_step,
           used_fallback
    FROM (SELECT *, rate > lag(rate) OVER (PARTITION BY grp ORDER BY bucket_ord) AS rose FROM compared)
    GROUP BY grp, used_fallback)"""


def is_valid_date(expr: str) -> str:
    return (
        f"(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001' "
        f"AND try_cast({expr} AS DATE) IS NOT NULL)"
    )


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"


_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Each line with its file's header and its unquoted fields (null if the line is not a well-formed CSV record).
PARSED_LINES = f"""(
    SELECT *, max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_id) AS header,
           CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
               CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)] END AS fields
    FROM csv_lines)"""

VALIDATED_LINES = f"""(
    SELECT file_id, line_no, line_text,
           CASE WHEN header IS DISTINCT FROM '{CSV_HEADER}' THEN 'bad_header'
                WHEN line_no = 1 THEN 'header'
                WHEN len(fields) IS DISTINCT FROM 6 THEN 'bad_shape'
                WHEN fields[4] <> '' AND NOT {is_valid_date("fields[4]")} THEN 'bad_date'
                WHEN fields[5] <> '' AND NOT {is_number("fields[5]")} THEN 'bad_number'
                ELSE 'good' END AS verdict,
           nullif(fields[1], '') AS service_center, nullif(fields[2], '') AS appointment_type,
           nullif(fields[3], '') AS channel, try_cast(fields[4] AS DATE) AS scheduled_date,
           try_cast(fields[5] AS DOUBLE) AS technician_utilization_pct, nullif(fields[6], '') AS outcome_status
    FROM {PARSED_LINES})"""

INBOX_ROWS = with_utilization_bins(
    f"""(
    FROM {VALIDATED_LINES}
    WHERE verdict = 'good'
      AND file_id IN (SELECT arg_max(file_id, (modified_at, file_id)) FROM csv_files GROUP BY file_path))"""
)
