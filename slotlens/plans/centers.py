"""Queries that compare service centers with each other and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs.publish import publish_scorecards
from slotlens.operators import centers, names, statistics, workload
from slotlens.plans import sql_parts as sql
from slotlens.plans.preparation import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY
from slotlens.schema import CENTER
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_appointments


def center_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each center's KPIs, severity and regional rank, partitioned by region, and return them."""
    return publish_scorecards(
        read_appointments(spark, data_dir), new_folder(spark, "scorecards")
    )


CENTER_SCORECARDS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY region ORDER BY cancellation_rate_pct DESC, service_center) AS region_position
FROM (SELECT service_center,
             if(regexp_matches(service_center, ', [A-Z][A-Z]$'), right(service_center, 2), 'unknown') AS region,
             count(*) AS n, {sql.RATE} AS cancellation_rate_pct, {sql.severity(sql.EXACT_RATE)} AS severity,
             {sql.MEAN_UTILIZATION} AS avg_utilization_pct
      FROM {sql.APPOINTMENTS} WHERE service_center IS NOT NULL GROUP BY service_center)"""


def center_top_risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's three highest-risk combinations of appointment type and utilization bucket."""
    return centers.top_risk_cells(read_appointments(spark, data_dir))


CENTER_TOP_RISK_CELLS_SQL = f"""
SELECT grp AS service_center, place::INT AS position, appointment_type, utilization_bucket, rate, n,
       max(n) OVER (PARTITION BY grp) < 30 AS used_fallback
FROM {sql.rank_cells(sql.APPOINTMENTS, "service_center")}
WHERE grp IS NOT NULL QUALIFY place <= 3 AND (used_fallback OR n >= 30)"""


def center_workload_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each center's cancellation rate rises with workload, and whether it is strictly increasing."""
    return workload.compare_buckets(read_appointments(spark, data_dir), by=[CENTER])


CENTER_WORKLOAD_EFFECTS_SQL = f"""
SELECT * RENAME (grp AS service_center)
FROM {sql.bucket_comparison(sql.APPOINTMENTS, "service_center")} WHERE grp IS NOT NULL"""


def center_channel_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate confidence intervals per center and channel, so small-sample noise is not mistaken for a problem."""
    return statistics.rate_intervals(read_appointments(spark, data_dir))


CENTER_CHANNEL_RATE_INTERVALS_SQL = f"""
WITH pairs AS (
    SELECT service_center, channel, count(*) AS n, {sql.CANCELLED_COUNT} / count(*) AS p, 1.96::DOUBLE AS z
    FROM appointments WHERE service_center IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
), bounded AS (
    SELECT *, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach,
           if(p = 0, 0, 100 * (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS lower_pct,
           if(p = 1, 100, 100 * (p + z * z / (2 * n) + reach) / (1 + z * z / n)) AS upper_pct,
           (SELECT {sql.EXACT_RATE} FROM appointments) AS network
    FROM pairs)
SELECT service_center, channel, n, p * 100 AS cancellation_rate_pct, lower_pct, upper_pct,
       CASE WHEN lower_pct > network THEN 'above' WHEN upper_pct < network THEN 'below' ELSE 'unclear' END AS verdict
FROM bounded"""


def mix_adjusted_center_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each center's cancellations with those expected from its mix of types, channels and workload."""
    return statistics.mix_adjusted_rates(read_appointments(spark, data_dir))


MIX_ADJUSTED_CENTER_RATES_SQL = f"""
SELECT service_center, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n, sum(share) AS expected_n,
       cancelled_n / nullif(expected_n, 0) * (SELECT {sql.EXACT_RATE} FROM appointments) AS adjusted_rate_pct
FROM (SELECT *, avg(if(outcome_status = 'Cancelled', 1, 0)) OVER stratum AS share
      FROM {sql.APPOINTMENTS} WINDOW stratum AS (PARTITION BY appointment_type, channel, bucket_ord))
WHERE service_center IS NOT NULL GROUP BY service_center"""


def center_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's daily workload, cancellations and trailing seven-day cancellation rate."""
    return centers.compute_daily_workload(read_appointments(spark, data_dir))


CENTER_DAILY_WORKLOAD_SQL = f"""
WITH days AS (
    SELECT service_center, scheduled_date, count(*) AS n, {sql.CANCELLED_COUNT} AS cancelled_n,
           {sql.MEAN_UTILIZATION} AS avg_utilization_pct
    FROM {sql.APPOINTMENTS} GROUP BY ALL)
SELECT d.*, sum(w.n)::BIGINT AS week_n, sum(w.cancelled_n) / sum(w.n) * 100 AS week_rate_pct
FROM days d JOIN days w ON w.service_center = d.service_center AND d.scheduled_date - w.scheduled_date BETWEEN 0 AND 6
GROUP BY ALL"""


def center_period_comparison(
    spark: SparkSession, data_dir: str, end_date: date = LAST_BUSINESS_DAY
) -> DataFrame:
    """Compare each center's latest 90 days with the previous 90 and flag whether its severity worsened."""
    return centers.compare_periods(read_appointments(spark, data_dir), end_date)


CENTER_PERIOD_COMPARISON_SQL = f"""
WITH periods AS (
    SELECT service_center, scheduled_date >= '2025-04-02' AS is_current, count(*) AS n, {sql.EXACT_RATE} AS rate
    FROM appointments WHERE service_center IS NOT NULL AND scheduled_date BETWEEN '2025-01-02' AND '2025-06-30'
    GROUP BY ALL)
SELECT service_center, coalesce(c.n, 0) AS current_n, coalesce(p.n, 0) AS previous_n, c.rate AS current_rate_pct,
       p.rate AS previous_rate_pct, {sql.severity("c.rate")} AS current_severity,
       {sql.severity("p.rate")} AS previous_severity,
       current_n >= 30 AND previous_n >= 30 AND (p.rate < 20 AND c.rate >= 20 OR p.rate <= 25 AND c.rate > 25)
           AS worsened
FROM (FROM periods WHERE is_current) c FULL JOIN (FROM periods WHERE NOT is_current) p USING (service_center)"""


def center_overload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each center's streaks of consecutive days in the high-risk utilization zone, with cancellation counts."""
    return centers.find_overload_streaks(read_appointments(spark, data_dir))


CENTER_OVERLOAD_STREAKS_SQL = f"""
WITH overloaded AS (
    SELECT service_center, scheduled_date AS d, count(*) AS n, {sql.CANCELLED_COUNT} AS hits
    FROM {sql.VALID_APPOINTMENTS} WHERE service_center IS NOT NULL AND scheduled_date IS NOT NULL
    GROUP BY ALL HAVING avg((u > 80)::INT) > 0.5
), starts AS (
    SELECT service_center, d FROM overloaded
    QUALIFY lag(d) OVER (PARTITION BY service_center ORDER BY d) IS DISTINCT FROM d - 1)
SELECT o.service_center, s.d AS first_date, max(o.d) AS last_date, count(*)::INT AS days, sum(n)::BIGINT AS n,
       sum(hits)::BIGINT AS cancelled_n
FROM overloaded o ASOF JOIN starts s ON o.service_center = s.service_center AND o.d >= s.d
GROUP BY ALL HAVING count(*) >= 3"""


def booking_cap_backlog(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_BUSINESS_DAY,
    end_date: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Simulate each center's daily backlog, and the date it clears, if bookings were capped at 80% utilization."""
    return centers.simulate_cap_backlog(
        read_appointments(spark, data_dir), start_date, end_date
    )


BOOKING_CAP_BACKLOG_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT service_center, scheduled_date, count(*) AS n,
           (800 * n * n // sum(greatest(round_even(u * 10, 0)::BIGINT, 1)))::BIGINT AS capacity_n,
           row_number() OVER (PARTITION BY service_center ORDER BY scheduled_date) AS day_no
    FROM {sql.APPOINTMENTS}
    WHERE service_center IS NOT NULL AND bucket_ord IS NOT NULL
      AND scheduled_date BETWEEN '{FIRST_BUSINESS_DAY}' AND '{LAST_BUSINESS_DAY}'
    GROUP BY service_center, scheduled_date
), played AS (
    SELECT *, least(n, capacity_n) AS served_n, n AS booked, least(n, capacity_n) AS served FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.*, least(d.n + booked - served, d.capacity_n) AS today, booked + d.n, served + today
    FROM played p JOIN days d ON d.service_center = p.service_center AND d.day_no = p.day_no + 1)
SELECT service_center, scheduled_date, n, capacity_n, served_n, booked - served AS waiting_n,
       (SELECT min(scheduled_date) FROM played o
        WHERE o.service_center = p.service_center AND o.served >= p.booked) AS cleared_on
FROM played p"""


def center_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map likely spelling variants of a center name, which would split its rate, to the most likely canonical name."""
    return names.match_center_names(read_appointments(spark, data_dir))
