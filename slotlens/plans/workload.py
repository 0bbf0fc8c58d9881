"""Queries that analyze the relationship between technician workload and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.functions.binning import Bins
from slotlens.operators import matrix, rates, statistics, workload
from slotlens.plans import sql_parts as sql
from slotlens.sources.tables import read_appointments, read_table

QUANTITY_BUCKETS = Bins(
    edges=(0, 5, 20, 40, 50), labels=("few", "some", "many", "bulk")
)


def fraction_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancelled fraction per utilization bucket, as a sanity check that it increases with workload."""
    return rates.fraction_by_bucket(read_appointments(spark, data_dir))


FRACTION_BY_BUCKET_SQL = sql.bucket_fractions(sql.APPOINTMENTS)


def outcome_mix_by_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts per type and bucket, with the reschedule rate and the combined cancel-or-reschedule rate."""
    return matrix.outcome_mix(read_appointments(spark, data_dir))


OUTCOME_MIX_BY_WORKLOAD_SQL = f"""
SELECT appointment_type, utilization_bucket, count(*) AS n,
       count(*) FILTER (outcome_status = 'Completed') AS completed_n, {sql.CANCELLED_COUNT} AS cancelled_n,
       count(*) FILTER (outcome_status = 'Rescheduled') AS rescheduled_n,
       count(*) FILTER (coalesce(outcome_status, '') NOT IN ('Completed', 'Cancelled', 'Rescheduled')) AS other_n,
       {sql.round_half_even("rescheduled_n / n * 100")} AS reschedule_rate_pct,
       {sql.round_half_even("(cancelled_n + rescheduled_n) / n * 100")} AS fall_through_pct
FROM {sql.APPOINTMENTS} WHERE appointment_type IS NOT NULL AND bucket_ord IS NOT NULL GROUP BY 1, 2"""


def booking_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cancellations each center would avoid by capping bookings at 80% utilization."""
    return workload.estimate_cap_savings(read_appointments(spark, data_dir))


BOOKING_CAP_SAVINGS_SQL = f"""
WITH centers AS (
    SELECT service_center, count(*) FILTER (u > 80) AS over_n,
           count(*) FILTER (u > 80 AND outcome_status = 'Cancelled') AS over_cancelled_n,
           count(*) FILTER (u <= 80) AS own_n, count(*) FILTER (u <= 80 AND outcome_status = 'Cancelled') AS own_hits
    FROM {sql.APPOINTMENTS} WHERE u > 0 AND u <= 100 GROUP BY ALL)
SELECT *, (over_cancelled_n * base_n - over_n * base_cancelled_n) / nullif(base_n, 0) AS avoidable_cancellations
FROM (SELECT service_center, over_n, over_cancelled_n, if(own_n < 100, sum(own_n) OVER (), own_n)::BIGINT AS base_n,
             if(own_n < 100, sum(own_hits) OVER (), own_hits)::BIGINT AS base_cancelled_n,
             own_n < 100 AS used_network_rate
      FROM centers)
WHERE service_center IS NOT NULL AND over_n > 0"""


def booking_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bookings and cancellations above and below each integer utilization cap."""
    return workload.sweep_caps(read_appointments(spark, data_dir))


BOOKING_CAP_SWEEP_SQL = f"""
SELECT *, over_cancelled_n / nullif(over_n, 0) * 100 AS over_rate_pct,
       under_cancelled_n / nullif(under_n, 0) * 100 AS under_rate_pct,
       row_number() OVER (ORDER BY over_cancelled_n * under_n - under_cancelled_n * over_n DESC, cap) = 1 AS is_best
FROM (SELECT cap::INT AS cap, count(*) FILTER (u > cap) AS over_n,
             count(*) FILTER (u > cap AND outcome_status = 'Cancelled') AS over_cancelled_n,
             count(*) FILTER (u <= cap) AS under_n,
             count(*) FILTER (u <= cap AND outcome_status = 'Cancelled') AS under_cancelled_n
      FROM range(1, 100) caps(cap) LEFT JOIN {sql.VALID_APPOINTMENTS} ON true GROUP BY ALL)"""


def type_workload_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress cancellation on utilization per appointment type and flag the steepest slope."""
    return workload.fit_slopes_by_type(read_appointments(spark, data_dir))


TYPE_WORKLOAD_SLOPES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(points_per_10, 10) DESC, appointment_type) = 1 AS is_steepest
FROM (SELECT appointment_type, count(*) AS n, regr_slope(y, u) * 10 AS points_per_10,
             regr_intercept(y, u) + 80 * regr_slope(y, u) AS fitted_rate_at_80
      FROM (SELECT *, if(outcome_status = 'Cancelled', 100, 0) AS y FROM {sql.VALID_APPOINTMENTS})
      WHERE appointment_type IS NOT NULL GROUP BY ALL HAVING count(*) >= 100 AND count(DISTINCT u) >= 2)"""


def utilization_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per utilization decile, so sparse bands are neither dropped nor misleading."""
    return workload.decile_rates(read_appointments(spark, data_dir))


UTILIZATION_DECILE_RATES_SQL = f"""
SELECT decile, min(u) AS min_utilization, max(u) AS max_utilization, count(*) AS n, {sql.RATE} AS cancellation_rate_pct
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY u) - 1) // count(*) OVER ())::INT AS decile
      FROM {sql.VALID_APPOINTMENTS})
GROUP BY ALL"""


def bucket_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by dashboard bucket and stored-table report bucket, flagging whether the two match."""
    return workload.reconcile_bucket_rules(read_appointments(spark, data_dir))


BUCKET_RULE_RECONCILIATION_SQL = f"""
SELECT coalesce(utilization_bucket, 'none') AS dashboard_bucket, left_closed_bucket AS query_bucket, count(*) AS n,
       {sql.CANCELLED_COUNT} AS cancelled_n, dashboard_bucket = query_bucket AS agrees
FROM {sql.APPOINTMENTS} GROUP BY 1, 2"""


def cancellation_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of center, type, channel and workload with cancellation (chi-square, Cramer's V)."""
    return statistics.factor_strength(read_appointments(spark, data_dir))


CANCELLATION_FACTOR_STRENGTH_SQL = f"""
WITH levels AS (
    SELECT factor, count(*) AS size, {sql.CANCELLED_COUNT} AS hits
    FROM {sql.APPOINTMENTS} UNPIVOT (v FOR factor IN (service_center, appointment_type, channel, utilization_bucket))
    GROUP BY factor, v
), expected AS (
    SELECT *, size * nullif(nullif(sum(hits) OVER whole / sum(size) OVER whole, 0), 1) AS e
    FROM levels WINDOW whole AS (PARTITION BY factor))
SELECT factor, sum(size)::BIGINT AS n, count(*) AS levels,
       sum((hits - e) ^ 2 / e + (hits - e) ^ 2 / (size - e)) AS chi_square, sqrt(chi_square / n) AS cramers_v
FROM expected GROUP BY factor"""


def rate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate over a cube of center, type, channel and bucket, including all subtotals."""
    return rates.rate_subtotals(read_appointments(spark, data_dir))


_FACTOR_COLUMNS = "service_center, appointment_type, channel, utilization_bucket"
RATE_SUBTOTALS_SQL = f"""
SELECT lpad(bin(15 - grouping({_FACTOR_COLUMNS})), 4, '0') AS grouped_by, {_FACTOR_COLUMNS}, count(*) AS n,
       {sql.CANCELLED_COUNT} AS cancelled_n, {sql.RATE} AS cancellation_rate_pct
FROM {sql.APPOINTMENTS} GROUP BY CUBE ({_FACTOR_COLUMNS}) HAVING count(*) > 0"""


def other_source_rate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `lineitem` return rates by line status and quantity, using the rate matrix with a minimum sample size."""
    return matrix.guarded_rate_cells(
        read_table(spark, data_dir, "lineitem"),
        dimension="l_linestatus",
        measure="l_quantity",
        buckets=QUANTITY_BUCKETS,
        outcome="l_returnflag",
        hit_value="R",
    )


OTHER_SOURCE_RATE_CELLS_SQL = f"""
SELECT l_linestatus, ['few', 'some', 'many', 'bulk'][bucket_ord] AS bucket, bucket_ord, n, rate,
       row_number() OVER (ORDER BY n < 30, rate DESC, l_linestatus, bucket_ord) = 1 AS is_highest
FROM (SELECT l_linestatus, 1 + (l_quantity > 5)::INT + (l_quantity > 20)::INT + (l_quantity > 40)::INT AS bucket_ord,
             count(*) AS n, {sql.round_half_even("count(*) FILTER (l_returnflag = 'R') / count(*) * 100")} AS rate
      FROM lineitem WHERE l_linestatus IS NOT NULL AND l_quantity > 0 AND l_quantity <= 50 GROUP BY ALL)"""
