"""Dashboard queries evaluated in batch for all saved filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.operators import selections
from slotlens.operators.rates import EMPTY_NOTICE, NO_TREND_NOTICE
from slotlens.plans import sql_parts as sql
from slotlens.sources.tables import read_appointments, read_table

_FILTERED_APPOINTMENTS_SQL = f"""(
    FROM saved_filters JOIN {sql.APPOINTMENTS}
      ON (service_centers IS NULL OR list_contains(service_centers, service_center))
     AND (appointment_types IS NULL OR list_contains(appointment_types, appointment_type))
     AND (channels IS NULL OR list_contains(channels, channel)))"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_filters"), read_appointments(
        spark, data_dir
    )


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and severity for each saved filter, flagging filters that match no appointments."""
    return selections.selection_kpis(*_read_inputs(spark, data_dir))


SAVED_FILTER_KPIS_SQL = f"""
SELECT filter_id, coalesce(n, 0) AS total_appointments, n IS NULL AS is_empty, rate AS cancellation_rate_pct,
       {sql.severity("rate")} AS severity, avg_utilization_pct
FROM saved_filters
LEFT JOIN (SELECT filter_id, count(*) AS n, {sql.EXACT_RATE} AS rate, {sql.MEAN_UTILIZATION} AS avg_utilization_pct
           FROM {_FILTERED_APPOINTMENTS_SQL} GROUP BY ALL) USING (filter_id)"""


def saved_filter_riskiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk (type, bucket) cell for each saved filter."""
    return selections.selection_riskiest_cells(*_read_inputs(spark, data_dir))


SAVED_FILTER_RISKIEST_CELLS_SQL = f"""
SELECT grp AS filter_id, appointment_type, utilization_bucket, rate, n, n < 30 AS used_fallback
FROM {sql.rank_cells(_FILTERED_APPOINTMENTS_SQL, "filter_id")} WHERE place = 1"""


def saved_filter_workload_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the cancellation rate increases with workload for each saved filter."""
    return selections.selection_workload_effects(*_read_inputs(spark, data_dir))


SAVED_FILTER_WORKLOAD_EFFECTS_SQL = f"""
SELECT * EXCLUDE (rises_at_every_step) RENAME (grp AS filter_id) FROM {sql.bucket_comparison(_FILTERED_APPOINTMENTS_SQL, "filter_id")}"""


def saved_filter_channel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rate per channel for each saved filter, flagging the worst and best channels."""
    return selections.selection_channel_rates(*_read_inputs(spark, data_dir))


SAVED_FILTER_CHANNEL_RATES_SQL = f"""
SELECT filter_id, channel, n, {sql.round_half_even("n / sum(n) OVER (PARTITION BY filter_id) * 100")} AS share_pct,
       rate AS cancellation_rate_pct,
       row_number() OVER (PARTITION BY filter_id ORDER BY rate DESC, channel) = 1 AS is_worst,
       row_number() OVER (PARTITION BY filter_id ORDER BY rate, channel DESC) = 1 AS is_best
FROM (SELECT filter_id, channel, count(*) AS n, {sql.RATE} AS rate
      FROM {_FILTERED_APPOINTMENTS_SQL} WHERE channel IS NOT NULL GROUP BY ALL)"""


def saved_filter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's rate trend over 10-point utilization bands with a sufficient sample size."""
    return selections.selection_trends(*_read_inputs(spark, data_dir))


SAVED_FILTER_TRENDS_SQL = f"SELECT * RENAME (grp AS filter_id) FROM {sql.trend(_FILTERED_APPOINTMENTS_SQL, 'filter_id')}"


def saved_filter_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notice for each saved filter that matches no appointments, or too few to plot the trend."""
    return selections.selection_notices(*_read_inputs(spark, data_dir))


SAVED_FILTER_NOTICES_SQL = f"""
SELECT filter_id, if(n = 0, 'no_appointments', 'no_trend') AS notice, n, reliable_band_n,
       if(n = 0, '{EMPTY_NOTICE}', '{NO_TREND_NOTICE.format(30)}') AS message
FROM (SELECT filter_id, coalesce(sum(band_n), 0)::BIGINT AS n,
             (count(band) FILTER (band_n >= 30))::INT AS reliable_band_n
      FROM saved_filters
      LEFT JOIN (SELECT filter_id, band, count(*) AS band_n FROM {_FILTERED_APPOINTMENTS_SQL} GROUP BY ALL) USING (filter_id)
      GROUP BY ALL)
WHERE reliable_band_n < 2"""


def saved_filter_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline, KPIs, caption and insights for each saved filter as text, ready to send to its owner."""
    return selections.selection_findings(*_read_inputs(spark, data_dir))
