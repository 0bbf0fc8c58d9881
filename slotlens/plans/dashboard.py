"""Dashboard queries: individual panels over the full appointments table, and a full refresh for one selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs.dashboard import refresh_dashboard
from slotlens.operators import findings as wording
from slotlens.operators import matrix, rates, workload
from slotlens.operators.counts import exact_rate, tally_non_null
from slotlens.operators.prepare import Selection, filter_dimensions
from slotlens.plans import sql_parts as sql
from slotlens.schema import CENTER, CHANNEL, RATE
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_appointments

MAIN_CHANNELS = Selection(channels=("Workshop Drop-off", "Doorstep Van"))
MAIN_CHANNELS_SQL = (
    f"(FROM {sql.APPOINTMENTS} WHERE channel IN {MAIN_CHANNELS.channels})"
)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct centers, types and channels used as dashboard filter options."""
    return rates.dimension_values(read_appointments(spark, data_dir))


DIMENSION_VALUES_SQL = """
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (SELECT DISTINCT dimension, value
      FROM appointments UNPIVOT (value FOR dimension IN (service_center, appointment_type, channel)))"""


def selection_status(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_CHANNELS
) -> DataFrame:
    """Return the appointment count for a selection and whether the selection is empty."""
    return rates.get_selection_status(
        filter_dimensions(read_appointments(spark, data_dir), selection)
    )


SELECTION_STATUS_SQL = (
    f"SELECT count(*) AS n, count(*) = 0 AS is_empty FROM {MAIN_CHANNELS_SQL}"
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: appointment count, cancellation rate, severity and mean utilization."""
    return rates.kpi_summary(read_appointments(spark, data_dir))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_appointments, {sql.EXACT_RATE} AS cancellation_rate_pct,
       {sql.severity(sql.EXACT_RATE)} AS severity, {sql.MEAN_UTILIZATION} AS avg_utilization_pct
FROM {sql.APPOINTMENTS}"""


def rate_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per center, highest first."""
    return rates.rate_by_center(read_appointments(spark, data_dir))


RATE_BY_CENTER_SQL = f"""
SELECT service_center, {sql.RATE} AS cancellation_rate_pct, count(*) AS n
FROM appointments WHERE service_center IS NOT NULL GROUP BY ALL"""


def flag_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per center, flagging the highest for the chart to highlight."""
    return rates.flag_worst(
        rates.rate_by(read_appointments(spark, data_dir), CENTER), CENTER
    )


FLAG_WORST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY cancellation_rate_pct DESC, service_center) = 1 AS is_worst
FROM ({RATE_BY_CENTER_SQL})"""


def rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per channel, highest first."""
    return rates.rate_by_channel(read_appointments(spark, data_dir))


RATE_BY_CHANNEL_SQL = f"""
SELECT channel, {sql.RATE} AS cancellation_rate_pct, count(*) AS n
FROM appointments WHERE channel IS NOT NULL GROUP BY ALL"""


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded cancellation rate and severity level per channel."""
    channel_counts = tally_non_null(read_appointments(spark, data_dir), CHANNEL)
    return rates.severity(channel_counts.select(CHANNEL, "n", exact_rate().alias(RATE)))


SEVERITY_SQL = f"""
SELECT channel, count(*) AS n, {sql.EXACT_RATE} AS cancellation_rate_pct, {sql.severity(sql.EXACT_RATE)} AS severity
FROM appointments WHERE channel IS NOT NULL GROUP BY channel"""


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment count, share and chart label per channel."""
    return rates.channel_mix(read_appointments(spark, data_dir))


CHANNEL_MIX_SQL = f"""
SELECT channel, n, {sql.round_half_even("n / sum(n) OVER () * 100")} AS pct, format('{{:,}} ({{:.1f}}%)', n, pct) AS label,
       row_number() OVER (ORDER BY n DESC, channel) AS position
FROM ({RATE_BY_CHANNEL_SQL})"""


def channel_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels with the highest and lowest cancellation rates."""
    return rates.channel_extremes(read_appointments(spark, data_dir))


CHANNEL_EXTREMES_SQL = f"""
SELECT DISTINCT first(channel) OVER ranked AS worst_channel, first(cancellation_rate_pct) OVER ranked AS worst_rate,
       last(channel) OVER ranked AS best_channel, last(cancellation_rate_pct) OVER ranked AS best_rate
FROM ({RATE_BY_CHANNEL_SQL})
WINDOW ranked AS (
    ORDER BY cancellation_rate_pct DESC, channel ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per utilization bucket across all centers, flagging the highest."""
    return rates.rate_by_bucket(read_appointments(spark, data_dir))


RATE_BY_BUCKET_SQL = f"""
SELECT *, row_number() OVER (ORDER BY cancellation_rate_pct DESC, bucket_ord) = 1 AS is_worst
FROM (SELECT utilization_bucket, bucket_ord, {sql.RATE} AS cancellation_rate_pct, count(*) AS n
      FROM {sql.APPOINTMENTS} WHERE bucket_ord IS NOT NULL GROUP BY ALL)"""


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotated cancellation rate trend over 10-point utilization bands with a sufficient sample size."""
    return rates.add_trend_annotations(
        rates.rate_trend(read_appointments(spark, data_dir))
    )


def trend_annotations(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_CHANNELS
) -> DataFrame:
    """Return a selection's rate trend, annotated with the high-risk zone, end label and whether it is plottable."""
    return rates.add_trend_annotations(
        rates.rate_trend(
            filter_dimensions(read_appointments(spark, data_dir), selection)
        )
    )


RATE_TREND_SQL = f"SELECT * EXCLUDE (grp) FROM {sql.trend(sql.APPOINTMENTS)}"
TREND_ANNOTATIONS_SQL = f"SELECT * EXCLUDE (grp) FROM {sql.trend(MAIN_CHANNELS_SQL)}"


def rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cancellation rates by appointment type and utilization bucket."""
    return matrix.rate_pivot(read_appointments(spark, data_dir))


RATE_PIVOT_SQL = sql.pivot_by_bucket(sql.APPOINTMENTS, "rate")


def count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot appointment counts by type and utilization bucket, giving the sample sizes for the rate matrix."""
    return matrix.count_pivot(read_appointments(spark, data_dir))


COUNT_PIVOT_SQL = sql.pivot_by_bucket(sql.APPOINTMENTS, "n")


def reliable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate matrix in long format, masking the rates of cells below the minimum sample size."""
    return matrix.reliable_cells(read_appointments(spark, data_dir))


RELIABLE_CELLS_SQL = f"""
SELECT appointment_type, utilization_bucket, rate, n, if(n >= 30, rate, NULL) AS reliable_rate
FROM {sql.rank_cells(sql.APPOINTMENTS)}"""


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatmap cell with its reliability, color intensity and tooltip, flagging the highest-risk cell."""
    return matrix.heatmap_cells(read_appointments(spark, data_dir))


HEATMAP_CELLS_SQL = f"""
SELECT appointment_type, utilization_bucket, rate, n, if(n >= 30, rate, NULL) AS reliable_rate,
       rate / greatest(max(rate) OVER (), 1) AS intensity, place = 1 AS is_highest,
       format('{{:.1f}}% cancelled ({{}} appointments)', rate, n) || if(place = 1, ' (highest in the dataset)', '')
           AS note
FROM {sql.rank_cells(sql.APPOINTMENTS)}"""


def riskiest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (type, bucket) cell with the highest cancellation rate, preferring a sufficient sample size."""
    return matrix.riskiest_cell(read_appointments(spark, data_dir))


RISKIEST_CELL_SQL = f"""
SELECT appointment_type, utilization_bucket, rate, n, n < 30 AS used_fallback
FROM {sql.rank_cells(sql.APPOINTMENTS)} WHERE place = 1"""


def workload_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cancellation rates of the lowest and highest utilization buckets with a sufficient sample size."""
    return workload.workload_effect(read_appointments(spark, data_dir))


WORKLOAD_EFFECT_SQL = f"SELECT * EXCLUDE (grp, rises_at_every_step) FROM {sql.bucket_comparison(sql.APPOINTMENTS)}"


def dashboard_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for all appointments as 11 rows of text."""
    return wording.findings(read_appointments(spark, data_dir))


def findings(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_CHANNELS
) -> DataFrame:
    """Return the findings for a selection as 11 rows of text."""
    return wording.findings(
        filter_dimensions(read_appointments(spark, data_dir), selection)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_CHANNELS
) -> DataFrame:
    """Compute and write all panels for a selection, and return the rate panels with the worst row of each flagged."""
    return refresh_dashboard(
        read_appointments(spark, data_dir), selection, new_folder(spark, "dashboard")
    ).overview()


DASHBOARD_REFRESH_SQL = f"""
WITH selected AS {MAIN_CHANNELS_SQL}, members AS (
    SELECT 'overall' AS panel, NULL::VARCHAR AS item, NULL::VARCHAR AS utilization_bucket, outcome_status FROM selected
    UNION ALL SELECT 'center', service_center, NULL, outcome_status FROM selected WHERE service_center IS NOT NULL
    UNION ALL SELECT 'channel', channel, NULL, outcome_status FROM selected
    UNION ALL SELECT 'bucket', NULL, utilization_bucket, outcome_status FROM selected WHERE bucket_ord IS NOT NULL
    UNION ALL SELECT 'cell', appointment_type, utilization_bucket, outcome_status FROM selected
              WHERE appointment_type IS NOT NULL AND bucket_ord IS NOT NULL)
SELECT *, row_number() OVER (
    PARTITION BY panel ORDER BY panel = 'cell' AND n < 30, cancellation_rate_pct DESC, item, utilization_bucket
) = 1 AS is_worst
FROM (SELECT panel, item, utilization_bucket, count(*) AS n, {sql.RATE} AS cancellation_rate_pct
      FROM members GROUP BY ALL)"""
