"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs.publish import publish_sample
from slotlens.operators import estimates
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_appointments, read_events


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate technician utilization quantiles per center, to show the spread that the mean does not capture."""
    return estimates.utilization_quantiles(read_appointments(spark, data_dir))


def approx_distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of total and cancelled bookings per center from the raw event feed."""
    return estimates.estimate_distinct_bookings(read_events(spark, data_dir))


def approx_cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (center, type, channel) combinations with the most cancellations."""
    return estimates.find_cancellation_hotspots(read_appointments(spark, data_dir))


APPROX_CANCELLATION_HOTSPOTS_SQL = """
SELECT *, (sum(cancelled_estimate) OVER ())::BIGINT AS total_cancelled
FROM (SELECT service_center, appointment_type, channel, count(*) AS cancelled_estimate
      FROM appointments
      WHERE outcome_status = 'Cancelled' AND (service_center || appointment_type || channel) IS NOT NULL GROUP BY ALL)
QUALIFY cancelled_estimate >= 0.0015::DOUBLE * total_cancelled"""


def sampled_rate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a small weighted sample, stratified by type and workload, and estimate the rate matrix from it."""
    return publish_sample(
        read_appointments(spark, data_dir), new_folder(spark, "sample")
    )
