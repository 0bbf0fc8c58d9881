"""Summary table of additive counts that serves any dashboard selection without scanning the appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.operators.counts import summarize
from slotlens.schema import APPOINTMENTS_SCHEMA, require_schema
from slotlens.sources.stored import MergedTable


def open_summary_table(spark: SparkSession, location: str) -> MergedTable:
    """Open the summary table at `location`. Its rows can be passed to the rate operators in place of appointments."""
    return MergedTable(spark, location, combine=summarize)


def merge_appointments(
    appointments: DataFrame, location: str, batch_id: str
) -> MergedTable:
    """Merge a batch of new appointments into the summary. The batch is skipped if `batch_id` was already merged."""
    table = open_summary_table(appointments.sparkSession, location)
    table.merge(summarize(require_schema(appointments, APPOINTMENTS_SCHEMA)), batch_id)
    return table
