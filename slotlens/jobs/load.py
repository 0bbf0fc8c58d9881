"""Load the CSV inbox into the stored appointments table and run SQL reports on it.

These reports intentionally differ from the dashboard's: they round half up, keep null centers as a group, and use
left-closed buckets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from slotlens.functions.binning import BUCKETS
from slotlens.schema import APPOINTMENT_COLUMNS, UTILIZATION
from slotlens.sources.catalog import register_table, create_or_replace_table
from slotlens.sources.inbox import Inbox, read_latest_files
from slotlens.sources.intake import (
    ValidationReport,
    observe_status_counts,
    get_valid_rows,
)

log = logging.getLogger(__name__)

TABLE_NAME = "stored_appointments"

_CANCELLED_COUNT_SQL = "count_if(outcome_status = 'Cancelled')"
_RATE_SQL = f"round({_CANCELLED_COUNT_SQL} / count(*) * 100 * 10) / 10"

_RATE_BY_CENTER_SQL = f"""
SELECT service_center, {_RATE_SQL} AS cancellation_rate_pct, count(*) AS n
FROM IDENTIFIER(:table)
GROUP BY service_center
ORDER BY cancellation_rate_pct DESC, service_center NULLS LAST
"""

_BUCKET_CASES_SQL = " ".join(
    f"WHEN {UTILIZATION} < {edge} THEN '{label}'"
    for edge, label in zip(BUCKETS.edges[1:-1], BUCKETS.labels)
)
# Group by ordinal, because a stored column named utilization_bucket would take precedence over the alias.
_RATE_BY_BUCKET_SQL = f"""
SELECT CASE {_BUCKET_CASES_SQL} ELSE '{BUCKETS.labels[-1]}' END AS utilization_bucket,
       {_RATE_SQL} AS cancellation_rate_pct, count(*) AS num_appointments, {_CANCELLED_COUNT_SQL} AS cancelled_n
FROM IDENTIFIER(:table)
GROUP BY 1
ORDER BY 1
"""


def load_inbox(
    inbox: Inbox, location: str, table: str = TABLE_NAME, by_header: bool = False
) -> ValidationReport:
    """Overwrite the table at `location` with the valid rows of each path's latest file, and register it as `table`."""
    csv_batch = read_latest_files(inbox, by_header)
    observation = Observation()
    valid_df = get_valid_rows(
        observe_status_counts(csv_batch.lines, observation)
    ).select(*APPOINTMENT_COLUMNS)
    row_count = create_or_replace_table(valid_df, table, location)
    log.info("Loaded %d appointments into %s", row_count, location)
    return csv_batch.report(observation.get)


def query_rate_by_center(spark: SparkSession, table: str = TABLE_NAME) -> DataFrame:
    """Return the cancellation rate of each center in `table`, highest first."""
    return spark.sql(_RATE_BY_CENTER_SQL, args={"table": table})


def query_rate_by_bucket(spark: SparkSession, table: str = TABLE_NAME) -> DataFrame:
    """Return the cancellation rate and counts per left-closed bucket in `table`. Every row is assigned a bucket."""
    return spark.sql(_RATE_BY_BUCKET_SQL, args={"table": table})


def query_stored_bucket_rates(
    spark: SparkSession, location: str, table: str = TABLE_NAME
) -> DataFrame:
    """Register a previously loaded table and return its bucket rates. Raises `TableNotFoundError` if it is missing."""
    register_table(spark, table, location)
    return query_rate_by_bucket(spark, table)
