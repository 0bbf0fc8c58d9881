"""Stored table of each booking's current state, maintained from the change feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.operators.bookings import (
    EVENT_KEYS,
    FEED_MAPPING,
    current_appointments,
    latest_events,
)
from slotlens.operators.prepare import conform
from slotlens.scratch import new_folder
from slotlens.sources.stored import MergedTable, VersionedTable

log = logging.getLogger(__name__)


def open_bookings_table(spark: SparkSession, location: str) -> MergedTable:
    """Open the bookings table at `location`. It keeps each booking's latest event, so batch order does not matter."""
    return MergedTable(spark, location, combine=latest_events)


def upsert_events(events: DataFrame, location: str, batch_id: str) -> MergedTable:
    """Upsert a batch of events into the bookings table. The batch is skipped if `batch_id` was already merged."""
    table = open_bookings_table(events.sparkSession, location)
    table.merge(current_appointments(events, keep=EVENT_KEYS), batch_id)
    return table


def upsert_by_month(events: DataFrame, location: str) -> MergedTable:
    """Upsert the feed in one batch per calendar month of `received_at`, oldest first, skipping completed batches.

    A batch ID combines the month with a checksum of its event IDs, so a month that has changed since the last run is
    reapplied. Pending months are staged in a single partitioned write to avoid scanning the feed once per month.
    """
    spark = events.sparkSession
    table = open_bookings_table(spark, location)
    feed = events.withColumn(
        "month", F.year("received_at") * 100 + F.month("received_at")
    )
    checksums = feed.groupBy("month").agg(
        F.abs(F.sum(F.xxhash64("event_id").cast("decimal(28,0)")))
    )
    batch_ids = {
        month: f"{month}-{checksum}" for month, checksum in sorted(checksums.collect())
    }
    pending = {
        month: batch_id
        for month, batch_id in batch_ids.items()
        if not table.has_batch(batch_id)
    }
    if not batch_ids and not table.exists():
        return upsert_events(events, location, "empty")
    if pending:
        staging_table = VersionedTable(spark, new_folder(spark, "feed-by-month"))
        pending_events = feed.filter(F.col("month").isin(*pending))
        staging_table.replace(
            conform(pending_events, FEED_MAPPING, keep=[*EVENT_KEYS, "month"]),
            partition_by=["month"],
        )
        staged_events = staging_table.read()
        for month, batch_id in pending.items():
            table.merge(
                latest_events(
                    staged_events.filter(F.col("month") == month).drop("month")
                ),
                batch_id,
            )
            log.info("Applied batch %s", batch_id)
    return table
