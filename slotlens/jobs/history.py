"""Stored version history of each booking, maintained from the change feed."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.operators.bookings import BOOKING_ID
from slotlens.operators.joins import filter_by_ids
from slotlens.operators.ranking import first_row
from slotlens.operators.versions import build_booking_versions, extract_event_states
from slotlens.scratch import materialize
from slotlens.sources.stored import MergedTable

log = logging.getLogger(__name__)


class BookingHistory:
    """Booking versions at `location`, stored with their source events because a late event may split a version.

    A batch rewrites only the versions of the bookings it contains. A new event can split a version but never merge two,
    so the rewritten versions always replace all of a booking's stored versions.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._events = MergedTable(
            spark, f"{location}/events", lambda df: df.distinct(), order_by=BOOKING_ID
        )
        self._versions = MergedTable(
            spark, f"{location}/versions", _get_latest_revisions
        )

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events into the history. Redeliveries, replays and batch order do not affect the result.

        The update is atomic for readers. After an interruption, merge the same batch again.
        """
        states = materialize(extract_event_states(events))
        self._events.merge(states, batch=None)
        affected_ids = states.select(BOOKING_ID).distinct()
        versions = build_booking_versions(
            self._events.read(lambda df: filter_by_ids(df, affected_ids))
        )
        self._versions.merge(
            versions.withColumn("revision", F.lit(self._events.versions.number())),
            batch=None,
        )
        log.info(
            "Merged a batch into the history at %s", self._versions.versions.location
        )

    def read(self) -> DataFrame:
        """Return all versions, equivalent to running `build_booking_versions` on every event merged so far."""
        return self._versions.read().drop("revision")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each booking that was valid at `timestamp`, interpreted in the feed's time."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        return self.read().filter(
            (F.col("valid_from") <= as_of_ts)
            & F.coalesce(F.col("valid_to") > as_of_ts, F.lit(True))
        )


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    return first_row(versions, [F.desc("revision")], by=[BOOKING_ID, "version_no"])
