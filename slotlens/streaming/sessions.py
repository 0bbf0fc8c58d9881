"""Streaming sessionization of booking changes, keeping only open sessions in state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.operators.bookings import BOOKING_ID, EVENT_KEYS
from slotlens.operators.ranking import overall
from slotlens.schema import OUTCOME
from slotlens.sources.stored import VersionedTable
from slotlens.streaming.runner import start_aggregation_stream


class EditSessions:
    """Groups each booking's deduplicated events into sessions in which consecutive events are at most `gap` apart.

    Once event time has advanced `gap` plus `max_delay` past a session's last event, the session is finalized, written
    and evicted from state. Events that arrive more than `max_delay` late are dropped; `corrections` returns the
    affected sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: timedelta = timedelta(days=1),
        max_delay: timedelta = timedelta(days=21),
    ):
        self.output = output
        self.gap = gap
        self.max_delay = max_delay
        self._closed = VersionedTable(spark, f"{output}/sessions")

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_aggregation_stream(
            self._sessions(events),
            self._closed.append,
            self.output,
            interval,
            mode="append",
        )

    def read(self) -> DataFrame:
        """Return the closed sessions with their `started_at`, `ended_at`, `event_n` and final outcome."""
        return self._closed.read()

    def corrections(self, all_events: DataFrame) -> DataFrame:
        """Recompute sessions up to the last stored one and return those missing from the table due to late events."""
        stored_df = self.read()
        return (
            self._sessions(all_events)
            .filter(F.col("ended_at") <= overall(stored_df, F.max("ended_at")))
            .subtract(stored_df)
        )

    def _sessions(self, events: DataFrame) -> DataFrame:
        # Watermarks require a TIMESTAMP column. Treat `changed_at` as UTC so the Spark session time zone has no effect.
        event_time = F.expr(
            "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', changed_at))"
        )
        return (
            events.select(*EVENT_KEYS, OUTCOME, event_time.alias("instant"))
            .withWatermark("instant", f"{self.max_delay.total_seconds():f} seconds")
            .dropDuplicates(["event_id", "instant"])
            .groupBy(
                BOOKING_ID,
                F.session_window("instant", f"{self.gap.total_seconds():f} seconds"),
            )
            .agg(
                F.min("changed_at").alias("started_at"),
                F.max("changed_at").alias("ended_at"),
                F.count("*").alias("event_n"),
                F.max_by(OUTCOME, F.struct("changed_at", "event_id")).alias(OUTCOME),
            )
            .drop("session_window")
        )
