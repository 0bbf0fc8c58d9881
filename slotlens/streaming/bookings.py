"""Streaming aggregations over the booking change feed, which contains late, out-of-order and duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.functions.binning import BUCKETS
from slotlens.functions.outcomes import CANCELLED, COMPLETED, RESCHEDULED, has_outcome
from slotlens.operators.bookings import (
    BOOKING_ID,
    EVENT_KEYS,
    current_appointments,
    latest_events,
)
from slotlens.operators.counts import (
    bucket_label,
    add_count_columns,
    rounded_rate,
    tally_non_null,
)
from slotlens.operators.joins import filter_by_ids
from slotlens.schema import BUCKET_ORD, CHANNEL, OUTCOME, RATE, TYPE
from slotlens.scratch import materialize
from slotlens.sources.stored import MergedTable, VersionedTable
from slotlens.streaming.runner import start_foreach_batch, start_aggregation_stream


class BookingMatrix:
    """Incrementally maintains the type-by-bucket matrix over the current state of all bookings.

    Each booking's current contribution is stored. When a newer event arrives, the old contribution is retracted and
    the new one is added, so only the bookings in the batch are shuffled. Bookings are stored sorted by ID, so only the
    matching ID ranges are read, and a late event for an old booking adds just one more range.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self._bookings = MergedTable(
            spark, f"{output}/bookings", combine=latest_events, order_by=BOOKING_ID
        )
        self._cells = MergedTable(
            spark,
            f"{output}/cells",
            lambda df: tally_non_null(df, TYPE, BUCKET_ORD),
            "n > 0",
        )

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(events, self.apply, self.output, interval)

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Merge one micro-batch of events into the matrix."""
        contributions_df = add_count_columns(
            current_appointments(events, keep=EVENT_KEYS)
        )
        incoming_df = materialize(
            contributions_df.select(*EVENT_KEYS, TYPE, BUCKET_ORD, "n", "cancelled_n")
        )
        delta_df = incoming_df
        if self._bookings.exists():
            existing_df = materialize(
                self._bookings.read(
                    lambda df: filter_by_ids(df, incoming_df.select(BOOKING_ID))
                )
            )
            retractions_df = existing_df.withColumns(
                {"n": -F.col("n"), "cancelled_n": -F.col("cancelled_n")}
            )
            delta_df = latest_events(existing_df.unionByName(incoming_df)).unionByName(
                retractions_df
            )
        # Commit the matrix first: a retry can only recompute its delta while the bookings table is unchanged.
        self._cells.merge(self._cells.combine(delta_df), batch_id)
        self._bookings.merge(incoming_df, batch_id)

    def read(self) -> DataFrame:
        return self._cells.read().select(
            TYPE, bucket_label(BUCKETS), "n", "cancelled_n", rounded_rate().alias(RATE)
        )


class DailyOutcomes:
    """Counts events by change date, channel and outcome, routing those later than `max_delay` to `late_events`.

    An event can be redelivered at any time, so every event ID is kept in the state store for deduplication.
    """

    _KEYS = ("change_date", CHANNEL)
    _OUTCOMES = {
        "cancelled_n": CANCELLED,
        "rescheduled_n": RESCHEDULED,
        "completed_n": COMPLETED,
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_delay: timedelta = timedelta(hours=72),
    ):
        self.output = output
        self.max_delay = max_delay
        self.late_events = VersionedTable(spark, f"{output}/late_events")
        self._days = MergedTable(spark, f"{output}/days", combine=self._add_up)

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily duplicated event
        # does not skew one task. `current_timestamp` is constant within a micro-batch, so an event is new if all its
        # deliveries share the same `seen_at`.
        deduplicated_df = (
            events.withColumn("seen_at", F.current_timestamp())
            .groupBy(*EVENT_KEYS, "received_at", CHANNEL, OUTCOME)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        return start_aggregation_stream(
            deduplicated_df.filter("is_new").drop("is_new"),
            self._apply,
            self.output,
            interval,
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _apply(self, new_events: DataFrame, batch_id: str) -> None:
        is_late = F.col("received_at") > F.col("changed_at") + F.lit(self.max_delay)
        counts_df = new_events.groupBy(
            F.col("changed_at").cast("date").alias("change_date"), CHANNEL
        ).agg(
            F.count_if(~is_late).alias("event_n"),
            *(
                F.count_if(~is_late & has_outcome(outcome)).alias(name)
                for name, outcome in self._OUTCOMES.items()
            ),
            F.count_if(is_late).alias("late_n"),
        )
        self.late_events.append(new_events.filter(is_late), batch_id)
        self._days.merge(counts_df, batch_id)

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        measure_cols = [name for name in counts_df.columns if name not in self._KEYS]
        return counts_df.groupBy(*self._KEYS).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
