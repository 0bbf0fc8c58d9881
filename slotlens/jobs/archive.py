"""A bucketed archive of the change feed that co-locates each event with its booking's current state.

Most queries on the feed join events to their booking's final state, and bucketing makes that join shuffle-free. To
avoid bucket skew, bookings with very many events are salted (the `piece` column), with the booking row replicated for
each salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.operators.bookings import BOOKING_ID
from slotlens.operators.joins import Lookup
from slotlens.operators.versions import STATE_COLUMNS, extract_event_states
from slotlens.schema import CENTER, OUTCOME, UTILIZATION
from slotlens.scratch import materialize
from slotlens.sources.bucketed import read_bucketed, write_bucketed

_KEYS = [BOOKING_ID, "piece"]


def archive_feed(events: DataFrame, location: str, buckets: int | None = None) -> None:
    """Overwrite the archive with the deduplicated events. `buckets` defaults to the number of shuffle partitions."""
    spark = events.sparkSession
    states = materialize(extract_event_states(events))
    final = F.struct(
        *(
            F.col(name).alias(f"final_{name}")
            for name in ("changed_at", "event_id", *STATE_COLUMNS)
        )
    )
    num_salts = F.ceil(F.count("*") / settings.rows_per_task(spark)).alias("pieces")
    bookings = materialize(
        states.groupBy(BOOKING_ID).agg(F.max(final).alias("final"), num_salts)
    )

    skewed_keys = Lookup(
        bookings.filter(F.col("pieces") > 1).select(BOOKING_ID, "pieces"), [BOOKING_ID]
    )
    event_salt = F.pmod(F.xxhash64("event_id"), F.coalesce("pieces", F.lit(1)))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    write_bucketed(
        location,
        _KEYS,
        buckets or settings.get_shuffle_partitions(spark),
        events=skewed_keys.join(states, "left").select(
            *states.columns, event_salt.alias("piece")
        ),
        bookings=bookings.select(BOOKING_ID, "final.*", all_salts.alias("piece")),
    )


def join_final_state(spark: SparkSession, location: str) -> DataFrame:
    """Join each archived event to its booking's latest state, whose columns are prefixed with `final_`."""
    events, bookings = (
        read_bucketed(spark, location, name) for name in ("events", "bookings")
    )
    return events.join(bookings.hint("merge"), _KEYS).drop("piece")


def compare_to_final_state(spark: SparkSession, location: str) -> DataFrame:
    """Compare each event with its booking's final state: elapsed time, utilization drift, center and slot changes."""

    def differs_from_final(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col(f"final_{name}"))

    return join_final_state(spark, location).select(
        "event_id",
        BOOKING_ID,
        f"final_{OUTCOME}",
        F.timestamp_diff("second", "changed_at", "final_changed_at").alias(
            "seconds_to_final"
        ),
        (F.col(f"final_{UTILIZATION}") - F.col(UTILIZATION)).alias("utilization_drift"),
        differs_from_final(CENTER).alias("center_moved"),
        differs_from_final("scheduled_at").alias("slot_moved"),
    )
