"""Derive booking state from the change feed and analyze cancellations and reschedules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions.numbers import round_half_even, percent
from slotlens.functions.outcomes import CANCELLED, is_cancelled, classify_severity
from slotlens.operators.counts import all_not_null, sum_if
from slotlens.operators.joins import Lookup
from slotlens.operators.prepare import conform
from slotlens.operators.ranking import first_row
from slotlens.schema import CENTER, CHANNEL, DATE, OUTCOME, UTILIZATION
from slotlens.scratch import materialize, materialize_with_metrics

BOOKING_ID = "booking_id"
EVENT_KEYS = (BOOKING_ID, "changed_at", "event_id")
FEED_MAPPING = {DATE: "scheduled_at", UTILIZATION: "utilization_raw"}


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each booking by `changed_at`, then `event_id`, regardless of arrival order.

    Each task deduplicates by booking before the shuffle, so a booking with many events does not cause skew.
    """
    return first_row(
        events, [F.desc("changed_at"), F.desc("event_id")], by=[BOOKING_ID]
    )


def current_appointments(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one conformed appointment per booking, including open ones, with the feed columns in `keep` first."""
    return conform(latest_events(events), FEED_MAPPING, keep)


def cancellation_notice(
    events: DataFrame, short_notice: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count cancelled bookings and short-notice cancellations per center.

    Notice is the time from the effective cancellation to the booking's latest slot. The effective cancellation is the
    first one after the last non-cancellation event, so later edits do not shorten the notice and reverted cancellations
    do not lengthen it. Bookings that are no longer cancelled or have no slot are excluded.
    """
    cancelled_bookings = (
        events.groupBy(BOOKING_ID)
        .agg(
            F.max_by(F.struct(CENTER, "scheduled_at", OUTCOME), _event_order()).alias(
                "latest"
            ),
            F.max(F.when(~is_cancelled(), _event_order())).alias("last_standing"),
        )
        .select(BOOKING_ID, "latest.*", "last_standing")
        .filter(is_cancelled() & all_not_null(CENTER, "scheduled_at"))
    )
    return (
        Lookup(cancelled_bookings.drop(OUTCOME), [BOOKING_ID])
        .join(events.filter(F.col(OUTCOME) == CANCELLED).select(*EVENT_KEYS))
        .filter(
            F.col("last_standing").isNull() | (_event_order() > F.col("last_standing"))
        )
        .groupBy(BOOKING_ID, CENTER, "scheduled_at")
        .agg(
            (F.col("scheduled_at") < F.min("changed_at") + F.lit(short_notice)).alias(
                "is_short"
            )
        )
        .groupBy(CENTER)
        .agg(
            F.count("*").alias("cancelled_n"),
            F.count_if("is_short").alias("short_notice_n"),
        )
        .withColumn(
            "short_notice_pct",
            round_half_even(percent("short_notice_n", "cancelled_n")),
        )
    )


def booking_survival(events: DataFrame) -> DataFrame:
    """Estimate the share of bookings still open and the cumulative share cancelled, by channel and age in days.

    Uses the Aalen-Johansen estimator. A closed booking's age is the time from its first event to its last. Open bookings
    are right-censored at the feed's latest event, so they are not mistaken for appointments that were kept.
    """
    event_date = F.col("changed_at").cast("date")
    is_closed = F.col(OUTCOME).isNotNull()
    span_counts, feed_metrics = materialize_with_metrics(
        events.groupBy(BOOKING_ID)
        .agg(
            F.max_by(
                F.struct(
                    CHANNEL, is_closed.alias("closed"), is_cancelled().alias("hit")
                ),
                _event_order(),
            ),
            F.min(event_date),
            F.max(event_date),
        )
        .toDF(BOOKING_ID, "latest", "first_day", "last_day")
        .select("latest.*", "first_day", "last_day")
        .groupBy(CHANNEL, "closed", "hit", "first_day", "last_day")
        .count(),
        last_day=F.max(F.unix_date("last_day")),
    )
    age = F.when(F.col("closed"), F.unix_date("last_day")).otherwise(
        feed_metrics["last_day"]
    ) - F.unix_date("first_day")
    age_window = Window.partitionBy(CHANNEL).orderBy("age_days")
    at_risk_n = F.col("at_risk_n")
    previous_open_share = F.lag("open_share", default=1.0).over(age_window)
    return (
        span_counts.filter(all_not_null(CHANNEL))
        .groupBy(CHANNEL, age.alias("age_days"))
        .agg(
            F.sum("count").alias("at_risk_n"),
            sum_if(F.col("closed"), "count").alias("closed_n"),
            sum_if(F.col("hit"), "count").alias("cancelled_n"),
        )
        .withColumn(
            "at_risk_n",
            F.sum(at_risk_n).over(
                Window.partitionBy(CHANNEL).orderBy(F.desc("age_days"))
            ),
        )
        .withColumn(
            "open_share",
            F.product((at_risk_n - F.col("closed_n")) / at_risk_n).over(age_window),
        )
        .withColumn(
            "cancelled_share", F.col("cancelled_n") / at_risk_n * previous_open_share
        )
        .withColumn("cancelled_share", F.sum("cancelled_share").over(age_window))
    )


def report_restatements(
    events: DataFrame, report_dates: Sequence[date], days: int = 90
) -> DataFrame:
    """Compare each center's point-in-time (`reported`) and current (`final`) metrics for the `days` up to each report date.

    A single aggregation computes every booking's state as of each report date from the events received by that date.
    """
    state = F.struct(
        CENTER,
        F.col("scheduled_at").cast("date").alias(DATE),
        is_cancelled().alias("hit"),
    )
    received_date = F.col("received_at").cast("date")
    reported_states = F.array(
        *(
            F.max_by(state, F.when(received_date <= day, _event_order()))
            for day in report_dates
        )
    )
    is_reported = F.col("view") == 0
    agg_exprs = []
    for view, in_view in (("reported", is_reported), ("final", ~is_reported)):
        n = F.count_if(in_view)
        cancelled_n = F.count_if(in_view & F.col("hit"))
        metrics = {
            "n": n,
            "cancelled_n": cancelled_n,
            "severity": classify_severity(percent(cancelled_n, n)),
        }
        agg_exprs += [
            column.alias(f"{view}_{name}") for name, column in metrics.items()
        ]
    return (
        events.groupBy(BOOKING_ID)
        .agg(
            reported_states.alias("reported"),
            F.max_by(state, _event_order()).alias("final"),
        )
        .select(
            "final",
            F.inline(
                F.arrays_zip(F.lit(list(report_dates)).alias("report_date"), "reported")
            ),
        )
        .select(
            "report_date",
            F.posexplode(F.array("reported", "final")).alias("view", "state"),
        )
        .select("report_date", "view", "state.*")
        .filter(
            all_not_null(CENTER) & F.datediff("report_date", DATE).between(0, days - 1)
        )
        .groupBy("report_date", CENTER)
        .agg(*agg_exprs)
    )


def _event_order() -> Column:
    return F.struct("changed_at", "event_id")


def resolve_reschedule_chains(events: DataFrame) -> DataFrame:
    """Return one row per reschedule chain with its root booking, size, depth and last booking.

    A root is a booking that has no parent or whose parent is missing from the feed. Chains may branch; the last booking
    is the deepest one, with ties broken by the highest ID. Bookings in a cycle or leading into one are excluded.
    """
    bookings = materialize(
        latest_events(events).select(BOOKING_ID, "rebooked_from", OUTCOME)
    )
    deepest_booking = F.max(F.struct("hops", BOOKING_ID, OUTCOME))
    return (
        _resolve_chain_roots(_parent_links(bookings))
        .groupBy(F.col("ancestor").alias("first_booking_id"))
        .agg((F.count("*") + 1).alias("booking_n"), deepest_booking.alias("last"))
        .select(
            "first_booking_id",
            "booking_n",
            "last.hops",
            F.col("last")[BOOKING_ID].alias("last_booking_id"),
            F.col("last")[OUTCOME].alias("final_outcome"),
        )
    )


def _parent_links(bookings: DataFrame) -> DataFrame:
    """Return a one-hop link from each rescheduled booking to its parent (`ancestor`), if the parent is in `bookings`."""
    links = bookings.filter(all_not_null("rebooked_from")).select(
        BOOKING_ID,
        OUTCOME,
        F.col("rebooked_from").alias("ancestor"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("at_start"),
    )
    return Lookup(
        bookings.select(F.col(BOOKING_ID).alias("ancestor")), ["ancestor"]
    ).join(links, "left_semi")


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve each link's `ancestor` to its chain root by pointer jumping, dropping links that never reach a root.

    Each iteration replaces a link's pointer with its ancestor's, doubling the distance covered, so a chain of a million
    bookings takes twenty iterations. An ancestor with no link of its own is a root. Depths in a chain are contiguous, so
    once an iteration resolves no new links, only cycles remain. Resolved links leave the working set and stay in the
    pointer table only while an unresolved link references them.
    """
    pointer_columns = F.col(BOOKING_ID).alias("ancestor"), F.struct(
        "ancestor", "hops", "at_start"
    ).alias("link")
    jump_columns = (
        F.coalesce("link.ancestor", "ancestor").alias("ancestor"),
        (F.col("hops") + F.coalesce("link.hops", F.lit(0))).alias("hops"),
        F.coalesce("link.at_start", F.lit(True)).alias("at_start"),
    )
    links = materialize(links, as_table=True)
    candidate_pointers = links.select(*pointer_columns)
    resolved_dfs = []
    while True:
        referenced_pointers = candidate_pointers.join(
            links.select("ancestor").distinct(), "ancestor", "left_semi"
        )
        pointers = Lookup(referenced_pointers, ["ancestor"], as_table=True)
        # Extra jumps are cheap once the pointer table is small enough to broadcast.
        for _ in range(4 if pointers.is_small else 1):
            links = pointers.join(links, "left").select(
                BOOKING_ID, OUTCOME, *jump_columns
            )
        updated_links, counts = materialize_with_metrics(
            links, as_table=True, rows=F.count("*"), arrived=F.count_if("at_start")
        )
        resolved_dfs.append(updated_links.filter("at_start"))
        if counts["arrived"] in (0, counts["rows"]):
            return reduce(DataFrame.union, resolved_dfs)
        links = updated_links.filter("NOT at_start")
        candidate_pointers = updated_links.select(*pointer_columns).union(
            pointers.table.filter("link.at_start")
        )
