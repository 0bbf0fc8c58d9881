"""Sequential pattern mining over edits to open bookings, with the cancellation rate of each pattern.

Patterns are extended one edit at a time, as in PrefixSpan (Pei et al., 2001). Only the position of the earliest event
that completes a pattern is tracked per booking, and patterns below the minimum support are pruned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.outcomes import CANCELLED
from slotlens.operators.bookings import BOOKING_ID
from slotlens.operators.counts import MIN_CELL_N, exact_rate
from slotlens.operators.joins import Lookup
from slotlens.operators.versions import extract_event_states, detect_state_changes
from slotlens.schema import CENTER, CHANNEL, OUTCOME, RATE, TYPE, UTILIZATION
from slotlens.scratch import materialize

_EDIT_LABELS = {
    CENTER: "center_changed",
    TYPE: "type_changed",
    CHANNEL: "channel_changed",
    "scheduled_at": "slot_moved",
}


def mine_cancellation_patterns(
    events: DataFrame, min_n: int = MIN_CELL_N, max_edits: int = 3
) -> DataFrame:
    """Return every `pattern` of up to `max_edits` edits that occurs in at least `min_n` closed bookings.

    An edit is a change between an event with no outcome and the previous event. A booking matches a pattern, such as
    `slot_moved > load_rose`, if those edits occur in order in separate, not necessarily consecutive, events. `n` counts
    the matching bookings, `cancelled_n` counts those that ended cancelled, and `lift` is their cancellation rate
    divided by that of all closed bookings.
    """
    changes = materialize(detect_state_changes(extract_event_states(events)))
    final_states = changes.filter(
        F.col("state").isNull() & F.col(f"before.{OUTCOME}").isNotNull()
    )
    closed_bookings = final_states.select(
        BOOKING_ID, (F.col(f"before.{OUTCOME}") == CANCELLED).alias("is_cancelled")
    )
    outcomes = Lookup(
        closed_bookings,
        [BOOKING_ID],
        base_rate=F.avg(F.col("is_cancelled").cast("int")) * 100,
    )
    open_changes = changes.filter(
        F.col("state").isNotNull()
        & F.col("before").isNotNull()
        & F.isnull(f"state.{OUTCOME}")
    )
    edits = materialize(
        outcomes.join(
            open_changes.select(
                BOOKING_ID, "position", F.explode(_edit_labels()).alias("edit")
            )
        )
    )

    pattern_dfs = []
    candidates = edits.withColumnRenamed("edit", "pattern")
    for length in range(1, max_edits + 1):
        matches = materialize(
            candidates.groupBy(BOOKING_ID, "is_cancelled", "pattern").agg(
                F.min("position").alias("reached")
            )
        )
        counts = matches.groupBy("pattern").agg(
            F.count("*").alias("n"), F.count_if("is_cancelled").alias("cancelled_n")
        )
        frequent = Lookup(counts.filter(F.col("n") >= min_n), ["pattern"])
        pattern_dfs.append(
            frequent.table.select(
                "pattern", F.lit(length).alias("edit_n"), "n", "cancelled_n"
            )
        )
        if length == max_edits or not frequent.metrics["rows"]:
            break
        prefixes = Lookup(
            frequent.join(matches, "left_semi").drop("is_cancelled"), [BOOKING_ID]
        )
        subsequent_edits = prefixes.join(edits).filter(
            F.col("position") > F.col("reached")
        )
        candidates = subsequent_edits.withColumn(
            "pattern", F.concat_ws(" > ", "pattern", "edit")
        )

    lift = F.try_divide(exact_rate(), F.lit(outcomes.metrics["base_rate"]))
    return reduce(DataFrame.union, pattern_dfs).withColumns(
        {RATE: exact_rate(), "lift": lift}
    )


def _edit_labels() -> Column:
    state, before = F.col("state"), F.col("before")
    change_labels = [
        F.when(~state[name].eqNullSafe(before[name]), label)
        for name, label in _EDIT_LABELS.items()
    ]
    utilization = state[UTILIZATION]
    previous_utilization = before[UTILIZATION]
    load_label = F.when(utilization > previous_utilization, "load_rose").when(
        utilization < previous_utilization, "load_fell"
    )
    return F.array_compact(F.array(*change_labels, load_label))
