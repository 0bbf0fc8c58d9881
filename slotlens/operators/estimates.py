"""Approximate aggregations using mergeable sketches and sampling. Memory per group is bounded regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions.binning import BUCKETS
from slotlens.functions.numbers import lot, percent
from slotlens.functions.outcomes import CANCELLED, is_cancelled
from slotlens.operators.counts import (
    bucket_label,
    all_not_null,
    tally,
    filter_valid_utilization,
)
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import overall
from slotlens.schema import (
    APPOINTMENT_COLUMNS,
    BUCKET,
    BUCKET_ORD,
    CENTER,
    DIMENSIONS,
    OUTCOME,
    TYPE,
    UTILIZATION,
)
from slotlens.scratch import materialize, materialize_with_metrics

_CELL_KEYS = (TYPE, BUCKET_ORD)


def utilization_quantiles(
    appointments: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each center's p10, p50 and p90 of valid utilization, with a relative rank error of at most `rank_error`."""
    quantiles = F.percentile_approx(
        UTILIZATION, [0.1, 0.5, 0.9], math.ceil(1 / rank_error)
    )
    return (
        filter_valid_utilization(appointments)
        .filter(all_not_null(CENTER))
        .groupBy(CENTER)
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            CENTER,
            "n",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def estimate_distinct_bookings(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct bookings and ever-cancelled bookings per center, plus a grand total row with a null center.

    HyperLogLog sketches of 2**`precision` registers are built per center and merged for the total, so the feed is
    scanned once. The default has a standard error of 0.8% and is practically exact for small centers.
    """
    id_columns = {
        "bookings": F.col("booking_id"),
        "cancelled_bookings": F.when(is_cancelled(), F.col("booking_id")),
    }
    sketches = materialize(
        events.groupBy(CENTER).agg(
            *(
                F.hll_sketch_agg(ids, precision).alias(name)
                for name, ids in id_columns.items()
            )
        )
    )
    total = sketches.agg(
        *(F.hll_union_agg(name, True).alias(name) for name in id_columns)
    )
    sketches_with_total = sketches.filter(all_not_null(CENTER)).unionByName(
        total, allowMissingColumns=True
    )
    return sketches_with_total.select(
        CENTER, *(F.hll_sketch_estimate(name).alias(name) for name in id_columns)
    )


def find_cancellation_hotspots(
    appointments: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the center, type and channel combinations that each account for at least `min_share` of all cancellations.

    The counts are exact: partial aggregation reduces the shuffle about as much as a frequent-items sketch would, and
    needs no second pass to compute them.
    """
    cancellation_counts = materialize(
        appointments.filter((F.col(OUTCOME) == CANCELLED) & all_not_null(*DIMENSIONS))
        .groupBy(*DIMENSIONS)
        .agg(F.count("*").alias("cancelled_estimate"))
    )
    with_total = cancellation_counts.withColumn(
        "total_cancelled", overall(cancellation_counts, F.sum("cancelled_estimate"))
    )
    return with_total.filter(
        F.col("cancelled_estimate") >= min_share * F.col("total_cancelled")
    )


def _sample_quotas(df: DataFrame, per_cell: int, seed: int) -> DataFrame:
    """Compute each cell's cancelled and non-cancelled quotas by simulating sampling without replacement on its counts."""

    def simulate_draw(cancelled_count: Column, draw_index: Column) -> Column:
        probability = (F.col("cancelled_n") - cancelled_count) / (
            F.col("n") - draw_index
        )
        return cancelled_count + (
            lot(seed, "cell_hash", draw_index) < probability
        ).cast("int")

    def build_stratum(cancelled: bool, size: Column, quota: Column) -> Column:
        return F.struct(
            F.lit(cancelled).alias("cancelled"),
            size.alias("part_n"),
            quota.alias("quota"),
        )

    cancelled_stratum = build_stratum(True, F.col("cancelled_n"), F.col("hits"))
    non_cancelled_stratum = build_stratum(
        False, F.col("n") - F.col("cancelled_n"), F.col("sample_n") - F.col("hits")
    )
    return (
        tally(df, *_CELL_KEYS)
        .withColumns(
            {
                "sample_n": F.least("n", F.lit(per_cell)),
                "cell_hash": F.xxhash64(*_CELL_KEYS),
            }
        )
        .withColumn(
            "hits",
            F.aggregate(
                F.sequence(F.lit(0), F.col("sample_n") - 1), F.lit(0), simulate_draw
            ),
        )
        .select(
            *_CELL_KEYS,
            "n",
            "sample_n",
            F.inline(F.array(cancelled_stratum, non_cancelled_stratum)),
        )
    )


def stratified_sample(
    appointments: DataFrame,
    row_id: Sequence[str],
    per_cell: int = 2000,
    seed: int = 0,
    spare: int = 300,
) -> DataFrame:
    """Sample up to `per_cell` appointments uniformly at random from each (type, bucket) cell.

    The number of cancelled rows is drawn first, so the estimated rates do not depend on the table's storage layout. Each
    row then gets a pseudorandom sort key (`lot`) from its values and the `row_id` columns, which must distinguish
    duplicate appointments, and the lowest keys fill the quotas. Only about `spare` extra rows per quota are shuffled; if
    a quota is not met, sampling is retried with `spare` doubled. Rows include their cell's `n`, `sample_n` and `weight`.
    """
    candidates = appointments.withColumns(
        {
            BUCKET_ORD: BUCKETS.ordinal(UTILIZATION),
            "cancelled": is_cancelled(),
            "lot": lot(seed, *APPOINTMENT_COLUMNS, *row_id),
        }
    ).filter(all_not_null(*_CELL_KEYS))
    quotas = Lookup(
        _sample_quotas(candidates, per_cell, seed),
        [*_CELL_KEYS, "cancelled"],
        wanted=F.coalesce(F.sum("quota"), F.lit(0)),
    )
    candidates_with_quota = quotas.join(candidates)
    stratum_window = Window.partitionBy(*quotas.keys).orderBy(
        "lot", *APPOINTMENT_COLUMNS
    )
    while True:
        sample, sample_metrics = materialize_with_metrics(
            candidates_with_quota.filter(
                F.col("lot") * F.col("part_n") < F.col("quota") + spare
            )
            .withColumn("draw", F.row_number().over(stratum_window))
            .filter(F.col("draw") <= F.col("quota"))
            .select(*APPOINTMENT_COLUMNS, bucket_label(BUCKETS), "n", "sample_n"),
            rows=F.count("*"),
        )
        if sample_metrics["rows"] >= quotas.metrics["wanted"]:
            return sample.withColumn("weight", F.col("n") / F.col("sample_n"))
        spare = 2 * spare + 1


def estimate_rates_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each cell's cancellation rate from the output of `stratified_sample`."""
    rate = percent(F.count_if(is_cancelled()), F.count("*"))
    return sample.groupBy(TYPE, BUCKET, "n", "sample_n").agg(
        rate.alias("estimated_rate_pct")
    )
