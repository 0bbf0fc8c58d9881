"""Greedy drill-down to the segment with the highest cancellation rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators.counts import MIN_BUCKET_N, exact_rate, tally
from slotlens.operators.statistics import FACTORS, factor_counts, count_by_factor_level
from slotlens.schema import RATE
from slotlens.scratch import materialize_with_metrics


def risk_segment_drilldown(df: DataFrame, min_n: int = MIN_BUCKET_N) -> DataFrame:
    """Return one row per drill-down step, from the whole table (step 0) to the highest-risk segment.

    Each step filters on one more factor, choosing the value with the highest rate among those with at least `min_n`
    appointments. The search stops when no candidate increases the rate. The appointments are scanned once, and each
    step collects a single row to the driver.
    """
    cells, metrics = materialize_with_metrics(
        factor_counts(df), rate=F.try_divide(F.sum("cancelled_n"), F.sum("n")) * 100
    )
    null_string = F.lit(None).cast("string")
    steps = [
        F.struct(
            null_string.alias("dimension"),
            null_string.alias("value"),
            "n",
            exact_rate().alias(RATE),
        )
    ]

    segment, rate, remaining_factors = cells, metrics["rate"], FACTORS
    while remaining_factors:
        candidates = count_by_factor_level(segment, remaining_factors).select(
            "dimension", "value", "n", exact_rate().alias(RATE)
        )
        best = (
            candidates.filter(F.col("n") >= min_n)
            .orderBy(F.desc(RATE), "dimension", "value")
            .first()
        )
        if best is None or best[RATE] <= rate:
            break
        steps.append(
            F.struct(*(F.lit(best[name]).alias(name) for name in candidates.columns))
        )
        segment = segment.filter(F.col(best["dimension"]) == best["value"])
        rate = best[RATE]
        remaining_factors = tuple(
            factor for factor in remaining_factors if factor != best["dimension"]
        )

    indexed_steps = (
        tally(cells)
        .filter(F.col("n") > 0)
        .select(F.posexplode(F.array(*steps)).alias("step", "segment"))
    )
    return indexed_steps.select("step", "segment.*")
