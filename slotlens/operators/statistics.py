"""Association measures, confidence intervals and mix adjustment for cancellation rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.numbers import exact_product, percent
from slotlens.operators.counts import (
    as_counts,
    bucket_label,
    buckets_of,
    exact_rate,
    all_not_null,
    tally,
    tally_non_null,
)
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import overall
from slotlens.schema import BUCKET, BUCKET_ORD, CENTER, CHANNEL, DIMENSIONS, RATE, TYPE
from slotlens.scratch import materialize

FACTORS = (*DIMENSIONS, BUCKET)


def factor_counts(df: DataFrame) -> DataFrame:
    """Return `n` and `cancelled_n` for each observed combination of the four factors, including nulls."""
    return tally(df, *DIMENSIONS, BUCKET_ORD).select(
        *DIMENSIONS, bucket_label(buckets_of(df)), "n", "cancelled_n"
    )


def count_by_factor_level(
    counts: DataFrame, factors: tuple[str, ...] = FACTORS
) -> DataFrame:
    """Aggregate counts to one row per factor (`dimension`) and non-null level (`value`)."""
    return tally_non_null(
        counts.unpivot(["n", "cancelled_n"], list(factors), "dimension", "value"),
        "dimension",
        "value",
    )


def _network_rate(counts: DataFrame) -> Column:
    return overall(counts, percent(F.sum("cancelled_n"), F.sum("n")))


def factor_strength(df: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each factor against cancellation.

    Both are null if all or none of the appointments are cancelled.
    """
    level_counts = materialize(
        count_by_factor_level(
            as_counts(df).withColumn(BUCKET, bucket_label(buckets_of(df)))
        )
    )
    # One row per factor, so it is safe to broadcast.
    totals = level_counts.groupBy("dimension").agg(
        F.sum("n").alias("all_n"), F.sum("cancelled_n").alias("all_cancelled_n")
    )
    # (observed - expected) * all_n is an exact integer, which avoids precision loss for nearly independent factors.
    deviation = (
        exact_product("cancelled_n", "all_n") - exact_product("n", "all_cancelled_n")
    ).cast("double")
    scaled_variance = (
        F.col("n").cast("double")
        * F.col("all_cancelled_n")
        * (F.col("all_n") - F.col("all_cancelled_n"))
    )
    return (
        level_counts.join(F.broadcast(totals), "dimension")
        .groupBy(F.col("dimension").alias("factor"))
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("levels"),
            F.sum(F.try_divide(deviation * deviation, scaled_variance)).alias(
                "chi_square"
            ),
        )
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / F.col("n")))
    )


def rate_intervals(
    df: DataFrame, keys: tuple[str, ...] = (CENTER, CHANNEL), z: float = 1.96
) -> DataFrame:
    """Compute the Wilson score interval of each group's rate and compare it with the network-wide rate."""
    group_counts = materialize(tally(df, *keys).select(*keys, "n", "cancelled_n"))
    n = F.col("n").cast("double")
    cancelled_n = F.col("cancelled_n")
    midpoint = (cancelled_n + z * z / 2) / (n + z * z)
    half_width = (
        z * F.sqrt(cancelled_n * (n - cancelled_n) / n + z * z / 4) / (n + z * z)
    )
    verdict = (
        F.when(F.col("lower_pct") > F.col("network_rate"), "above")
        .when(F.col("upper_pct") < F.col("network_rate"), "below")
        .otherwise("unclear")
    )
    return (
        group_counts.filter(all_not_null(*keys))
        .withColumns(
            {
                "lower_pct": F.when(cancelled_n == 0, 0.0).otherwise(
                    (midpoint - half_width) * 100
                ),
                "upper_pct": F.when(cancelled_n == n, 100.0).otherwise(
                    (midpoint + half_width) * 100
                ),
                "network_rate": _network_rate(group_counts),
            }
        )
        .select(
            *keys,
            "n",
            exact_rate().alias(RATE),
            "lower_pct",
            "upper_pct",
            verdict.alias("verdict"),
        )
    )


def mix_adjusted_rates(df: DataFrame) -> DataFrame:
    """Compute each center's mix-adjusted cancellation rate by indirect standardization.

    `expected_n` is the number of cancellations the center would have at the network-wide rate of each stratum
    (type, channel and bucket).
    """
    stratum_cols = [TYPE, CHANNEL, BUCKET_ORD]
    cells = materialize(
        tally(df, CENTER, *stratum_cols).select(
            CENTER, *stratum_cols, "n", "cancelled_n"
        )
    )
    stratum_rates = tally(cells, *stratum_cols).select(
        *stratum_cols, (F.col("cancelled_n") / F.col("n")).alias("share")
    )
    return (
        Lookup(stratum_rates, stratum_cols)
        .join(cells.filter(all_not_null(CENTER)))
        .groupBy(CENTER)
        .agg(
            F.sum("n").alias("n"),
            F.sum("cancelled_n").alias("cancelled_n"),
            F.sum(F.col("n") * F.col("share")).alias("expected_n"),
        )
        .withColumn(
            "adjusted_rate_pct",
            F.try_divide("cancelled_n", "expected_n") * _network_rate(cells),
        )
    )
