"""Multiplicative risk model: a base rate times one multiplier each for center, type, channel and bucket."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.models.proportional import Tolerance, fit_multipliers
from slotlens.operators.counts import all_not_null, tally
from slotlens.operators.statistics import FACTORS, factor_counts
from slotlens.schema import BUCKET
from slotlens.scratch import materialize_with_metrics


def fit_risk_factor_multipliers(
    df: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the base rate and a multiplier for each level of the four factors, controlling for the other three.

    Fitted cancellations match observed cancellations for every level. Each factor's multipliers are normalized to a
    mean of 1, weighted by `n`.
    """
    base_rate = F.coalesce(F.try_divide(F.sum("cancelled_n"), F.sum("n")), F.lit(0.0))
    cells, shares = materialize_with_metrics(
        factor_counts(df).filter(all_not_null(*FACTORS)), cancelled=base_rate
    )
    levels = fit_multipliers(cells, FACTORS, shares, tolerance).table.select(
        "dimension",
        "value",
        "n",
        "cancelled_n",
        F.col("cancelled_multiplier").alias("multiplier"),
    )

    # Safe to collect: one row per factor.
    means = dict(
        levels.groupBy("dimension")
        .agg(F.sum(F.col("n") * F.col("multiplier")) / F.sum("n"))
        .collect()
    )
    factor_mean = F.coalesce(
        *(
            F.when(F.col("dimension") == factor, means.get(factor, 1.0))
            for factor in FACTORS
        )
    )
    bucket_levels = levels.filter(
        F.col("dimension") == BUCKET
    )  # Use a single factor to count each appointment once.
    base_df = tally(
        bucket_levels, F.lit("base").alias("dimension"), F.lit("all").alias("value")
    )
    return base_df.withColumn(
        "multiplier", F.lit(shares["cancelled"] * math.prod(means.values()))
    ).unionByName(levels.withColumn("multiplier", F.col("multiplier") / factor_mean))
