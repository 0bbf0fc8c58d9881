"""Analyze cancellation rates against technician utilization and estimate the savings from a booking cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import BUCKETS, RISK_ZONE
from slotlens.functions.numbers import exact_product, percent
from slotlens.functions.outcomes import is_cancelled
from slotlens.operators.counts import (
    MIN_BUCKET_N,
    buckets_of,
    exact_rate,
    all_not_null,
    rounded_rate,
    sum_if,
    tally,
    tally_non_null,
    filter_valid_utilization,
)
from slotlens.operators.ranking import (
    is_first,
    overall,
    rank_with_group_aggregates,
    with_running_total,
)
from slotlens.schema import BUCKET_ORD, CENTER, RATE, TYPE, UTILIZATION
from slotlens.scratch import materialize

BOOKING_CAP = RISK_ZONE[0]


def compare_buckets(
    df: DataFrame, min_n: int = MIN_BUCKET_N, by: Sequence[str] = ()
) -> DataFrame:
    """Compare unrounded cancellation rates across utilization buckets, overall or per group.

    Uses the buckets with at least `min_n` appointments, falling back to all observed buckets if fewer than two qualify.
    `rises_with_workload` compares the lowest and highest bucket; `rises_at_every_step` compares all adjacent pairs.
    """
    # One array element per bucket, so the array stays small regardless of group size.
    observed_buckets = F.sort_array(
        F.collect_list(F.struct(BUCKET_ORD, exact_rate().alias("rate"), "n"))
    )
    eligible_buckets = F.filter("observed", lambda bucket: bucket["n"] >= min_n)
    used_fallback = F.size(eligible_buckets) < 2
    low = F.element_at("compared", 1)
    high = F.element_at("compared", -1)
    rates = F.col("compared.rate")
    return (
        tally_non_null(df, *by, BUCKET_ORD)
        .groupBy(*by)
        .agg(observed_buckets.alias("observed"))
        .filter(F.size("observed") > 0)
        .withColumn(
            "compared",
            F.when(used_fallback, F.col("observed")).otherwise(eligible_buckets),
        )
        .select(
            *by,
            buckets_of(df).label(low[BUCKET_ORD]).alias("low_bucket"),
            buckets_of(df).label(high[BUCKET_ORD]).alias("high_bucket"),
            low["rate"].alias("low_rate"),
            high["rate"].alias("high_rate"),
            (high["rate"] > low["rate"]).alias("rises_with_workload"),
            (
                (F.size(rates) > 1) & (rates == F.sort_array(F.array_distinct(rates)))
            ).alias("rises_at_every_step"),
            used_fallback.alias("used_fallback"),
        )
    )


def workload_effect(
    df: DataFrame, min_n: int = MIN_BUCKET_N, by: Sequence[str] = ()
) -> DataFrame:
    """Check whether the rate of the highest eligible bucket exceeds that of the lowest (see `compare_buckets`)."""
    return compare_buckets(df, min_n, by).drop("rises_at_every_step")


def reconcile_bucket_rules(appointments: DataFrame) -> DataFrame:
    """Count appointments by dashboard bucket and stored-table bucket, flagging whether the two agree."""
    pair_counts = tally(
        appointments,
        BUCKET_ORD,
        BUCKETS.left_closed_ordinal(UTILIZATION).alias("left_closed_ord"),
    )
    return pair_counts.select(
        F.coalesce(BUCKETS.label(F.col(BUCKET_ORD)), F.lit("none")).alias(
            "dashboard_bucket"
        ),
        BUCKETS.label(F.col("left_closed_ord")).alias("query_bucket"),
        "n",
        "cancelled_n",
    ).withColumn("agrees", F.col("dashboard_bucket") == F.col("query_bucket"))


def decile_rates(appointments: DataFrame) -> DataFrame:
    """Compute the cancellation rate per utilization decile. Tied values share a decile, and counts are exact."""
    value_counts = tally(filter_valid_utilization(appointments), UTILIZATION).select(
        UTILIZATION, "n", "cancelled_n"
    )
    cumulative_counts = with_running_total(
        value_counts, "up_to_n", F.col("n"), [UTILIZATION]
    )
    return (
        cumulative_counts.withColumn("total_n", overall(cumulative_counts, F.sum("n")))
        .groupBy(
            F.expr("1 + 10 * (up_to_n - n) div total_n").cast("int").alias("decile")
        )
        .agg(
            F.min(UTILIZATION).alias("min_utilization"),
            F.max(UTILIZATION).alias("max_utilization"),
            F.sum("n").alias("n"),
            F.sum("cancelled_n").alias("cancelled_n"),
        )
        .select(
            "decile",
            "min_utilization",
            "max_utilization",
            "n",
            rounded_rate().alias(RATE),
        )
        .orderBy("decile")
    )


def fit_slopes_by_type(appointments: DataFrame, min_n: int = MIN_BUCKET_N) -> DataFrame:
    """Fit a least-squares regression of cancellation rate on utilization per type, flagging the steepest slope."""
    x = F.col(UTILIZATION)
    y = F.when(is_cancelled(), 100.0).otherwise(0.0)
    fits = materialize(
        filter_valid_utilization(appointments)
        .filter(all_not_null(TYPE))
        .groupBy(TYPE)
        .agg(
            F.count("*").alias("n"),
            F.when(F.min(y) < F.max(y), F.regr_slope(y, x))
            .otherwise(0.0)
            .alias("slope"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            (F.min(x) < F.max(x)).alias("x_varies"),
        )
        .filter((F.col("n") >= min_n) & F.col("x_varies"))
    )
    return fits.select(
        TYPE,
        "n",
        (F.col("slope") * 10).alias("points_per_10"),
        (F.col("mean_y") + F.col("slope") * (80 - F.col("mean_x"))).alias(
            "fitted_rate_at_80"
        ),
        # Round so that slopes differing only by floating-point summation order are treated as ties.
        is_first(fits, -F.round("slope", 11), TYPE).alias("is_steepest"),
    )


def sweep_caps(appointments: DataFrame) -> DataFrame:
    """Count appointments and cancellations on each side of every integer utilization cap from 1 to 99.

    `is_best` flags the cap that best separates cancelled appointments from the rest (Youden's J). A value exceeds an
    integer if and only if its ceiling does, so the sweep runs on at most 101 aggregated rows.
    """
    ceiling_counts = tally(
        filter_valid_utilization(appointments), F.ceil(UTILIZATION).alias("ceiling")
    )
    histogram = ceiling_counts.agg(
        F.collect_list(F.struct("ceiling", "n", "cancelled_n")).alias("bins")
    )
    bins_by_side = {
        "over": F.filter("bins", lambda entry: entry["ceiling"] > F.col("cap")),
        "under": F.filter("bins", lambda entry: entry["ceiling"] <= F.col("cap")),
    }
    cap_counts = histogram.withColumn(
        "cap", F.explode(F.sequence(F.lit(1), F.lit(99)))
    ).select(
        "cap",
        *(
            F.aggregate(
                bins[measure], F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias(f"{side}_{measure}")
            for side, bins in bins_by_side.items()
            for measure in ("n", "cancelled_n")
        ),
    )
    scaled_youden_j = exact_product("over_cancelled_n", "under_n") - exact_product(
        "under_cancelled_n", "over_n"
    )
    return rank_with_group_aggregates(
        cap_counts, ["cap"], best=F.min_by("cap", F.struct(-scaled_youden_j, "cap"))
    ).select(
        *cap_counts.columns,
        percent("over_cancelled_n", "over_n").alias("over_rate_pct"),
        percent("under_cancelled_n", "under_n").alias("under_rate_pct"),
        (F.col("cap") == F.col("best")).alias("is_best"),
    )


def estimate_cap_savings(
    appointments: DataFrame, cap: float = BOOKING_CAP, min_n: int = MIN_BUCKET_N
) -> DataFrame:
    """Estimate each center's excess cancellations above `cap`, using its rate at or below the cap as the baseline.

    Centers with fewer than `min_n` appointments at or below the cap fall back to the network-wide baseline.
    """
    utilization = F.col(UTILIZATION)
    is_over = F.col("is_over")
    in_range_df = appointments.filter((utilization > 0) & (utilization <= 100))
    center_counts = materialize(
        tally(in_range_df, CENTER, (utilization > cap).alias("is_over"))
        .groupBy(CENTER)
        .agg(
            sum_if(is_over, "n").alias("over_n"),
            sum_if(is_over, "cancelled_n").alias("over_cancelled_n"),
            sum_if(~is_over, "n").alias("base_n"),
            sum_if(~is_over, "cancelled_n").alias("base_cancelled_n"),
        )
    )
    baseline_cols = ("base_n", "base_cancelled_n")
    network_baseline = overall(
        center_counts, F.struct(*(F.sum(name).alias(name) for name in baseline_cols))
    )
    is_small_sample = F.col("base_n") < min_n
    scaled_excess = exact_product("over_cancelled_n", "base_n") - exact_product(
        "over_n", "base_cancelled_n"
    )
    return (
        center_counts.filter(all_not_null(CENTER) & (F.col("over_n") > 0))
        .withColumn(
            "base",
            F.when(is_small_sample, network_baseline).otherwise(
                F.struct(*baseline_cols)
            ),
        )
        .select(
            CENTER,
            "over_n",
            "over_cancelled_n",
            "base.*",
            is_small_sample.alias("used_network_rate"),
        )
        .withColumn(
            "avoidable_cancellations",
            F.try_divide(scaled_excess.cast("double"), "base_n"),
        )
    )
