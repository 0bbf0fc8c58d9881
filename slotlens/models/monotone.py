"""Isotonic (non-decreasing) regression of cancellation rate on utilization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.numbers import percent
from slotlens.operators.counts import all_not_null, tally, filter_valid_utilization
from slotlens.schema import TYPE, UTILIZATION

POINT = "utilization_point"


def fit_monotone_risk_curve(appointments: DataFrame) -> DataFrame:
    """Return the observed rate and its isotonic fit, weighted by `n`, per type and integer utilization point.

    The fitted rates are the slopes of the lower convex hull of cumulative cancellations against cumulative
    appointments. Each type has at most 101 points, so its hull is built in a single array.
    """
    valid_df = filter_valid_utilization(appointments).filter(all_not_null(TYPE))
    points = tally(valid_df, TYPE, F.floor(UTILIZATION).cast("int").alias(POINT))
    zero = F.lit(0).cast("long")
    origin = _hull_vertex(F.lit(-1), zero, zero, F.lit(-1.0))
    next_vertex = F.filter("hull", lambda vertex: vertex[POINT] >= F.col(POINT))[0]
    return (
        points.groupBy(TYPE)
        .agg(
            F.sort_array(F.collect_list(F.struct(POINT, "n", "cancelled_n"))).alias(
                "points"
            )
        )
        .withColumn("hull", F.aggregate("points", F.array(origin), _extend_hull))
        .select(TYPE, "hull", F.inline("points"))
        .select(
            TYPE,
            POINT,
            "n",
            percent("cancelled_n", "n").alias("observed_rate_pct"),
            next_vertex["slope"].alias("fitted_rate_pct"),
        )
    )


def _hull_vertex(
    point: Column, n: Column, cancelled_n: Column, slope: Column
) -> Column:
    """Build a hull vertex from the cumulative counts up to `point` and the slope of its incoming edge."""
    return F.struct(
        point.alias(POINT),
        n.alias("n"),
        cancelled_n.alias("cancelled_n"),
        slope.alias("slope"),
    )


def _extend_hull(hull: Column, point: Column) -> Column:
    """Append `point` to the hull, dropping vertices where the slope would stop increasing (pool adjacent violators)."""
    last_vertex = F.element_at(hull, -1)
    n = last_vertex["n"] + point["n"]
    cancelled_n = last_vertex["cancelled_n"] + point["cancelled_n"]

    def slope_from(vertex: Column) -> Column:
        return percent(cancelled_n - vertex["cancelled_n"], n - vertex["n"])

    retained = F.filter(hull, lambda vertex: vertex["slope"] < slope_from(vertex))
    return F.concat(
        retained,
        F.array(
            _hull_vertex(
                point[POINT], n, cancelled_n, slope_from(F.element_at(retained, -1))
            )
        ),
    )
