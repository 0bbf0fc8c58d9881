"""Detect change points in each center's cancellation rate using optimal partitioning (Jackson et al., 2005).

Spark first aggregates appointments by center and day, so a center's task gets one row per date regardless of volume.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from slotlens.operators.counts import exact_rate, tally_non_null
from slotlens.schema import CENTER, DATE, RATE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIE_TOLERANCE = 1e-6
_SEGMENT_SCHEMA = f"{CENTER} string, segment_no int, first_date date, last_date date, n long, cancelled_n long"


def detect_rate_change_points(
    appointments: DataFrame, min_n: int = 30, penalty: float = 2.0
) -> DataFrame:
    """Split each center's dates into constant-rate segments of at least `min_n` appointments, minimizing total cost.

    A segment costs -2 times its binomial log-likelihood, plus `penalty` times the log of the center's appointment
    count. Ties within 1e-6 of the minimum are broken by fewest segments, then earliest change points. A center with
    fewer than `min_n` appointments gets a single segment. Rows with a null center or date are dropped.
    """

    def segment_center(daily_counts: pa.Table) -> pa.Table:
        daily_counts = daily_counts.sort_by(DATE)
        cum_n, cum_cancelled = (
            np.append(0, np.cumsum(daily_counts[name].to_numpy()))
            for name in ("n", "cancelled_n")
        )
        bounds = np.array(
            find_segment_boundaries(
                cum_n,
                cum_cancelled,
                min(min_n, cum_n[-1]),
                penalty * math.log(cum_n[-1]),
            )
        )
        return pa.table(
            {
                CENTER: daily_counts[CENTER].take(bounds[:-1]),
                "segment_no": np.arange(1, len(bounds), dtype=np.int32),
                "first_date": daily_counts[DATE].take(bounds[:-1]),
                "last_date": daily_counts[DATE].take(bounds[1:] - 1),
                "n": np.diff(cum_n[bounds]),
                "cancelled_n": np.diff(cum_cancelled[bounds]),
            }
        )

    daily_df = tally_non_null(appointments, CENTER, DATE).select(
        CENTER, DATE, "n", "cancelled_n"
    )
    return (
        daily_df.groupBy(CENTER)
        .applyInArrow(segment_center, _SEGMENT_SCHEMA)
        .withColumn(RATE, exact_rate())
    )


def find_segment_boundaries(
    cum_n: np.ndarray, cum_events: np.ndarray, min_n: int, price: float
) -> list[int]:
    """Return the start index of each optimal segment, followed by the end index of the last one.

    `cum_n` and `cum_events` are cumulative sums starting at 0. `price` is the penalty per segment.
    """
    end = len(cum_n) - 1
    min_cost = np.append(np.full(end, np.inf), 0)
    # Per start index, `candidates` holds the next boundaries within the tie tolerance, each with its excess over the
    # minimum cost, and `min_excess` maps each number of remaining segments to the smallest excess it can achieve.
    candidates, min_excess = {}, {end: {0: 0.0}}
    for start in reversed(range(end)):
        min_end = max(np.searchsorted(cum_n, cum_n[start] + min_n), start + 1)
        if min_end > end:
            continue
        costs = (
            price
            + _binomial_deviance(
                cum_n[min_end:] - cum_n[start], cum_events[min_end:] - cum_events[start]
            )
            + min_cost[min_end:]
        )
        min_cost[start] = costs.min()
        candidates[start] = [
            (min_end + i, costs[i] - min_cost[start])
            for i in np.flatnonzero(costs <= min_cost[start] + _TIE_TOLERANCE)
        ]
        options = (
            (count + 1, excess + suffix_excess)
            for bound, excess in candidates[start]
            for count, suffix_excess in min_excess[bound].items()
        )
        min_excess[start] = dict(sorted(options, reverse=True))

    bounds, slack = [0], _TIE_TOLERANCE
    for remaining in reversed(
        range(
            min(
                count
                for count, excess in min_excess[0].items()
                if excess <= _TIE_TOLERANCE
            )
        )
    ):
        bound, excess = next(
            c
            for c in candidates[bounds[-1]]
            if c[1] + min_excess[c[0]].get(remaining, np.inf) <= slack
        )
        bounds, slack = [*bounds, int(bound)], slack - excess
    return bounds


def _binomial_deviance(n: np.ndarray, events: np.ndarray) -> np.ndarray:
    return -2 * sum(
        count * np.log(np.maximum(count, 1) / n) for count in (events, n - events)
    )
