"""Test the bootstrap against row-level resampling, and change point detection against brute-force search."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from slotlens.models.change_points import (
    find_segment_boundaries,
    detect_rate_change_points,
)
from slotlens.models.stability import riskiest_cell_stability
from slotlens.plans import dashboard, models
from tests.builders import DEFAULT_DATE, appointments, collect_multiset, group, rows


@pytest.mark.parametrize(
    "cells",
    [
        {"a": (12, 31), "b": (14, 28), "c": (20, 60), "d": (2, 2)},
        {"a": (1, 1), "b": (2, 2), "c": (0, 1)},
    ],
    ids=["around the guard", "all thin, with ties"],
)
def test_win_shares_match_row_level_poisson_bootstrap(spark, cells):
    rng, wins = np.random.default_rng(0), Counter()
    for _ in range(10_000):
        resampled = [
            (kind, rng.poisson(1, n), cancelled)
            for kind, (cancelled, n) in cells.items()
        ]
        sort_keys = [
            (w.sum() < 30, -round(w[:k].sum() / w.sum() * 1000), kind)
            for kind, w, k in resampled
            if w.any()
        ]
        wins.update([min(sort_keys)[2]] if sort_keys else [])
    source = appointments(
        spark, *(group(*counts, kind=kind) for kind, counts in cells.items())
    )
    win_shares = dict(
        rows(riskiest_cell_stability(source), "appointment_type", "win_share")
    )
    assert win_shares == pytest.approx(
        {kind: wins[kind] / wins.total() for kind in cells}, abs=0.025
    )
    assert sum(win_shares.values()) == pytest.approx(1)


def test_win_shares_reflect_clear_winners_and_ties_regardless_of_partitioning(
    spark, configure
):
    clear_winner_df = appointments(
        spark,
        group(400, 1000, kind="a"),
        group(200, 1000, kind="b"),
        group(9, 9, kind=None),
    )
    assert sorted(rows(riskiest_cell_stability(clear_winner_df))) == [
        ("a", "40-60", 1000, 40.0, True, 1.0),
        ("b", "40-60", 1000, 20.0, False, 0.0),
    ]
    tied_df = appointments(
        spark, group(200, 1000, kind="a"), group(200, 1000, kind="b")
    )
    result = collect_multiset(riskiest_cell_stability(tied_df))
    configure({"spark.sql.shuffle.partitions": 1})
    assert result == collect_multiset(
        riskiest_cell_stability(tied_df.repartition(5))
    ) and all(0.45 < row[-1] < 0.55 for row in result)


def test_headline_flag_matches_dashboard_riskiest_cell(spark, small_data):
    columns = "appointment_type", "utilization_bucket", "rate", "n"
    headline_df = models.riskiest_cell_stability(spark, small_data).filter(
        "is_headline"
    )
    assert rows(headline_df, *columns) == rows(
        dashboard.riskiest_cell(spark, small_data), *columns
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 5, 15, 30])] * 2).filter(sum),
        min_size=1,
        max_size=9,
    )
)
@example([(30, 0), (5, 5), (0, 30)])
def test_segment_boundaries_match_brute_force_search(days):
    total, costs = sum(map(sum, days)), {}
    for cuts in (
        cuts
        for size in range(len(days))
        for cuts in combinations(range(1, len(days)), size)
    ):
        boundaries = (0, *cuts, len(days))
        segments = [
            [sum(counts) for counts in zip(*days[start:end])]
            for start, end in pairwise(boundaries)
        ]
        if not cuts or all(sum(segment) >= 30 for segment in segments):
            log_likelihood = sum(
                n * math.log(n / sum(segment))
                for segment in segments
                for n in segment
                if n
            )
            costs[boundaries] = 2 * math.log(total) * len(segments) - 2 * log_likelihood
    expected = next(
        boundaries
        for boundaries, cost in costs.items()
        if cost <= min(costs.values()) + 1e-6
    )
    hits, misses = np.cumsum([(0, 0), *days], axis=0).T
    assert (
        tuple(
            find_segment_boundaries(
                hits + misses, hits, min(30, total), 2 * math.log(total)
            )
        )
        == expected
    )


def test_cost_ties_prefer_fewest_segments():
    assert find_segment_boundaries(
        np.arange(0, 200, 40), np.arange(0, 50, 10), min_n=30, price=0
    ) == [0, 4]


def test_detects_injected_shifts_and_does_not_split_steady_or_small_centers(spark):
    rng = random.Random(0)
    days = [DEFAULT_DATE + timedelta(i) for i in range(30)]
    shifting = [
        group(25 if 10 <= i < 18 else 10, 50, center="A", day=day)
        for i, day in enumerate(days)
    ]
    steady = [group(rng.randint(7, 13), 50, center="B", day=day) for day in days]
    edge_cases = [group(9, 9, center="C"), group(0, 9, center="C", day=days[1])]
    edge_cases += [group(5, 5, day=None), group(5, 5, center=None)]
    segments = detect_rate_change_points(
        appointments(spark, *shifting, *steady, *edge_cases)
    )
    assert sorted(rows(segments.drop("cancelled_n", "cancellation_rate_pct"))) == [
        ("A", 1, days[0], days[9], 500),
        ("A", 2, days[10], days[17], 400),
        ("A", 3, days[18], days[29], 600),
        ("B", 1, days[0], days[29], 1500),
        ("C", 1, days[0], days[1], 18),
    ]
    assert rows(
        segments.filter("segment_no = 2"), "cancelled_n", "cancellation_rate_pct"
    ) == [(200, 50.0)]
