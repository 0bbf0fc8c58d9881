"""Test the bucketed archive, edit pattern mining and channel overlap."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, product

import pyarrow.parquet as pq

from slotlens.jobs.archive import archive_feed, compare_to_final_state
from slotlens.models.edit_patterns import mine_cancellation_patterns
from slotlens.operators.overlap import booking_overlap
from slotlens.settings import ROWS_PER_TASK_KEY
from tests.builders import DEFAULT_TIMESTAMP, collect_multiset, make_event, events, rows


def test_archive_join_avoids_shuffle_after_catalog_tables_are_dropped(
    spark, tmp_path, capsys
):
    location = str(tmp_path / "it's here")
    cancellation = make_event(
        2,
        7,
        DEFAULT_TIMESTAMP + timedelta(minutes=1),
        center="B",
        load=80.0,
        outcome="Cancelled",
    )
    archive_feed(
        events(spark, make_event(1, 7), cancellation, cancellation), location, buckets=3
    )
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")

    result_df = compare_to_final_state(spark.newSession(), location)
    assert sorted(rows(result_df)) == [
        (1, 7, "Cancelled", 60, 30, True, False),
        (2, 7, "Cancelled", 0, 0, False, False),
    ]
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_skewed_booking_is_distributed_across_buckets(spark, tmp_path, configure):
    configure({ROWS_PER_TASK_KEY: 20})
    archive_feed(
        events(spark, *(make_event(i, i % 2 * i) for i in range(4000))),
        str(tmp_path),
        buckets=8,
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/events/*.parquet")
    ]
    assert (
        len(row_counts) == 8
        and max(row_counts) < 800
        and compare_to_final_state(spark, str(tmp_path)).count() == 4000
    )


def test_pattern_counts_match_brute_force_subsequence_enumeration(spark):
    rng = random.Random(0)
    feed = []
    support_counts = Counter()
    cancelled_counts = Counter()
    for booking_id in range(150):
        states = [
            (rng.choice("AAAB"), rng.choice([50.0, 60.0]))
            for _ in range(rng.randint(1, 7))
        ]
        outcome = rng.choice(["Cancelled", "Completed", None])
        feed += [
            make_event(10 * booking_id + i, booking_id, center=center, load=load)
            for i, (center, load) in enumerate(states)
        ]
        feed += (
            [make_event(10 * booking_id + 9, booking_id, outcome=outcome)] * 2
            if outcome
            else []
        )
        steps = [
            ["center_changed"] * (old_center != new_center)
            + ["load_rose"] * (old_load < new_load)
            + ["load_fell"] * (old_load > new_load)
            for (old_center, old_load), (new_center, new_load) in pairwise(states)
        ]
        patterns = {
            " > ".join(edits)
            for n in (1, 2, 3)
            for subsequence in combinations(steps, n)
            for edits in product(*subsequence)
        }
        support_counts.update(patterns if outcome else [])
        cancelled_counts.update(patterns if outcome == "Cancelled" else [])
    patterns_df = mine_cancellation_patterns(events(spark, *feed), min_n=8)
    expected = Counter(
        (pattern, n, cancelled_counts[pattern])
        for pattern, n in support_counts.items()
        if n >= 8
    )
    assert collect_multiset(
        patterns_df, "pattern", "n", "cancelled_n"
    ) == expected and 12 < len(expected) < len(support_counts)


def test_channel_overlap_matches_python_set_operations(spark):
    rng = random.Random(1)
    booking_ids = [0, -1, 1, 32_768, 32_769, -32_768, 2**62, *range(100_000, 100_200)]
    feed = [
        make_event(
            i,
            rng.choice(booking_ids),
            channel=rng.choice(["a", "b", "c", "unlisted", None]),
        )
        for i in range(900)
    ]
    ids_by_channel = {
        channel: {row[1] for row in feed if row[6] == channel} for channel in "abc"
    }
    assert collect_multiset(
        booking_overlap(events(spark, *feed), ["c", "a", "b", "unused"])
    ) == Counter(
        (
            channel_a,
            channel_b,
            len(a),
            len(b),
            len(a | b),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for (channel_a, a), (channel_b, b) in combinations(ids_by_channel.items(), 2)
    )
