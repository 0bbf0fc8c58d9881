"""Test that saved selection counts are exact and per-task data size does not grow with the number of filters."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from slotlens.operators.counts import tally
from slotlens.operators.findings import FINDING_KEYS
from slotlens.operators.selections import FILTER_ID, selected_counts
from slotlens.schema import CHANNEL, SAVED_FILTERS_SCHEMA, TYPE
from slotlens.settings import BROADCAST_LIMIT_KEY, ROWS_PER_TASK_KEY
from tests.builders import make_appointment, appointments, make_df, rows
from tests.stages import recorded_stages

parametrize_join_strategy = pytest.mark.parametrize("broadcast_limit", [-1, 10**9])


def make_all_combinations(spark, centers, appointment_types, channels):
    return appointments(
        spark,
        [
            make_appointment(*values)
            for values in product(centers, appointment_types, channels)
        ],
    )


@parametrize_join_strategy
def test_partition_size_stays_bounded_as_filter_count_grows(
    spark, as_if_large, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_KEY: broadcast_limit, "spark.sql.shuffle.partitions": 2})
    source = make_all_combinations(spark, "A", "ab", "xy")

    def get_max_partition_size(num_filters: int) -> int:
        filters = make_df(
            spark,
            SAVED_FILTERS_SCHEMA,
            [(i, None, None, None, None) for i in range(num_filters)],
        )
        groups = tally(
            selected_counts(filters, source, FINDING_KEYS), FILTER_ID, *FINDING_KEYS
        )
        partition_sizes = Counter(rows(groups.select(F.spark_partition_id())))
        assert partition_sizes.total() == 4 * num_filters
        return max(partition_sizes.values())

    assert get_max_partition_size(600) < 2 * get_max_partition_size(100)


def test_counts_are_not_replicated_for_grouping_dimensions(spark, as_if_large):
    source = make_all_combinations(spark, map(str, range(50)), "abcde", "wxyz")
    filters = make_df(spark, SAVED_FILTERS_SCHEMA, [(1, None, ["7"], None, None)])
    with recorded_stages(spark) as stages:
        assert (
            sum(n for (n,) in rows(selected_counts(filters, source, FINDING_KEYS), "n"))
            == 20
        )
    assert 1000 <= max(stage.shuffled_rows for stage in stages) < 1500


@parametrize_join_strategy
@pytest.mark.parametrize("rows_per_task", [50, 1000])
def test_edge_case_and_long_filter_lists_give_exact_counts(
    spark, configure, broadcast_limit, rows_per_task
):
    configure({BROADCAST_LIMIT_KEY: broadcast_limit, ROWS_PER_TASK_KEY: rows_per_task})
    values = ["a", "b", "", None]
    filter_lists = [
        None,
        [],
        [None],
        ["a", "a", None],
        ["", *map(str, range(250)), "b"],
    ]
    filter_rows = [
        (i, None, *criteria)
        for i, criteria in enumerate(product(filter_lists, repeat=3))
    ]
    expected = Counter(
        (filter_id, *row[1:])
        for (filter_id, _, *criteria), row in product(
            filter_rows, product(values, repeat=3)
        )
        if all(
            allowed is None or (value is not None and value in allowed)
            for value, allowed in zip(row, criteria)
        )
    )
    filters = make_df(spark, SAVED_FILTERS_SCHEMA, filter_rows)
    source = make_all_combinations(spark, values, values, values)
    counts = tally(
        selected_counts(filters, source, [TYPE, CHANNEL]), FILTER_ID, TYPE, CHANNEL
    )
    assert {row[:3]: row[3] for row in rows(counts)} == expected
