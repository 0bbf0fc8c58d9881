"""Test that joins, rankings and reschedule chains stay exact under skew and spread hot keys across tasks."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotlens.operators.bookings import resolve_reschedule_chains
from slotlens.operators.joins import Lookup, filter_by_ids
from slotlens.operators.ranking import with_row_number, with_running_total
from slotlens.operators.selections import selected_counts
from slotlens.schema import SAVED_FILTERS_SCHEMA, TYPE
from slotlens.settings import BROADCAST_LIMIT_KEY, ROWS_PER_TASK_KEY
from tests.builders import (
    make_appointment,
    appointments,
    collect_multiset,
    make_event,
    events,
    make_df,
    rows,
)

NUM_ROWS = 3000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have the key `hot` and another third a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END")
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.sql(
        "VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('7', 4), ('', 5) AS t(key, value)"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_large", [False, True])
def test_lookup_join_matches_plain_null_safe_join(request, facts, table, how, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    lookup = Lookup(table, ["key"])
    expected = facts.join(
        table.withColumnRenamed("key", "k"), F.col("key").eqNullSafe(F.col("k")), how
    ).drop("k")
    assert lookup.is_small != is_large
    assert collect_multiset(lookup.join(facts, how)) == collect_multiset(expected)


def test_broadcast_threshold_uses_byte_size_not_row_count(spark, configure):
    configure({BROADCAST_LIMIT_KEY: 10_000})
    assert Lookup(spark.range(100), ["id"]).is_small
    assert not Lookup(
        spark.range(2).withColumn("note", F.repeat(F.lit("x"), 6000)), ["id"]
    ).is_small


def test_large_lookup_spreads_hot_keys_across_partitions(facts, table, as_if_large):
    joined = Lookup(table, ["key"]).join(facts, "left_semi")
    partition_sizes = Counter(rows(joined.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < NUM_ROWS / 5


def test_unrestricted_filters_with_high_fanout_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({ROWS_PER_TASK_KEY: 500})
    filters = make_df(
        spark, SAVED_FILTERS_SCHEMA, [(i, None, None, None, None) for i in range(200)]
    )
    source = appointments(
        spark, [make_appointment(kind=f"type {i}") for i in range(100)]
    )
    partition_sizes = Counter(
        rows(selected_counts(filters, source, [TYPE]).select(F.spark_partition_id()))
    )
    assert (
        partition_sizes.total() == 200 * 100
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


def test_filter_by_ids_skips_row_groups_between_outlier_and_recent_ids(spark, tmp_path):
    path = tmp_path / "ordered.parquet"
    pq.write_table(pa.table({"id": range(30_000)}), path, row_group_size=10_000)
    # Corrupt the middle row group so that any attempt to read it fails.
    middle_chunk = pq.read_metadata(path).row_group(1).column(0)
    with path.open("r+b") as file:
        file.seek(middle_chunk.dictionary_page_offset)
        file.write(b"\xff" * middle_chunk.total_compressed_size)
    ids_df = spark.range(20_000, 30_000, 2).union(spark.range(7, 8))
    assert collect_multiset(
        filter_by_ids(spark.read.parquet(str(path)), ids_df)
    ) == collect_multiset(ids_df)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(facts, as_if_large, by):
    order = [F.desc(F.col("id") % 7), "id"]
    window = Window.partitionBy(*by).orderBy(*order)
    assert collect_multiset(with_row_number(facts, order, by)) == collect_multiset(
        facts.withColumn("position", F.row_number().over(window))
    )
    totals = with_running_total(facts, "total", F.col("id"), order, by)
    assert collect_multiset(totals) == collect_multiset(
        facts.withColumn("total", F.sum("id").over(window))
    )


def test_resolves_long_chains_and_excludes_cycles(spark):
    long_chain = [
        make_event(i, i, replaces=i - 1, outcome="Rescheduled" if i < 300 else None)
        for i in range(1, 301)
    ]
    star = [
        make_event(i, i, replaces=1000 if i > 1000 else None, outcome=str(i))
        for i in range(1000, 1200)
    ]
    cycle = [
        make_event(2000, 2000, replaces=2001),
        make_event(2001, 2001, replaces=2000),
        make_event(2002, 2002, replaces=2001),
    ]
    chains = resolve_reschedule_chains(
        events(spark, *long_chain, *star, *cycle, make_event(3000, 3000, replaces=3000))
    )
    assert sorted(rows(chains)) == [
        (1, 300, 299, 300, None),
        (1000, 200, 1, 1199, "1199"),
    ]
