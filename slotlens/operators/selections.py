"""Compute the dashboard panels for all saved filters in one batch.

Evaluating every filter against every appointment would require a cross join. Instead, both sides get a common join key
of center, type and channel, with null as a wildcard. Filters are exploded into their keys, counts are rolled up to
every key, and the two are equi-joined. Rolling up a type or channel that a panel also groups by only duplicates the
counts, so unless the counts are small, that dimension is left out of the key and applied as a post-join filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.functions.numbers import round_half_even, percent
from slotlens.operators.counts import MEASURES, as_counts, bands_of, tally
from slotlens.operators.findings import FINDING_KEYS, findings
from slotlens.operators.joins import Lookup
from slotlens.operators.matrix import riskiest_cell
from slotlens.operators.rates import (
    chart_notices,
    kpi_columns,
    rate_by,
    rate_trend,
    add_trend_annotations,
)
from slotlens.operators.workload import workload_effect
from slotlens.schema import BAND, BUCKET_ORD, CENTER, CHANNEL, DIMENSIONS, RATE, TYPE
from slotlens.scratch import materialize_with_metrics

FILTER_ID = "filter_id"

_FILTER_LIST_COLUMNS = {
    CENTER: "service_centers",
    TYPE: "appointment_types",
    CHANNEL: "channels",
}
_KEYS = {dimension: f"chosen_{dimension}" for dimension in DIMENSIONS}
_CENTER_CHUNK = "center_piece"
_CENTERS_PER_CHUNK = 100
# Worst-case groups per task, as a multiple of `rows_per_task`, if every filter matches all rows. Most match far fewer.
_MAX_TASK_LOAD = 40


class _ShuffledLookup(Lookup):
    """A lookup that is never broadcast, regardless of its size."""

    is_small = False


def _add_up(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def _explode_filter_keys(
    filters: DataFrame, key_dims: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return one row per filter and join key over `key_dims`, keeping the list columns of the other dimensions.

    A filter's keys match disjoint sets of appointments. An empty list for any key dimension yields no rows.
    """
    wildcard = F.array(F.lit(None).cast("string"))
    key_values = {
        name: F.coalesce(
            F.array_distinct(F.array_compact(_FILTER_LIST_COLUMNS[name])), wildcard
        )
        for name in key_dims
    }
    centers = filters.select(
        "*", F.posexplode(key_values.pop(CENTER)).alias("index", _KEYS[CENTER])
    )
    # Filters are small but expensive to process, so repartition before exploding further and chunk long center lists.
    chunk_id = F.floor(F.col("index") / _CENTERS_PER_CHUNK)
    keys = centers.withColumn(_CENTER_CHUNK, chunk_id).repartition(
        num_partitions, FILTER_ID, _CENTER_CHUNK
    )
    for dimension, values in key_values.items():
        keys = keys.withColumn(_KEYS[dimension], F.explode(values))
    return keys.select(
        FILTER_ID,
        _CENTER_CHUNK,
        *(
            _KEYS[name] if name in key_dims else _FILTER_LIST_COLUMNS[name]
            for name in DIMENSIONS
        ),
    )


def _counts_by_key(
    counts: DataFrame,
    key_dims: Sequence[str],
    group_cols: Sequence[str],
    measures: Sequence[str],
    may_broadcast: bool,
) -> Lookup:
    """Roll up the counts to every join key, grouped by `group_cols`. Null values match only the wildcard.

    The `groups` metric is the row count for a filter that matches everything, which is an upper bound for any filter.
    """
    keys = [_KEYS[dimension] for dimension in key_dims]
    for dimension, key in zip(key_dims, keys):
        counts = counts.withColumn(
            key, F.explode(F.array_distinct(F.array(dimension, F.lit(None))))
        )
    lookup_cls = Lookup if may_broadcast else _ShuffledLookup
    return lookup_cls(
        _add_up(counts, [*keys, *group_cols], measures),
        keys,
        groups=F.count_if(F.coalesce(*keys).isNull()),
    )


def _task_count(filters: DataFrame, max_groups: int) -> int:
    """Return a task count that bounds per-task memory for any number of filters with up to `max_groups` groups each."""
    spark = filters.sparkSession
    filters_per_task = math.ceil(
        _MAX_TASK_LOAD * settings.rows_per_task(spark) / max(max_groups, 1)
    )
    return max(
        settings.get_shuffle_partitions(spark),
        math.ceil(filters.count() / filters_per_task),
    )


def selected_counts(
    filters: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = ("n", "cancelled_n"),
    may_broadcast: bool = True,
) -> DataFrame:
    """Return partial counts of the rows of `df` matching each filter, to be aggregated by `filter_id` and `group_cols`.

    `measures` can be any additive count columns. Unless the counts are small, the result is partitioned by filter to
    keep per-task memory low in the final aggregation.
    """
    cells = _add_up(
        as_counts(df), list(dict.fromkeys([*DIMENSIONS, *group_cols])), measures
    )
    post_join_dims = [
        dimension for dimension in (TYPE, CHANNEL) if dimension in group_cols
    ]
    if post_join_dims:
        cells, metrics = materialize_with_metrics(cells, rows=F.count("*"))
        if metrics["rows"] <= settings.rows_per_task(df.sparkSession):
            post_join_dims = []
    key_dims = [
        dimension for dimension in DIMENSIONS if dimension not in post_join_dims
    ]
    counts = _counts_by_key(cells, key_dims, group_cols, measures, may_broadcast)
    # Extra measures make rows wider, so scale the group count accordingly.
    num_partitions = _task_count(
        filters, counts.metrics["groups"] * math.ceil(len(measures) / len(MEASURES))
    )
    matches = counts.join(_explode_filter_keys(filters, key_dims, num_partitions))
    for dimension in post_join_dims:
        matches = matches.filter(
            F.isnull(_FILTER_LIST_COLUMNS[dimension])
            | F.array_contains(_FILTER_LIST_COLUMNS[dimension], F.col(dimension))
        )
    matches = matches.select(FILTER_ID, _CENTER_CHUNK, *group_cols, *measures)
    if counts.is_small and num_partitions == settings.get_shuffle_partitions(
        df.sparkSession
    ):
        return matches.drop(_CENTER_CHUNK)
    if not counts.is_small:
        # The shuffle join partitions by join key. Without a repartition, every task would hold most filters' groups.
        matches = matches.repartition(num_partitions, FILTER_ID, _CENTER_CHUNK)
    chunk_counts = _add_up(matches, [FILTER_ID, _CENTER_CHUNK, *group_cols], measures)
    return chunk_counts.drop(_CENTER_CHUNK).repartition(num_partitions, FILTER_ID)


def _selected_band_sizes(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Return `selected_counts` by band, without the cancellation counts.

    Bands are pivoted to columns for the join, so each center, type and channel is shuffled once instead of once per
    band. The counts grow with the number of centers, so they are not broadcast.
    """
    counts = as_counts(df)
    band = F.coalesce(BAND, F.lit(0))
    band_cols = {
        f"n_in_band_{i}": F.when(band == i, F.col("n"))
        for i in range(len(bands_of(counts).labels) + 1)
    }
    filter_counts = selected_counts(
        filters,
        counts.withColumns(band_cols),
        measures=list(band_cols),
        may_broadcast=False,
    )
    return (
        filter_counts.select(
            FILTER_ID, F.posexplode(F.array(*band_cols)).alias(BAND, "n")
        )
        .filter(F.col("n").isNotNull())
        .withColumns(
            {
                BAND: F.nullif(F.col(BAND), F.lit(0)),
                "cancelled_n": F.lit(None).cast("long"),
            }
        )
    )


def selection_kpis(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Compute the KPIs for each filter, including filters that match no rows."""
    counts = selected_counts(filters, df, measures=MEASURES)
    all_filter_counts = counts.unionByName(
        filters.select(FILTER_ID), allowMissingColumns=True
    )
    return (
        tally(all_filter_counts, FILTER_ID)
        .withColumns({**kpi_columns(), "is_empty": F.col("n").isNull()})
        .select(
            FILTER_ID,
            "total_appointments",
            "is_empty",
            RATE,
            "severity",
            "avg_utilization_pct",
        )
    )


def selection_riskiest_cells(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Return the highest-risk matrix cell for each filter with at least one cell."""
    return riskiest_cell(
        selected_counts(filters, df, [TYPE, BUCKET_ORD]), by=[FILTER_ID]
    )


def selection_workload_effects(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Check whether cancellations rise with workload for each filter with at least one utilization bucket."""
    return workload_effect(selected_counts(filters, df, [BUCKET_ORD]), by=[FILTER_ID])


def selection_channel_rates(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Compute count, share and cancellation rate per filter and channel, flagging the worst and best channels."""
    channel_rates = rate_by(selected_counts(filters, df, [CHANNEL]), FILTER_ID, CHANNEL)
    filter_window = Window.partitionBy(FILTER_ID)
    sort_key = F.struct(-F.col(RATE), CHANNEL)
    return channel_rates.select(
        FILTER_ID,
        CHANNEL,
        "n",
        round_half_even(percent("n", F.sum("n").over(filter_window))).alias(
            "share_pct"
        ),
        RATE,
        (sort_key == F.min(sort_key).over(filter_window)).alias("is_worst"),
        (sort_key == F.max(sort_key).over(filter_window)).alias("is_best"),
    )


def selection_trends(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Compute each filter's annotated rate trend over the utilization bands that meet the minimum sample size."""
    return add_trend_annotations(
        rate_trend(selected_counts(filters, df, [BAND]), by=[FILTER_ID]), by=[FILTER_ID]
    )


def selection_notices(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Return a notice for each filter that matches no rows, or too few to plot the trend."""
    counts = _selected_band_sizes(filters, df)
    return chart_notices(
        counts.unionByName(filters.select(FILTER_ID), allowMissingColumns=True),
        by=[FILTER_ID],
    )


def selection_findings(filters: DataFrame, df: DataFrame) -> DataFrame:
    """Generate the eleven text findings for each filter with at least one matrix cell."""
    return findings(
        selected_counts(filters, df, FINDING_KEYS, MEASURES), by=[FILTER_ID]
    )
