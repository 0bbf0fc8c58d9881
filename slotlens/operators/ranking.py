"""Row numbers, running totals and top-row selection that avoid sorting a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.scratch import materialize, materialize_with_metrics, is_small_data_mode


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery. This rescans `df`, so materialize it first."""
    return df.agg(aggregate).scalar()


def is_first(df: DataFrame, *sort_keys: Column | str) -> Column:
    """Flag the first row of `df` in ascending order of `sort_keys`, which together must be unique."""
    composite_key = F.struct(*sort_keys)
    return composite_key == overall(df, F.min(composite_key))


def rank_with_group_aggregates(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Rank the rows of small, bounded groups, such as one row per bucket, and add the group's `aggregates` to each.

    `place` is the 1-based position in ascending order of `sort_keys`. Each group is collected into one array, which
    avoids both a second scan and a range shuffle.
    """
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*sort_keys), F.struct(*df.columns).alias("row"))
        )
    )
    return (
        df.groupBy(*by)
        .agg(
            sorted_rows["row"].alias("rows"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(F.posexplode("rows").alias("index", "row"), *aggregates)
        .select("row.*", (F.col("index") + 1).alias("place"), *aggregates)
    )


def first_row(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row in `order_by` order, overall or per group. Each task emits only its local first rows."""
    if not by:
        return df.orderBy(*order_by).limit(1)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def with_running_totals(
    df: DataFrame,
    weights: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `weights` with its cumulative sum within the group, including the current row.

    Unless the input is small, it is range-partitioned into partitions of similar size, regardless of group skew.
    Each partition is summed independently and then offset by the group's total from earlier partitions.
    """

    def running_sums(*keys: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(weight).over(window) for name, weight in weights.items()}

    # Use a single struct as the group key, so it is never null and exists even when `by` is empty.
    keyed = df.withColumn("_group", F.struct(F.lit(0), *by))
    is_small = is_small_data_mode()
    if not is_small:
        keyed, metrics = materialize_with_metrics(keyed, rows=F.count("*"))
        is_small = metrics["rows"] <= settings.rows_per_task(df.sparkSession)
    if is_small:
        return keyed.withColumns(running_sums("_group")).drop("_group")

    # Range bounds are sampled, so materialize to ensure that every later read sees the same partitioning.
    partitioned = materialize(
        keyed.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["_range", "_group"]
    # Only a partition's first group can continue from an earlier one, so there is at most one offset per partition.
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in weights)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *partition_keys,
            F.when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
                "_carried"
            ),
        )
        .filter(F.col("_carried").isNotNull())
    )
    totals = {
        name: local_sum + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, local_sum in running_sums(*partition_keys).items()
    }
    return (
        partitioned.join(F.broadcast(offsets), partition_keys, "left")
        .withColumns(totals)
        .drop(*partition_keys, "_carried")
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    return with_running_totals(df, {name: weight}, order_by, by)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number in `order_by` order, overall or within each group."""
    return with_running_total(df, name, F.lit(1), order_by, by)
