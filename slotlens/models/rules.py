"""Interpretable risk rules from the leaves of a small decision tree on utilization, type and channel.

Spark evaluates splits over all values. Within a leaf, types and channels are each sorted by cancellation rate, an
ordering known to contain the optimal categorical split (Breiman et al., 1984). Every candidate split is then scored
from running totals, and only the best one is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slotlens.operators.counts import MIN_BUCKET_N, all_not_null, tally
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import with_running_totals
from slotlens.schema import CHANNEL, TYPE, UTILIZATION
from slotlens.scratch import materialize, materialize_with_metrics

_COUNT_COLUMNS = ("n", "cancelled_n")


@dataclass(frozen=True)
class _Leaf:
    n: int
    cancelled_n: int
    low: float = 0.0
    high: float = 100.0

    def parts(self, split: Row) -> tuple[_Leaf, _Leaf]:
        left = replace(self, n=split.left_n, cancelled_n=split.left_cancelled_n)
        right = replace(
            self, n=self.n - left.n, cancelled_n=self.cancelled_n - left.cancelled_n
        )
        return (
            (replace(left, high=split.rank), replace(right, low=split.rank))
            if split.axis == "point"
            else (left, right)
        )


def fit_risk_rules(
    appointments: DataFrame, max_rules: int = 8, min_n: int = MIN_BUCKET_N
) -> DataFrame:
    """Return up to `max_rules` rules, highest risk first, that partition appointments with a type, channel and bucket.

    Each rule is a utilization range (`low`, `high`] with integer bounds plus lists of types and channels, and covers at
    least `min_n` appointments. The tree grows best-first, taking the split of any leaf that reduces Gini impurity most.
    """
    utilization = F.col(UTILIZATION)
    valid_df = appointments.filter(
        all_not_null(TYPE, CHANNEL) & (utilization > 0) & (utilization <= 100)
    )
    cells = tally(
        valid_df, TYPE, CHANNEL, F.ceil(utilization).cast("string").alias("point")
    )
    cells, totals = materialize_with_metrics(
        cells.select(F.lit(0).alias("leaf"), TYPE, CHANNEL, "point", *_COUNT_COLUMNS),
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in _COUNT_COLUMNS},
    )

    leaves = [_Leaf(**totals)]
    while len(leaves) < max_rules:
        splits = _candidate_splits(cells)
        best_split = _find_best_split(splits, leaves, min_n)
        if best_split is None:
            break
        cells = _apply_split(len(leaves), cells, splits, best_split)
        leaves[best_split.leaf], right = leaves[best_split.leaf].parts(best_split)
        leaves.append(right)

    leaf_ids_by_risk = sorted(
        range(len(leaves)),
        key=lambda leaf_id: -leaves[leaf_id].cancelled_n / max(leaves[leaf_id].n, 1),
    )
    rule_no = (
        F.array_position(F.lit(leaf_ids_by_risk), F.col("leaf"))
        .cast("int")
        .alias("rule_no")
    )
    return (
        cells.groupBy(
            rule_no,
            *(_leaf_attribute(leaves, name).alias(name) for name in ("low", "high")),
        )
        .agg(
            F.sort_array(F.collect_set(TYPE)).alias("appointment_types"),
            F.sort_array(F.collect_set(CHANNEL)).alias("channels"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .orderBy("rule_no")
    )


def _leaf_attribute(leaves: list[_Leaf], name: str) -> Column:
    return F.lit([float(getattr(leaf, name)) for leaf in leaves])[F.col("leaf")]


def _candidate_splits(cells: DataFrame) -> DataFrame:
    """Return one row per leaf, feature (`axis`) and value, with the left child's counts for a split after that value."""
    unpivoted_df = cells.unpivot(
        ["leaf", *_COUNT_COLUMNS], ["point", TYPE, CHANNEL], "axis", "value"
    )
    value_counts = tally(unpivoted_df, "leaf", "axis", "value")
    sort_key = F.when(
        F.col("axis") == "point", F.col("value").cast("double")
    ).otherwise(F.col("cancelled_n") / F.col("n"))
    weights = {f"left_{name}": F.col(name) for name in _COUNT_COLUMNS}
    return with_running_totals(
        value_counts.withColumn("rank", sort_key),
        weights,
        ["rank", "value"],
        by=["leaf", "axis"],
    )


def _find_best_split(splits: DataFrame, leaves: list[_Leaf], min_n: int) -> Row | None:
    n, cancelled_n = (_leaf_attribute(leaves, name) for name in _COUNT_COLUMNS)
    left_n = F.col("left_n")
    right_n = n - F.col("left_n")
    gain = F.try_divide(
        (F.col("left_cancelled_n") * n - cancelled_n * left_n) ** 2,
        n * left_n * right_n,
    )
    valid_splits = splits.filter((F.least(left_n, right_n) >= min_n) & (gain > 0))
    return valid_splits.orderBy(F.desc(gain), "leaf", "axis", "left_n").first()


def _apply_split(
    new_leaf_id: int, cells: DataFrame, splits: DataFrame, split: Row
) -> DataFrame:
    """Reassign the cells on the right side of `split` to `new_leaf_id`."""
    in_leaf = F.col("leaf") == split.leaf
    if split.axis == "point":
        is_right = in_leaf & (F.col("point").cast("double") > split.rank)
        return cells.withColumn(
            "leaf", F.when(is_right, new_leaf_id).otherwise(F.col("leaf"))
        )
    right_values = splits.filter(
        in_leaf & (F.col("axis") == split.axis) & (F.col("left_n") > split.left_n)
    )
    reassignments = Lookup(
        right_values.select(
            "leaf", F.col("value").alias(split.axis), F.lit(new_leaf_id).alias("to")
        ),
        ["leaf", split.axis],
    )
    return materialize(
        reassignments.join(cells, "left")
        .withColumn("leaf", F.coalesce("to", "leaf"))
        .drop("to")
    )
