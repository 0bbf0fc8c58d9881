"""Equi-joins that handle key skew on the larger side and skip data they do not need to read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from slotlens import settings
from slotlens.scratch import materialize, materialize_with_metrics

# Only the most frequent keys are salted. Any other key produces under 1/100,000 of the rows and is joined unsalted.
_MAX_SKEWED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 48
# Lookup ids are summarized as at most about _MAX_STRETCHES intervals, then merged into _MAX_RANGES or fewer scan ranges.
_MAX_STRETCHES, _MAX_RANGES = 4096, 64
_ID_RANGE_SHIFTS = range(0, 64, 4)


class Lookup:
    """The smaller side of an equi-join, materialized once along with its size metrics.

    If it fits the broadcast limit it is broadcast, and the larger side is never shuffled. Otherwise skewed keys are
    salted and only their lookup rows are replicated. The join is null-safe: null keys match each other. Aggregates
    passed as `metrics` are evaluated during the same pass and can be read from `self.metrics`.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        as_table: bool = False,
        **metrics: Column,
    ):
        self.keys = list(keys)
        self.table, self.metrics = materialize_with_metrics(
            table,
            as_table,
            rows=F.count("*"),
            bytes=F.coalesce(F.sum(_estimate_row_bytes(table)), F.lit(0)),
            **metrics,
        )

    @property
    def is_small(self) -> bool:
        return self.metrics["bytes"] <= settings.broadcast_limit(
            self.table.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` (inner, left, left_semi or left_anti) on the keys. Key columns appear once in the result."""
        table = self.table.withColumnsRenamed(
            {key: f"_lookup_{key}" for key in self.keys}
        )
        conditions = [
            F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in self.keys
        ]
        if self.is_small:
            joined = facts.join(F.broadcast(table), conditions, how)
        else:
            joined = self._join_in_pieces(facts, table, conditions, how)
        return joined.drop(*(f"_lookup_{key}" for key in self.keys))

    def _join_in_pieces(
        self, facts: DataFrame, table: DataFrame, conditions: list[Column], how: str
    ) -> DataFrame:
        skewed_keys = self._frequent_keys(facts, repeats_facts=how in ("inner", "left"))

        def with_salt_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
            return (
                hashed.join(F.broadcast(skewed_keys), "_key_hash", "left")
                .fillna({"_pieces": 1})
                .drop("_key_hash")
            )

        # Use a deterministic salt so that a retried task sends each row to the same partition. Hashing the partition
        # id as well spreads out identical rows.
        hashable_cols = [
            name
            for name, data_type in facts.dtypes
            if not re.search(r"\bmap<|\bvariant\b", data_type)
        ]
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col("_pieces")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        left = with_salt_count(facts, self.keys).select(
            *facts.columns, salt.alias("_piece")
        )
        right = with_salt_count(table, [f"_lookup_{key}" for key in self.keys]).select(
            *table.columns, all_salts.alias("_lookup_piece")
        )
        salt_condition = F.col("_piece") == F.col("_lookup_piece")
        return left.join(right.hint("merge"), [*conditions, salt_condition], how).drop(
            "_piece", "_lookup_piece"
        )

    def _frequent_keys(self, facts: DataFrame, repeats_facts: bool) -> DataFrame:
        """Return the hash and salt count of each skewed key: two bigints each, so at most 1.6 MB to broadcast.

        Skew is measured by a key's join output size: its fact rows times its lookup rows.
        """
        rows_per_salt = settings.rows_per_task(facts.sparkSession)
        max_salts = 4 * settings.get_shuffle_partitions(facts.sparkSession)
        key_hash = F.xxhash64(*self.keys).alias("_key_hash")
        keys = facts.select(key_hash, F.lit(True).alias("is_fact"))
        if repeats_facts:
            keys = keys.union(self.table.select(key_hash, F.lit(False)))
        output_rows = F.count_if("is_fact").cast("double") * F.greatest(
            F.count_if(~F.col("is_fact")), F.lit(1)
        )
        return materialize(
            keys.groupBy("_key_hash")
            .agg(output_rows.alias("made"))
            .filter(F.col("made") > rows_per_salt)
            .orderBy(F.desc("made"), "_key_hash")
            .limit(_MAX_SKEWED_KEYS)
            .select(
                "_key_hash",
                F.least(F.ceil(F.col("made") / rows_per_salt), F.lit(max_salts)).alias(
                    "_pieces"
                ),
            )
        )


class IdLookup(Lookup):
    """A lookup keyed on one integer id, which can also prune a scan with id range predicates."""

    def __init__(self, table: DataFrame, name: str):
        bucket_counts = F.array(
            *(
                F.approx_count_distinct(F.shiftright(name, shift), 0.2)
                for shift in _ID_RANGE_SHIFTS
            )
        )
        super().__init__(table, [name], sizes=bucket_counts)

    def near(self, df: DataFrame) -> DataFrame:
        """Filter `df` to a few ranges that cover the lookup ids and exclude the widest gaps between them.

        The range predicates are pushed down to the scan, so a table sorted by id is read only around the lookup ids,
        even if those include both the oldest and the newest.
        """
        [name] = self.keys
        shift = next(
            shift
            for shift, size in zip(_ID_RANGE_SHIFTS, self.metrics["sizes"])
            if size <= _MAX_STRETCHES
        )
        intervals = sorted(
            self.table.groupBy(F.shiftright(name, shift))
            .agg(F.min(name), F.max(name))
            .collect()
        )
        if not intervals:
            return df.limit(0)
        gaps = sorted(
            ((left[2], right[1]) for left, right in pairwise(intervals)),
            key=lambda gap: gap[0] - gap[1],
        )
        skipped_gaps = sorted(
            gap for gap in gaps[: _MAX_RANGES - 1] if gap[1] - gap[0] > 1
        )
        bounds = [
            intervals[0][1],
            *(bound for gap in skipped_gaps for bound in gap),
            intervals[-1][2],
        ]
        predicates = (
            f"`{name}` >= {low} AND `{name}` <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
        return df.filter(" OR ".join(predicates))


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join `df` to `ids`, which has one integer column that is also in `df`. The scan is pruned by id range."""
    [name] = ids.columns
    id_lookup = IdLookup(ids, name)
    return id_lookup.join(id_lookup.near(df), "left_semi")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed slot per column plus the length of each variable-width value."""
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
