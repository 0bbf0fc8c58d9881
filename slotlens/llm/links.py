"""Verify candidate groups and compute link counts and clusters without materializing all pairs.

Rows with identical content are deduplicated into one item. Candidate items are grouped into subclusters (`family`),
which are split into blocks of bounded size. An item is compared with a block in a tile (a pair of blocks) if it shares
a candidate group with that block's subcluster. A pair is compared in at most one tile, however many groups it shares,
so each tile can count its own links and emit one row per item.

A large subcluster is first compared with its own center. By the triangle inequality, items within half the distance
threshold of the center are all linked to each other, so links within this core are counted without pairwise comparison.
This keeps the cost linear for a huge group of near-duplicates; only non-core items are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.components import connected_components, label_local_components
from slotlens.llm.words import split_batches_by_bytes
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize

BLOCK_BYTES = 8 << 20


class Similarity(Protocol):
    def links(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking which payloads at indices `left` are linked to those at `right`."""

    def center(self, payloads: pa.Array) -> bytes:
        """Return a representative point that is close to many of the payloads."""

    def is_core(self, payloads: pa.Array, center: bytes) -> np.ndarray:
        """Return a mask of the payloads close enough to the center that any two of them must be linked."""


class Copies:
    """Deduplicate rows of `id`, `fingerprint`, `bytes` (the payload size) and any other columns by fingerprint.

    `rows` has one row per id; for duplicate ids, the row with the smallest fingerprint is kept. `items` has one row
    per fingerprint, with `item` (its smallest id), `copies` (its row count) and that row's other columns. Rows with a
    null id are dropped, and rows with a null fingerprint belong to no item.
    """

    def __init__(self, rows: DataFrame):
        other_cols = [
            name for name in rows.columns if name not in ("id", "fingerprint")
        ]
        first_row = F.min(F.struct("fingerprint", *other_cols)).alias("first")
        self.rows = materialize(
            rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(first_row)
            .select("id", "first.*"),
            as_table=True,
        )
        self.items = materialize(
            self.rows.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(F.col("id").alias("item"), *other_cols)).alias("first"),
            )
            .select("fingerprint", "copies", "first.*"),
            as_table=True,
        )


def cluster_candidates(
    copies: Copies,
    candidates: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    block_items: int,
) -> DataFrame:
    """Return one row per `id` with `n_links` (other rows directly linked to it) and `class_id` (smallest reachable id).

    `candidates` has `group` and `item`; every link between two items of a group is found. `payloads` has the `payload`
    that `similarity` compares, plus `item` and any other columns of `copies.items` needed as join keys.
    """
    candidates = materialize(candidates, as_table=True)
    followers = _assign_leaders(candidates, copies.items, payloads)
    members = _assign_subclusters(
        _flag_core_items(followers, similarity, block_items), block_items
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity)

    tiles = _tiles(candidates, members, followers).groupBy("low", "high")
    core_links = members.table.filter("is_core").selectExpr(
        "item", "first_item", "family_copies - copies"
    )
    links = materialize(
        tiles.applyInArrow(verify, "item long, root long, links long").union(
            core_links
        ),
        as_table=True,
    )
    components = connected_components(
        links.select(F.col("item").alias("left"), F.col("root").alias("right"))
    )
    clusters = (
        copies.items.join(
            links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
        )
        .join(components.withColumnRenamed("node", "item"), "item", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "item").alias("class_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return (
        Lookup(clusters, ["fingerprint"])
        .join(copies.rows.select("id", "fingerprint"), "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_id", "id").alias("class_id"),
        )
    )


def _assign_leaders(
    candidates: DataFrame, items: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the items that have candidates, with their payload and `leader`, the minimum item hash in their groups."""
    group_leaders = (
        candidates.groupBy("group")
        .agg(F.min(F.xxhash64("item")).alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    join_keys = [name for name in payloads.columns if name != "payload"]
    leaders = (
        Lookup(group_leaders, ["group"])
        .join(candidates)
        .groupBy("item")
        .agg(F.min("leader").alias("leader"))
    )
    item_lookup = Lookup(
        leaders.join(items.select(*join_keys, "copies", "bytes"), "item"), join_keys
    )
    return materialize(
        item_lookup.join(payloads).dropDuplicates(["item"]), as_table=True
    )


def _block_count(block_items: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / block_items, F.sum("bytes") / BLOCK_BYTES)
    ).alias("blocks")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("item"), F.col("blocks"))


def _flag_core_items(
    followers: DataFrame, similarity: Similarity, block_items: int
) -> DataFrame:
    """Add `is_core`. When a leader's followers span several blocks, their center is computed from the first block."""
    large = Lookup(
        followers.groupBy("leader")
        .agg(_block_count(block_items))
        .filter(F.col("blocks") > 1),
        ["leader"],
    )
    if not large.metrics["rows"]:
        return followers.withColumn("is_core", F.lit(False))

    def find_center(block: pa.Table) -> pa.Table:
        center = similarity.center(block.sort_by("item")["payload"].combine_chunks())
        return pa.table({"leader": block["leader"][:1], "center": [center]})

    def filter_core_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BLOCK_BYTES, "bytes"):
            for leader in batch["leader"].unique():
                group = batch.filter(pc.equal(batch["leader"], leader))
                yield group.select(["item"]).filter(
                    similarity.is_core(group["payload"], group["center"][0].as_py())
                )

    first_blocks = large.join(followers).filter(_block_id() == 0).groupBy("leader")
    centers = Lookup(
        first_blocks.applyInArrow(find_center, "leader long, center binary"), ["leader"]
    )
    core_items = (
        centers.join(followers)
        .mapInArrow(filter_core_items, "item long")
        .withColumn("is_core", F.lit(True))
    )
    return materialize(
        followers.drop("payload")
        .join(core_items, "item", "left")
        .fillna({"is_core": False})
    )


def _assign_subclusters(followers: DataFrame, block_items: int) -> Lookup:
    """Assign each item a subcluster (`family`), a leader's core or non-core followers, and add its statistics."""
    members = followers.select(
        "item",
        "copies",
        "bytes",
        "is_core",
        F.xxhash64("leader", "is_core").alias("family"),
    )
    subcluster_stats = members.groupBy("family").agg(
        _block_count(block_items),
        F.sum("copies").alias("family_copies"),
        F.min("item").alias("first_item"),
    )
    return Lookup(
        Lookup(subcluster_stats, ["family"]).join(members).drop("bytes"), ["item"]
    )


def _tiles(candidates: DataFrame, members: Lookup, followers: DataFrame) -> DataFrame:
    """Replicate each item once per block it must be compared with. A tile is keyed by its `low` and `high` block."""
    assigned = members.join(candidates)
    subcluster = F.struct("family", "blocks")
    neighbors = F.array_distinct(F.flatten(F.collect_set("families")))
    comparisons = (
        Lookup(
            assigned.groupBy("group").agg(F.collect_set(subcluster).alias("families")),
            ["group"],
        )
        .join(assigned)
        .groupBy("item", "family", "blocks", "is_core")
        .agg(
            F.filter(
                neighbors,
                lambda x: ~F.col("is_core") | (x["family"] != F.col("family")),
            ).alias("others")
        )
        .filter(F.size("others") > 0)
    )
    block = F.xxhash64("family", _block_id())
    other_block = F.xxhash64("other.family", "number")
    return (
        comparisons.join(followers, "item")
        .withColumn("other", F.explode("others"))
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .select(
            "item",
            "copies",
            "payload",
            block,
            F.least(block, other_block),
            F.greatest(block, other_block),
        )
        .toDF("item", "copies", "payload", "block", "low", "high")
    )


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return, for each linked item in the tile, its number of linked rows and its local component's smallest item."""
    tile = tile.sort_by("item")
    item, copies, block, low, high = (
        tile[name].to_numpy() for name in ("item", "copies", "block", "low", "high")
    )
    low_indices = np.flatnonzero(block == low)
    high_indices = np.flatnonzero(block == high)
    matches = similarity.links(
        tile["payload"].combine_chunks(), low_indices, high_indices
    )
    rows, columns = np.nonzero(np.triu(matches, 1) if low[0] == high[0] else matches)
    left = low_indices[rows]
    right = high_indices[columns]
    link_counts = np.bincount(left, copies[right], len(item)) + np.bincount(
        right, copies[left], len(item)
    )
    root = item[label_local_components(len(item), left, right)]
    return pa.table(
        {"item": item, "root": root, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
