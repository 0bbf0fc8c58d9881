"""Find near-duplicate embeddings with a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Small groups of trees share their upper levels (the trunk). Vectors are shuffled only by branch, a node at the bottom of
a trunk, and the task that processes a branch routes its vectors through the remaining levels of those trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.components import label_local_components
from slotlens.llm.links import Copies, cluster_candidates
from slotlens.llm.vectors import to_padded_matrix, l2_normalize_rows
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize

_ROWS_PER_MEDIAN = 32
_MIN_DEPTH = 2
_LEAF_BITS = 44
_ROWS_PER_PRODUCT = 512
_TREES_PER_TRUNK = 3
# Target maximum size of the quantized vectors in one branch.
_BRANCH_BYTES = 32 << 20
# Leaves larger than this multiple of the target leaf size are not compared within a single task.
_OVERFULL = 8
_CODED = "id long, vector_hash long, fingerprint binary, bytes long, code binary"


@dataclass(frozen=True)
class SpillForest:
    """Spill forest configuration. The forest is fitted on at most `sample_size` vectors, then used to index all of them.

    Tree depth targets about `leaf_size` vectors per leaf, after spilling. A vector is routed to both sides of a split
    if it lies within `spill` times the threshold distance of it. Beyond `min_trees`, trees are added until a fraction
    `recall` of the sampled vectors share a leaf with a synthetic neighbor placed exactly at the threshold.
    """

    leaf_size: int = 1024
    spill: float = 0.25
    min_trees: int = 8
    recall: float = 0.99
    sample_size: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class _SpillTree:
    """A tree with one random direction per level and one split per node. Unfitted levels reuse an ancestor's split."""

    directions: np.ndarray
    cuts: list[np.ndarray]
    margin: float
    trunk_levels: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        directions: np.ndarray,
        margin: float,
        trunk_levels: int,
    ) -> _SpillTree:
        depth = len(directions)
        if len(sample) < _ROWS_PER_MEDIAN:
            return cls(directions, [np.zeros(1)] * depth, margin, trunk_levels)
        cuts, nodes = [], [sample @ directions.T]
        for level in range(depth):
            cuts.append(np.array([np.median(node[:, level]) for node in nodes]))
            if len(nodes[-1]) >= 2 * _ROWS_PER_MEDIAN:
                nodes = [
                    child
                    for node in nodes
                    for child in np.array_split(node[np.argsort(node[:, level])], 2)
                ]
        return cls(directions, cuts, margin, trunk_levels)

    def branches(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors through the trunk and return all (row, branch) assignments."""
        return self._descend(unit_vectors, 0, range(self.trunk_levels))

    def leaves(
        self, unit_vectors: np.ndarray, branch: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors from the root, or from `branch` if given, and return all (row, leaf) assignments."""
        return self._descend(
            unit_vectors,
            branch or 0,
            range(0 if branch is None else self.trunk_levels, len(self.cuts)),
        )

    def _descend(
        self, unit_vectors: np.ndarray, node: int, levels: range
    ) -> tuple[np.ndarray, np.ndarray]:
        projections = unit_vectors @ self.directions.T.astype(unit_vectors.dtype)
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), node)
        for level in levels:
            split_offsets = (
                projections[rows, level]
                - self.cuts[level][nodes * len(self.cuts[level]) >> level]
            )
            go_left = split_offsets <= self.margin
            go_right = split_offsets >= -self.margin
            rows = np.append(rows[go_left], rows[go_right])
            nodes = np.append(2 * nodes[go_left], 2 * nodes[go_right] + 1)
        return rows, nodes


@dataclass(frozen=True)
class _CosineSimilarity:
    """Cosine similarity, with angle as the metric. A group's center is the mean of its highest-degree vector's neighbors."""

    threshold: float
    width: int

    def links(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = l2_normalize_rows(to_padded_matrix(payloads, self.width))
        return unit_vectors[left] @ unit_vectors[right].T >= self.threshold

    def center(self, payloads: pa.Array) -> bytes:
        unit_vectors = l2_normalize_rows(to_padded_matrix(payloads, self.width))
        adjacency = unit_vectors @ unit_vectors.T >= self.threshold
        return l2_normalize_rows(
            unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(
                axis=0, keepdims=True
            )
        ).tobytes()

    def is_core(self, payloads: pa.Array, center: bytes) -> np.ndarray:
        half_angle_cosine = math.cos(math.acos(self.threshold) / 2)
        return (
            l2_normalize_rows(to_padded_matrix(payloads, self.width))
            @ np.frombuffer(center)
            > half_angle_cosine + 1e-9
        )


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    forest: SpillForest = SpillForest(),
    block_items: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Returns one row per id: `n_links` (number of direct neighbors), `component_id` (smallest id in the connected
    component) and `kept` (true for that smallest id). There are no false positives; a pair above the threshold is
    missed only if it shares no leaf. Candidates are verified in blocks of about `block_items`.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked. Shorter vectors
    are zero-padded. Rows with a null id are dropped, rows with a duplicate id count once, other columns are ignored,
    and an empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < forest.recall < 1:
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vectors = embeddings.select(
        F.col(id_col).cast("long"), F.xxhash64(vector_col), vector_col
    )
    vectors = vectors.toDF("id", "vector_hash", "vector")
    exact_duplicates = Copies(vectors.mapInArrow(_quantize_vectors, _CODED))
    count, width = exact_duplicates.items.agg(
        F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(1))
    ).first()
    items = exact_duplicates.items.select("item", "code")
    sample = (
        items.orderBy(F.xxhash64("item", F.lit(forest.seed)))
        .limit(forest.sample_size)
        .toArrow()
    )
    trees = _build_forest(
        _decode_vectors(sample["code"], width), count, threshold, forest
    )
    clusters = cluster_candidates(
        exact_duplicates,
        _find_candidate_groups(
            items, trees, width, threshold, _OVERFULL * forest.leaf_size
        ),
        vectors.toDF("item", "vector_hash", "payload"),
        _CosineSimilarity(threshold, width),
        block_items,
    )
    return clusters.select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.expr("id = class_id").alias("kept"),
    )


def _quantize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each vector's fingerprint (null if the vector cannot be linked) and its int8-quantized `code`."""
    for batch in batches:
        vectors = batch["vector"].fill_null([])
        lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
        matrix = to_padded_matrix(vectors, lengths.max(initial=1))
        matrix[~np.isfinite(matrix).all(axis=1)] = 0
        max_abs = np.abs(matrix).max(axis=1)
        quantized = np.rint(
            matrix / np.where(max_abs > 0, max_abs, 1)[:, None] * 127
        ).astype(np.int8)
        fingerprints = [
            xxhash.xxh3_128_digest(row[:length]) for row, length in zip(matrix, lengths)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "vector_hash": batch["vector_hash"],
                "fingerprint": pa.array(fingerprints, pa.binary(), mask=max_abs == 0),
                "bytes": 8 * lengths,
                "code": pa.array(
                    [row[:length].tobytes() for row, length in zip(quantized, lengths)],
                    pa.binary(),
                ),
            }
        )


def _decode_vectors(
    codes: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    padded = b"".join(
        code.ljust(width, b"\0") for code in codes.to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(padded, np.int8).reshape(-1, width).astype(dtype)


def _build_forest(
    sample: np.ndarray, count: int, threshold: float, forest: SpillForest
) -> list[_SpillTree]:
    rng = np.random.default_rng(forest.seed)
    unit_vectors = l2_normalize_rows(sample)
    # Drop near duplicates from the sample. Otherwise a large cluster would dominate every median and spill at every level.
    vectors_f32 = unit_vectors.astype(np.float32)
    unit_vectors = unit_vectors[
        ~np.triu(vectors_f32 @ vectors_f32.T >= threshold, 1).any(axis=0)
    ]

    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    synthetic_neighbors = (
        threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    )

    # Projections are standard normal, so the normal CDF at the margin is the fraction of vectors routed to each child.
    margin = forest.spill * math.sqrt(2 - 2 * threshold)
    child_fraction = (1 + math.erf(margin / math.sqrt(2))) / 2
    depth = max(
        _MIN_DEPTH,
        math.ceil(math.log(forest.leaf_size / max(count, 1), child_fraction)),
    )
    levels_per_task = math.floor(
        math.log(
            min(forest.leaf_size * unit_vectors.shape[1] / _BRANCH_BYTES, 1),
            child_fraction,
        )
    )
    trunk_levels = max(_MIN_DEPTH, depth // 2, depth - levels_per_task)
    trees = []
    recalled = np.zeros(len(unit_vectors), bool)
    while (
        len(trees) < forest.min_trees
        or len(trees) % _TREES_PER_TRUNK
        or recalled.sum() < forest.recall * len(recalled)
    ):
        directions = rng.standard_normal((depth, unit_vectors.shape[1]))
        if len(trees) % _TREES_PER_TRUNK:
            directions[:trunk_levels] = trees[-1].directions[:trunk_levels]
        trees.append(_SpillTree.grow(unit_vectors, directions, margin, trunk_levels))
        row_leaf_keys = (
            rows << _LEAF_BITS | leaves
            for rows, leaves in map(
                trees[-1].leaves, (unit_vectors, synthetic_neighbors)
            )
        )
        recalled[np.intersect1d(*row_leaf_keys) >> _LEAF_BITS] = True
    return trees


def _find_candidate_groups(
    items: DataFrame, trees: list[_SpillTree], width: int, threshold: float, most: int
) -> DataFrame:
    """Group candidate near duplicates by comparing their quantized codes, allowing for quantization error.

    A large cluster of near duplicates skews its branches and leaves. Skewed branches are repartitioned by leaf, and a
    leaf with more than `most` items is emitted as a single group without pairwise comparison.
    """

    def route_to_branches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, _ = _normalize_codes(batch["code"], width)
            for tree_index in range(0, len(trees), _TREES_PER_TRUNK):
                rows, branches = trees[tree_index].branches(unit_vectors)
                yield batch.take(rows).append_column(
                    "branch", pa.array(tree_index << _LEAF_BITS | branches)
                )

    def count_items_per_branch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for routed in route_to_branches(batches):
            yield pa.record_batch(
                routed["branch"].value_counts().flatten(), ["branch", "count"]
            )

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for branch in batch["branch"].unique():
                branch_batch = batch.filter(
                    pc.equal(batch["branch"], branch)
                ).drop_columns("branch")
                for rows, leaves in _assign_leaves(
                    trees,
                    branch.as_py(),
                    _normalize_codes(branch_batch["code"], width)[0],
                ):
                    yield branch_batch.take(rows).append_column(
                        "leaf", pa.array(leaves)
                    )

    def cluster_leaf(leaf: pa.Table) -> pa.Table:
        return _to_group_table(
            [
                _cluster_close_items(
                    leaf["item"].to_numpy(),
                    *_normalize_codes(leaf["code"], width),
                    threshold,
                )
            ]
        )

    def cluster_branch(branch: pa.Table) -> pa.Table:
        item, (unit_vectors, norms), groups = (
            branch["item"].to_numpy(),
            _normalize_codes(branch["code"], width),
            [],
        )
        for rows, leaves in _assign_leaves(
            trees, branch["branch"][0].as_py(), unit_vectors
        ):
            order = np.argsort(leaves)
            for leaf_rows in np.split(
                rows[order], np.flatnonzero(np.diff(leaves[order])) + 1
            ):
                leaf_group = np.stack(
                    [np.full(len(leaf_rows), item[leaf_rows].min()), item[leaf_rows]]
                )
                groups.append(
                    leaf_group
                    if len(leaf_rows) > most
                    else _cluster_close_items(
                        item[leaf_rows],
                        unit_vectors[leaf_rows],
                        norms[leaf_rows],
                        threshold,
                    )
                )
        return _to_group_table(groups)

    branch_sizes = (
        items.mapInArrow(count_items_per_branch, "branch long, count long")
        .groupBy("branch")
        .agg(F.sum("count").alias("n"))
    )
    leaves_per_branch = 2 ** (len(trees[0].cuts) - trees[0].trunk_levels)
    max_branch_size = min(
        most * leaves_per_branch, max(2 * _BRANCH_BYTES // width, most)
    )
    skewed_branches = Lookup(
        branch_sizes.filter(F.col("n") > max_branch_size), ["branch"]
    )
    routed = items.mapInArrow(route_to_branches, "item long, code binary, branch long")
    group_schema = "group long, item long"
    candidates = (
        skewed_branches.join(routed, "left_anti")
        .groupBy("branch")
        .applyInArrow(cluster_branch, group_schema)
    )
    if not skewed_branches.metrics["rows"]:
        return candidates.distinct()

    leaf_items = skewed_branches.join(routed, "left_semi").mapInArrow(
        route_to_leaves, "item long, code binary, leaf long"
    )
    leaf_items = materialize(leaf_items, as_table=True)
    skewed_leaves = Lookup(
        leaf_items.groupBy("leaf").count().filter(F.col("count") > most), ["leaf"]
    )
    candidates = candidates.union(
        skewed_leaves.join(leaf_items, "left_anti")
        .groupBy("leaf")
        .applyInArrow(cluster_leaf, group_schema)
    )
    return candidates.distinct().union(
        skewed_leaves.join(leaf_items, "left_semi").select(F.xxhash64("leaf"), "item")
    )


def _normalize_codes(
    codes: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the codes and return them as unit vectors, along with their original L2 norms."""
    vectors = _decode_vectors(codes, width, np.float32)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= norms[:, None]
    return vectors, norms


def _assign_leaves(
    trees: list[_SpillTree], branch: int, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    first_tree_index, node = divmod(branch, 1 << _LEAF_BITS)
    for tree_index in range(first_tree_index, first_tree_index + _TREES_PER_TRUNK):
        rows, leaves = trees[tree_index].leaves(unit_vectors, node)
        yield rows, tree_index << _LEAF_BITS | leaves


def _cluster_close_items(
    item: np.ndarray, unit_vectors: np.ndarray, norms: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x N array of (smallest item id in the connected component, item id), excluding singletons."""
    order = np.argsort(item)
    item, unit_vectors, labels = item[order], unit_vectors[order], np.arange(len(item))
    # Quantization changes each component by at most 0.5, which bounds a vector's angular error.
    max_angle_error = math.asin(
        min(1, math.sqrt(unit_vectors.shape[1]) / 2 / norms.min())
    )
    relaxed_threshold = (
        math.cos(min(math.pi, math.acos(threshold) + 2 * max_angle_error)) - 1e-4
    )
    for start in range(0, len(unit_vectors), _ROWS_PER_PRODUCT):
        is_close = (
            unit_vectors[start : start + _ROWS_PER_PRODUCT] @ unit_vectors[start:].T
            >= relaxed_threshold
        )
        rows, columns = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
        labels = label_local_components(
            len(labels), labels[start + rows], labels[start + columns]
        )[labels]
    return np.stack([item[labels], item])[:, np.bincount(labels)[labels] > 1]


def _to_group_table(groups: list[np.ndarray]) -> pa.Table:
    return pa.table(list(np.hstack(groups)), ["group", "item"])
