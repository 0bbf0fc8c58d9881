"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.llm.links import Copies, cluster_candidates
from slotlens.llm.words import (
    TokenizedTexts,
    split_batches_by_bytes,
    hash_strings,
    select_id_and_text,
    limit_arrow_batches,
)
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize

# Odd multipliers for Fibonacci hashing: 2^64 and 2^32 divided by the golden ratio.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B9)
# A batch's shingles are scanned once per hash function, so they should fit in the CPU cache.
_MINHASH_BATCH_BYTES = 512 << 10
_SHINGLES_PER_MATMUL = 1024


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. Each text has a path of up to `depth` one-byte MinHash values in each of `trees` tries.

    `recall` is the minimum probability of finding a pair whose similarity equals the threshold. A node with more than
    `crowd` texts is considered skewed and is used only if the target recall requires it; `spare_trees` is the headroom
    reserved for avoiding such nodes. Only as many MinHash values are computed as are useful at the given threshold.
    """

    trees: int = 36
    depth: int = 10
    recall: float = 0.9999
    crowd: int = 32
    spare_trees: int = 4
    seed: int = 0

    def evidence(self, threshold: float, prefix_len: int) -> float:
        """Return -log P(a pair at the threshold differs within the prefix), which is additive across trees."""
        return -math.log(max(1 - threshold**prefix_len, 1e-300))

    @property
    def needed_evidence(self) -> float:
        return -math.log1p(-self.recall)

    def shortest_prefix(self, threshold: float) -> int:
        """Return the shortest prefix length ever needed: the longest that meets the recall without the spare trees."""
        for prefix_len in range(self.depth, 0, -1):
            if (self.trees - self.spare_trees) * self.evidence(
                threshold, prefix_len
            ) >= self.needed_evidence:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {threshold}"
        )

    def required_lengths(self, threshold: float) -> list[int]:
        """Return the longest per-tree prefix lengths that together still meet the target recall."""
        lengths = [self.shortest_prefix(threshold)] * self.trees
        while lengths[-1] < self.depth:
            next_lengths = [lengths[-1] + 1, *lengths[:-1]]
            if (
                sum(self.evidence(threshold, length) for length in next_lengths)
                < self.needed_evidence
            ):
                break
            lengths = next_lengths
        return lengths


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Jaccard similarity of shingle sets.

    Jaccard distance (1 - similarity) is a metric. The center of a group of texts is the set of shingles that occur in
    a majority of them.
    """

    threshold: float
    width: int

    def links(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            _compute_similarities(
                _build_shingle_sets(payloads, self.width), left, right
            )
            >= self.threshold
        )

    def center(self, payloads: pa.Array) -> bytes:
        shingles, doc_freq = np.unique(
            np.concatenate(_build_shingle_sets(payloads, self.width)),
            return_counts=True,
        )
        return shingles[2 * doc_freq > len(payloads)].tobytes()

    def is_core(self, payloads: pa.Array, center: bytes) -> np.ndarray:
        sets = [
            np.frombuffer(center, np.uint64),
            *_build_shingle_sets(payloads, self.width),
        ]
        return (
            _compute_similarities(sets, np.arange(1), np.arange(1, len(sets)))[0]
            > (1 + self.threshold) / 2 + 1e-9
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    block_items: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per id with `n_links` (the number of directly linked documents), `class_id` (the smallest id in the
    connected component) and `kept` (whether the document has that id). Every link is verified against the full texts,
    in blocks of about `block_items`. The threshold is inclusive.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a single
    shingle. Null, empty and blank texts are never linked. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < forest.trees <= 256:
        raise ValueError(
            "the threshold must lie in (0, 1] and the trees must number from 1 to 256"
        )
    min_prefix = forest.shortest_prefix(threshold)
    forest = replace(forest, depth=max(forest.required_lengths(threshold)))
    limit_arrow_batches(docs.sparkSession)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    signatures = texts.mapInArrow(
        lambda batches: _compute_signatures(batches, shingle_words, forest),
        "id long, text_hash long, fingerprint binary, bytes long, paths binary",
    )
    copies = Copies(signatures)
    payloads = texts.select(
        F.col("id").alias("item"), "text_hash", F.col("text").alias("payload")
    )
    similarity = _JaccardSimilarity(threshold, shingle_words)
    nodes = _match_trie_nodes(
        _find_shared_prefix_paths(copies.items, forest, min_prefix),
        forest,
        threshold,
        min_prefix,
    )
    candidates = _split_skewed_nodes(
        nodes, forest.crowd, copies.items, payloads, similarity
    )
    clusters = cluster_candidates(copies, candidates, payloads, similarity, block_items)
    return clusters.select(
        F.col("id").alias(id_col),
        "n_links",
        "class_id",
        F.expr("id = class_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Remove the rows of `docs` whose id `jaccard_join` marks as not `kept`, preserving all columns."""
    duplicates = (
        jaccard_join(docs, id_col=id_col, **options)
        .filter(~F.col("kept"))
        .select(F.col(id_col).alias("id"))
    )
    keyed_rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    )
    return Lookup(duplicates, ["id"]).join(keyed_rows, "left_anti").select("row.*")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    tokens = TokenizedTexts.split(texts, lowercase=True)
    token_hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    sets = []
    for start, end in pairwise(tokens.offsets.tolist()):
        num_shingles = max(end - start - shingle_words + 1, min(end - start, 1))
        shingles = np.zeros(num_shingles, np.uint64)
        for offset in range(start, min(start + shingle_words, end)):
            shingles *= _MIX_64
            shingles += token_hashes[offset : offset + num_shingles]
        shingles.sort()
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle set fingerprint and MinHash paths. Each path is prefixed with its tree index."""
    rng = np.random.default_rng(forest.seed)
    multipliers = (
        rng.integers(1 << 32, size=forest.trees * forest.depth, dtype=np.uint32) | 1
    )
    for batch in split_batches_by_bytes(batches, _MINHASH_BATCH_BYTES):
        sets = _build_shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(shingles)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, mult, out=permuted), starts)
            for mult in multipliers
        ]
        paths = np.zeros((len(sets), forest.trees, 1 + forest.depth), np.uint8)
        paths[:, :, 0] = np.arange(forest.trees)
        paths[sizes > 0, :, 1:] = (np.array(minhashes).T * _MIX_32 >> 24).reshape(
            -1, forest.trees, forest.depth
        )
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "bytes": 8 * sizes,
                "paths": pa.array([row.tobytes() for row in paths], pa.binary()),
            }
        )


def _find_shared_prefix_paths(
    items: DataFrame, forest: LshForest, min_prefix: int
) -> DataFrame:
    """Range-partition and sort paths to distribute the tries, then prune those with no shared `min_prefix` prefix."""
    path_len = 1 + forest.depth

    def prune_unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].cast(pa.binary(path_len))
            path_bytes = np.frombuffer(
                paths.buffers()[1],
                np.uint8,
                len(paths) * path_len,
                paths.offset * path_len,
            )
            prefixes = path_bytes.reshape(-1, path_len)[:, : 1 + min_prefix]
            matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            # Always keep the first and last paths, since each may match a path in an adjacent batch.
            yield batch.filter(
                np.append(True, matches_next) | np.append(matches_next, True)
            )

    sorted_paths = (
        items.select(
            "item", "paths", F.explode(F.lit(list(range(forest.trees)))).alias("tree")
        )
        .select(
            F.substring("paths", F.col("tree") * path_len + 1, F.lit(path_len)).alias(
                "path"
            ),
            "item",
        )
        .repartitionByRange("path", "item")
        .sortWithinPartitions("path")
    )
    return materialize(
        sorted_paths.mapInArrow(prune_unmatched, "path binary, item long"),
        as_table=True,
    )


def _match_trie_nodes(
    paths: DataFrame, forest: LshForest, threshold: float, min_prefix: int
) -> DataFrame:
    """Assign each `item` to trie nodes, identified by `group`, by truncating its paths.

    Paths are truncated to `min_prefix` unless the resulting node is skewed, for example by boilerplate that many
    different texts share. In that case the tree's required length is used instead. These lengths are data-independent,
    so two items that agree up to one of them always share a node, and the recall guarantee holds for every pair
    regardless of which nodes are skewed.
    """

    def hash_prefix(prefix_len: Column) -> Column:
        return F.xxhash64(F.substring("path", F.lit(1), prefix_len + 1))

    nodes = paths.withColumn("group", hash_prefix(F.lit(min_prefix)))
    skewed = Lookup(
        nodes.groupBy("group").count().filter(F.col("count") > forest.crowd), ["group"]
    )
    if not skewed.metrics["rows"]:
        return nodes.select("group", "item")

    tree = F.conv(F.hex(F.substring("path", 1, 1)), 16, 10).cast("int")
    prefix_len = F.when(F.col("count").isNull(), min_prefix).otherwise(
        F.lit(forest.required_lengths(threshold))[tree]
    )
    return skewed.join(nodes, "left").select(
        hash_prefix(prefix_len).alias("group"), "item"
    )


def _split_skewed_nodes(
    nodes: DataFrame,
    max_node_size: int,
    items: DataFrame,
    payloads: DataFrame,
    similarity: _JaccardSimilarity,
) -> DataFrame:
    """Replace the skewed `nodes` that the target recall requires with groups of only the items that could match.

    No prefix is long enough to separate texts dominated by the same template, but their non-template shingles do.
    Such texts also collide by chance in many small nodes, so every node that contains one of them is replaced.
    """
    skewed = Lookup(
        nodes.groupBy("group")
        .count()
        .filter(F.col("count") > max_node_size)
        .select("group"),
        ["group"],
    )
    if not skewed.metrics["rows"]:
        return nodes
    nodes = materialize(nodes, as_table=True)
    skewed_items = skewed.join(nodes, "left_semi").select("item").distinct()
    affected = Lookup(
        nodes.join(skewed_items, "item").select("group").distinct(), ["group"]
    )
    members = affected.join(nodes, "left_semi").select("item").distinct()
    texts = Lookup(
        items.select("item", "text_hash").join(members, "item"), ["item", "text_hash"]
    ).join(payloads)
    return affected.join(nodes, "left_anti").union(
        _group_by_rarest_shingles(texts.dropDuplicates(["item"]), similarity)
    )


def _group_by_rarest_shingles(
    texts: DataFrame, similarity: _JaccardSimilarity
) -> DataFrame:
    """Emit a `group` for each of an `item`'s rarest shingles that also occurs in another item.

    This is prefix filtering (Chaudhuri et al., 2006). The threshold limits how many of a text's shingles a match can
    lack. If that limit is n, the rarest shingle the two texts share is among the text's n + 1 rarest, and likewise for
    the match. Shingles that occur in exactly the same items form a single group.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column="payload"):
            sets = pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in _build_shingle_sets(
                        batch["payload"], similarity.width
                    )
                ]
            )
            yield pa.record_batch({"item": batch["item"], "shingles": sets})

    sets = materialize(
        texts.mapInArrow(extract_shingles, "item long, shingles array<long>"),
        as_table=True,
    )
    postings = sets.select(
        "item", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    doc_freq = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("item")).alias("group")
    )
    shared_shingles = Lookup(
        doc_freq.filter(F.col("holders") > 1), ["shingle"], as_table=True
    )
    freq_desc_window = Window.partitionBy("item").orderBy(F.desc("holders"), "group")
    return (
        shared_shingles.join(postings)
        .groupBy("item", "size", "holders", "group")
        .count()
        .withColumn("left_to_share", F.sum("count").over(freq_desc_window))
        .filter(F.col("left_to_share") / F.col("size") >= similarity.threshold)
        .select("group", "item")
    )


def _compute_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix of the sets at `left` and `right`. Self-pair entries are not valid."""
    sizes = np.array([len(shingles) for shingles in sets])
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    _, first_idx, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), True, True, True
    )
    shared_idx = np.flatnonzero(doc_freq[shingle_ids] > 1)
    # Sort by first occurrence, so that adjacent shingles mostly belong to the same few sets.
    shared_idx = shared_idx[np.argsort(first_idx[shingle_ids[shared_idx]])]
    set_idx = set_idx[shared_idx]
    col_idx = np.cumsum(np.diff(shingle_ids[shared_idx], prepend=-1) != 0) - 1

    intersections = np.zeros((len(left), len(right)))
    starts = np.flatnonzero(np.diff(col_idx // _SHINGLES_PER_MATMUL, prepend=-1))
    for start, end in pairwise([*starts, len(col_idx)]):
        incidence = np.zeros((len(sets), _SHINGLES_PER_MATMUL), bool)
        incidence[set_idx[start:end], col_idx[start:end] % _SHINGLES_PER_MATMUL] = True
        in_block = incidence.any(axis=1)
        left_mask = in_block[left]
        right_mask = in_block[right]
        product = (
            incidence[left[left_mask]].astype(np.float32)
            @ incidence[right[right_mask]].astype(np.float32).T
        )
        intersections[np.ix_(left_mask, right_mask)] += product
    return intersections / (sizes[left, None] + sizes[right] - intersections)
