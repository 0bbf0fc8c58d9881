"""The part of a language model that grows with the corpus: weights and counts of all words outside the head vocabulary.

Tail words are hash-partitioned into shards, one table row each, and their parameters stay in that table. Tokens are
shuffled instead: each is sent to its word's shard with its context word ids, from which the shard recomputes the
network's hidden state.

Within a shard, words of similar frequency are grouped into clusters. A cluster's probability is proportional to its
count, and the hidden state predicts the word within it. Words too rare to get weights use only their unigram count.
Weights cannot learn much from a few examples, so a shard also stores the windows that repeat in the corpus and
interpolates them using absolute discounting. The discount is one full occurrence, so a masked token's own window does
not leak into its prediction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.window_network import NetworkShape
from slotlens.llm.word_counts import (
    WORD_ID_DTYPE,
    OOV_ID,
    FrequentVocabulary,
    TokenStream,
    find_indices,
)
from slotlens.llm.word_network import (
    HierarchicalSoftmax,
    WordNetwork,
    WordTree,
    make_minibatches,
)
from slotlens.llm.words import BATCH_BYTES, split_batches_by_bytes

UNSEEN_COUNT = 0.5

_SHARD_TOKENS = 1 << 19
_FAMILY_WORDS = 32
# Each shard returns its scores as one packed record per block of rows.
_BLOCK_ROWS = 2048
_SUM = np.dtype([("place", np.uint16), ("log", np.float64)])
_MIX = np.int64(-0x61C8864680B583EB)


class Shard(NamedTuple):
    """One shard's `words`, sorted by descending `counts`, with its softmax weights and repeated-window statistics.

    `forks` holds the hierarchical softmax weights of the frequent words. `repeats` is the count of each of the
    `windows` minus one. For each of their `contexts`, `totals` is the number of occurrences around this shard's words
    and `kinds` is the number of distinct such words.
    """

    words: np.ndarray
    counts: np.ndarray
    forks: np.ndarray
    windows: np.ndarray
    repeats: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class TailWordModel:
    """Trains and applies the shards. `network` returns a task-local copy of the network trained on the `head` words."""

    head: FrequentVocabulary
    shape: NetworkShape
    network: Callable[[], WordNetwork]

    def train(
        self, corpus: DataFrame, min_count: int, epochs: int, rate: float
    ) -> DataFrame:
        """Fit the shards and return one row per `shard`, with the fields of `Shard` as array columns."""

        def fit(packed_tokens: pa.Table) -> pa.Table:
            shard = _fit_shard(
                self._unpack(packed_tokens), self.network(), min_count, epochs, rate
            )
            arrays = {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in shard._asdict().items()
            }
            return pa.table({"shard": packed_tokens["shard"][:1], **arrays})

        fields = (
            f"{name} array<{'float' if name == 'forks' else 'long'}>"
            for name in Shard._fields
        )
        grouped = self._parcels(corpus.withColumn("row", F.lit(0))).groupBy("shard")
        return grouped.applyInArrow(fit, ", ".join(["shard long", *fields]))

    def log_probabilities(self, corpus: DataFrame, shards: DataFrame) -> DataFrame:
        """Return `tail_log` per `row` with tail words: the sum of their log probabilities among all tail words."""

        def score(packed_tokens: pa.Table, shard_table: pa.Table) -> pa.Table:
            tokens = self._unpack(packed_tokens)
            shard = Shard(
                *(
                    shard_table[name].combine_chunks().flatten().to_numpy()
                    for name in Shard._fields
                )
            )
            log_probs = _predict_log_counts(tokens, shard, self.network()) - math.log(
                self.head.counts[OOV_ID] + UNSEEN_COUNT
            )
            return _pack_block_sums(tokens["row"], log_probs)

        cogrouped = (
            self._parcels(corpus).groupBy("shard").cogroup(shards.groupBy("shard"))
        )
        scored_df = cogrouped.applyInArrow(score, "block long, sums binary")
        return scored_df.groupBy("block").applyInArrow(
            _add_up, "row long, tail_log double"
        )

    @property
    def _token(self) -> np.dtype:
        return np.dtype(
            [
                ("word", np.int64),
                ("row", np.int64),
                ("context", WORD_ID_DTYPE, 2 * self.shape.reach),
            ]
        )

    def _parcels(self, corpus: DataFrame) -> DataFrame:
        """Return one row per batch and `shard`, with its `tokens` transposed into byte planes and compressed."""
        num_shards = max(math.ceil(self.head.counts[OOV_ID] / _SHARD_TOKENS), 1)

        def partition_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compress = zstandard.ZstdCompressor(level=1).compress
            for batch in split_batches_by_bytes(batches, BATCH_BYTES // 2, "numbers"):
                stream = TokenStream.of(
                    batch["numbers"], len(self.head.counts), self.shape.reach
                )
                word_hashes = np.frombuffer(
                    b"".join(batch["tail"].to_pylist()), np.int64
                )
                order = np.argsort(word_hashes)
                tail_idx = np.flatnonzero(stream.numbers[stream.places] == OOV_ID)[
                    order
                ]
                tokens = np.empty(len(tail_idx), self._token)
                tokens["word"], tokens["row"] = (
                    word_hashes[order],
                    batch["row"].to_numpy()[stream.owners[tail_idx]],
                )
                tokens["context"] = stream.numbers.take(
                    stream.places[tail_idx] + self.shape.window[:, None]
                ).T
                shard_ids = ((tokens["word"] >> 32) + (1 << 31)) * num_shards >> 32
                bounds = np.append(
                    np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids)
                )
                byte_planes = tokens.view(np.uint8).reshape(-1, tokens.itemsize).T
                packed = [
                    compress(np.ascontiguousarray(byte_planes[:, start:end]))
                    for start, end in pairwise(bounds)
                ]
                yield pa.record_batch(
                    {
                        "shard": shard_ids[bounds[:-1]],
                        "tokens": pa.array(packed, pa.binary()),
                    }
                )

        return corpus.select("row", "numbers", "tail").mapInArrow(
            partition_tokens, "shard long, tokens binary"
        )

    def _unpack(self, packed_tokens: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self._token.itemsize
        chunks = [
            b"",
            *(decompress(payload.as_buffer()) for payload in packed_tokens["tokens"]),
        ]
        byte_planes = np.hstack(
            [
                np.frombuffer(chunk, np.uint8).reshape(record_size, -1)
                for chunk in chunks
            ]
        )
        return byte_planes.T.ravel().view(self._token)


def _hash_contexts_and_windows(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each token's context and of its window (the context plus the word)."""
    context_hashes = np.zeros(len(tokens), np.int64)
    for word_ids in tokens["context"].T:
        context_hashes = (context_hashes + word_ids) * _MIX
    return context_hashes, context_hashes ^ tokens["word"]


def _build_word_tree(counts: np.ndarray) -> WordTree:
    return WordTree.balanced(counts, max(math.ceil(len(counts) / _FAMILY_WORDS), 1))


def _fit_shard(
    tokens: np.ndarray, network: WordNetwork, min_count: int, epochs: int, rate: float
) -> Shard:
    # Sorting by window hash gives a pseudo-random order that is independent of the input order.
    tokens = tokens.take(np.argsort(_hash_contexts_and_windows(tokens)[1]))
    words, counts = np.unique(tokens["word"], return_counts=True)
    order = np.argsort(-counts, kind="stable")
    words, counts = words[order], counts[order]

    frequent_counts = counts[counts >= min_count]
    word_ids = find_indices(words, tokens["word"])
    tree = _build_word_tree(frequent_counts)
    examples = np.flatnonzero(word_ids < len(frequent_counts))
    softmax = HierarchicalSoftmax(
        tree, tree.initial_forks(frequent_counts, network.shape)
    )
    for epoch in range(epochs):
        for batch in make_minibatches(examples, epoch):
            _, state = network.read(tokens.take(batch)["context"])
            softmax.learn(word_ids[batch], state, rate)

    contexts, windows = _hash_contexts_and_windows(tokens)
    starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    contexts, windows, freqs = (
        contexts[starts],
        windows[starts],
        np.diff(starts, append=len(windows)),
    )
    repeated_contexts = np.unique(contexts[freqs > 1])
    bins = find_indices(repeated_contexts, contexts) + 1
    totals, distinct_counts = (
        np.bincount(bins, weights, len(repeated_contexts) + 1)[1:].astype(np.int64)
        for weights in (freqs, None)
    )
    return Shard(
        words,
        counts,
        softmax.values.ravel(),
        windows[freqs > 1],
        freqs[freqs > 1] - 1,
        repeated_contexts,
        totals,
        distinct_counts,
    )


def _predict_log_counts(
    tokens: np.ndarray, shard: Shard, network: WordNetwork
) -> np.ndarray:
    """Return the log of the share of the shard's total count assigned to each token's word, given its context."""
    word_ids = find_indices(shard.words, tokens["word"])
    weights = shard.forks.reshape(-1, network.shape.hidden + 1)
    log_counts = np.log(np.append(shard.counts, UNSEEN_COUNT))[word_ids]
    frequent_counts = shard.counts[: len(weights)]
    softmax = HierarchicalSoftmax(_build_word_tree(frequent_counts), weights)
    cluster_ids = softmax.tree.symbol[:-1]
    cluster_log_counts = np.log(np.bincount(cluster_ids, frequent_counts)[cluster_ids])
    for batch in make_minibatches(
        np.flatnonzero((word_ids >= 0) & (word_ids < len(frequent_counts)))
    ):
        _, state = network.read(tokens.take(batch)["context"])
        log_counts[batch] = cluster_log_counts[
            word_ids[batch]
        ] + softmax.log_probabilities(word_ids[batch], state)

    contexts, windows = _hash_contexts_and_windows(tokens)
    context_idx = find_indices(shard.contexts, contexts)
    matched = context_idx >= 0
    context_idx = context_idx[context_idx >= 0]
    scaled_repeats = np.append(shard.repeats, 0)[
        find_indices(shard.windows, windows[matched])
    ] * shard.counts.sum(dtype=np.float64)
    log_counts[matched] = np.log(
        (scaled_repeats + shard.kinds[context_idx] * np.exp(log_counts[matched]))
        / shard.totals[context_idx]
    )
    return log_counts


def _pack_block_sums(rows: np.ndarray, log_probs: np.ndarray) -> pa.Table:
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    sums = np.empty(len(unique_rows), _SUM)
    sums["place"], sums["log"] = unique_rows % _BLOCK_ROWS, np.bincount(
        inverse, log_probs
    )
    blocks, starts = np.unique(unique_rows // _BLOCK_ROWS, return_index=True)
    packed = [chunk.tobytes() for chunk in np.split(sums, starts)[1:]]
    return pa.table({"block": blocks, "sums": pa.array(packed, pa.binary())})


def _add_up(block: pa.Table) -> pa.Table:
    sums = np.frombuffer(b"".join(block["sums"].to_pylist()), _SUM)
    offsets = np.flatnonzero(np.bincount(sums["place"]))
    rows = block["block"][0].as_py() * _BLOCK_ROWS + offsets
    return pa.table(
        {"row": rows, "tail_log": np.bincount(sums["place"], sums["log"])[offsets]}
    )
