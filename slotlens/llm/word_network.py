"""Extend the window network to a vocabulary of any size with a hierarchical softmax (Morin and Bengio, 2005)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from slotlens.llm.window_network import NetworkShape, WindowNetwork

# Learning rate multipliers. Adagrad's step size decays as a row is updated, so it starts larger than Adam's.
_EMBEDDING_PACE, _FORK_PACE = 10, 3
# Avoid a power of two, which would map all matrix rows to the same CPU cache sets and cause conflict misses.
EXAMPLES_PER_STEP = 4000


def make_minibatches(
    examples: np.ndarray, seed: int | None = None, size: int = EXAMPLES_PER_STEP
) -> list[np.ndarray]:
    """Split `examples` into contiguous minibatches or, given a `seed`, strided minibatches in random order."""
    num_batches = math.ceil(len(examples) / size)
    if seed is None:
        return [examples[i * size : (i + 1) * size] for i in range(num_batches)]
    return [
        examples[start::num_batches]
        for start in np.random.default_rng(seed).permutation(num_batches)
    ]


class Weights(NamedTuple):
    """The `shared` weights, plus one row per word in `embeddings` and in `forks` (a tree node's weights, then bias)."""

    shared: np.ndarray
    embeddings: np.ndarray
    forks: np.ndarray


class TreePaths(NamedTuple):
    """The internal nodes on the paths of a batch of words, listed level by level from the leaves up.

    `rows` holds each node's weight row, and `turns` holds the branch taken there (0 or 1). `order` holds the word
    indices by descending path length, so level `k` covers the first `widths[k]` of them.
    """

    order: np.ndarray
    widths: list[int]
    rows: np.ndarray
    turns: np.ndarray

    def spread(self, word_values: np.ndarray) -> np.ndarray:
        """Expand one column per word into one column per node on its path."""
        ordered = word_values.take(self.order, axis=-1)
        return np.concatenate([ordered[..., :width] for width in self.widths], axis=-1)

    def gather(self, node_values: np.ndarray, num_words: int) -> np.ndarray:
        """Sum the node columns along each word's path, returning one column per word."""
        sums = np.zeros((len(node_values), len(self.order) + 1), node_values.dtype)
        start = 0
        for width in self.widths:
            sums[:, :width] += node_values[:, start : start + width]
            start += width
        column_idx = np.full(num_words, len(self.order))
        column_idx[self.order] = np.arange(len(self.order))
        return sums.take(column_idx, axis=1)


@dataclass(frozen=True)
class WordTree:
    """Maps each word to a `symbol` and a `leaf` in the binary tree over words `edges[symbol]:edges[symbol + 1]`.

    The root is node 1. Node `k` has children `2k` and `2k + 1`, and its weights are in row `edges[symbol] + k`.
    The id after the last word id is the padding id used at text boundaries.
    """

    symbol: np.ndarray
    leaf: np.ndarray
    edges: np.ndarray

    @classmethod
    def balanced(cls, counts: np.ndarray, num_symbols: int) -> WordTree:
        """Split the descending `counts` into symbols of roughly equal total, so frequent words get short paths."""
        cum_counts = np.append(0, np.cumsum(counts))
        bounds = [0]
        for remaining in range(num_symbols, 1, -1):
            start = bounds[-1]
            end = (
                np.searchsorted(
                    cum_counts,
                    cum_counts[start]
                    + (cum_counts[-1] - cum_counts[start]) / remaining,
                    "right",
                )
                - 1
            )
            bounds.append(min(max(end, start + 1), len(counts)))
        bounds = np.array([*bounds, len(counts)])
        sizes = np.diff(bounds)
        symbol = np.repeat(
            np.arange(num_symbols + 1, dtype=np.min_scalar_type(num_symbols)),
            np.append(sizes, 1),
        )
        return cls(
            symbol,
            (np.arange(len(counts)) + np.repeat(sizes - bounds[:-1], sizes)).astype(
                np.int32
            ),
            bounds,
        )

    def paths(self, word_ids: np.ndarray) -> TreePaths:
        leaves = self.leaf.take(word_ids)
        depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        widths = np.cumsum(np.bincount(depths, minlength=2)[:0:-1])[::-1].tolist()
        order = np.argsort(-depths, kind="stable")[: widths[0]]
        leaves, tree_offsets = leaves.take(order), self.edges.take(
            self.symbol.take(word_ids.take(order))
        )
        children = np.concatenate(
            [leaves[:width] >> level for level, width in enumerate(widths)]
        )
        rows = np.concatenate([tree_offsets[:width] for width in widths]) + (
            children >> 1
        )
        return TreePaths(order, widths, rows, (children & 1).astype(np.float32))

    def initial_weights(
        self, counts: np.ndarray, shape: NetworkShape, seed: int
    ) -> Weights:
        """Return initial weights that predict the unigram distribution of `counts` for any context."""
        shared = shape.initial_weights(
            np.bincount(self.symbol[:-1], counts, shape.symbols), seed
        )
        embeddings = np.zeros((len(counts) + 1, shape.embedding), np.float32)
        return Weights(shared, embeddings, self.initial_forks(counts, shape))

    def initial_forks(self, counts: np.ndarray, shape: NetworkShape) -> np.ndarray:
        paths = self.paths(np.arange(len(counts)))
        branch_masks = 1 - paths.turns, paths.turns
        left, right = (
            np.bincount(paths.rows, paths.spread(counts) * mask, len(counts))
            for mask in branch_masks
        )
        node_weights = np.zeros((len(counts), shape.hidden + 1), np.float32)
        node_weights[left > 0, -1] = np.log(right[left > 0] / left[left > 0])
        return node_weights


class WordNetwork(WindowNetwork):
    """A window network over word ids that predicts a word's symbol, then each branch on the path to its leaf.

    A context word's embedding is added to its symbol's embedding. Training applies sparse, in-place Adagrad updates to
    only the per-word rows that the examples use, so the cost of a step does not grow with the vocabulary size.
    """

    def __init__(self, shape: NetworkShape, tree: WordTree, weights: Weights):
        super().__init__(shape, weights.shared)
        self.tree, self.all_weights = tree, weights._replace(shared=self.weights)
        self.embeddings = _SparseWeightTable(weights.embeddings, _EMBEDDING_PACE)
        self.forks = HierarchicalSoftmax(tree, weights.forks)

    def learn(
        self, stream: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        super().learn(stream, positions, learning_rate)
        self.embeddings.descend(learning_rate)
        self.forks.descend(learning_rate)

    def _by_class(self, word_ids: np.ndarray) -> tuple:
        return super()._by_class(self.tree.symbol.take(word_ids))

    def _embed(self, context: np.ndarray) -> np.ndarray:
        return super()._embed(
            self.tree.symbol.take(context)
        ) + self.embeddings.values.take(context, axis=0)

    def _back_to_embeddings(self, context: np.ndarray, d_inputs: np.ndarray) -> None:
        self.embeddings.set_slopes(context, d_inputs)
        super()._back_to_embeddings(
            self.tree.symbol.take(self.embeddings.used), self.embeddings.slopes
        )

    def _log_within_symbol(
        self, target_ids: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        return self.forks.log_probabilities(target_ids, state)

    def _back_within_symbol(
        self, target_ids: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        return self.forks.back_propagate(target_ids, state)


class _SparseWeightTable:
    """Weights with sparse Adagrad updates. `slopes` holds the gradient of the summed loss, one column per `used` row."""

    def __init__(self, values: np.ndarray, lr_multiplier: float):
        self.values, self._pace = values, lr_multiplier
        self._energy = np.ones(len(values), np.float32)
        self._mention = np.empty(len(values), np.int32)

    def set_slopes(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        # Deduplicate rows without sorting: the scatter assignment keeps exactly one position per distinct row.
        positions = np.arange(len(rows), dtype=np.int32)
        self._mention[rows] = positions
        self.used = rows.take(np.flatnonzero(self._mention.take(rows) == positions))
        self._mention[self.used] = positions[: len(self.used)]
        self.slopes = _sum_columns_by_group(
            gradients, self._mention.take(rows).astype(np.intp), len(self.used)
        )

    def descend(self, learning_rate: float) -> None:
        sq_grad_sum = self._energy.take(self.used) + np.einsum(
            "ij,ij->j", self.slopes, self.slopes
        ) / len(self.slopes)
        self._energy[self.used] = sq_grad_sum
        updated = self.values.take(self.used, axis=0)
        updated -= (self.slopes * (self._pace * learning_rate / np.sqrt(sq_grad_sum))).T
        # View each row as a single void record so that whole rows are copied at once.
        row_dtype = f"V{self.values.strides[0]}"
        self.values.view(row_dtype).put(self.used, updated.view(row_dtype))


class HierarchicalSoftmax(_SparseWeightTable):
    """Tree node weights that predict a word within its symbol, given one column of hidden `state` per word."""

    def __init__(self, tree: WordTree, values: np.ndarray):
        super().__init__(values, _FORK_PACE)
        self.tree = tree

    def log_probabilities(self, word_ids: np.ndarray, state: np.ndarray) -> np.ndarray:
        paths = self.tree.paths(word_ids)
        *_, logits = self._visit(paths, state)
        neg_margins = logits[None] * (1 - 2 * paths.turns)
        return -paths.gather(
            np.maximum(neg_margins, 0) + np.log(1 + np.exp(-np.abs(neg_margins))),
            len(word_ids),
        )[0]

    def back_propagate(self, word_ids: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Store the weight gradients in `slopes` and return the gradient with respect to `state`."""
        paths = self.tree.paths(word_ids)
        node_weights, d_logits = self._compare(paths, state)
        node_weights *= d_logits
        return paths.gather(node_weights[:-1], len(word_ids))

    def learn(
        self, word_ids: np.ndarray, state: np.ndarray, learning_rate: float
    ) -> None:
        """Take one Adagrad step with `state` held fixed."""
        self._compare(self.tree.paths(word_ids), state)
        self.descend(learning_rate)

    def _compare(
        self, paths: TreePaths, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs, node_weights, logits = self._visit(paths, state)
        d_logits = 0.5 * np.tanh(0.5 * logits) + 0.5 - paths.turns
        inputs *= d_logits
        self.set_slopes(paths.rows, inputs)
        return node_weights, d_logits

    def _visit(self, paths: TreePaths, state: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = paths.spread(state)
        node_weights = np.ascontiguousarray(self.values.take(paths.rows, axis=0).T)
        return inputs, node_weights, np.einsum("ij,ij->j", inputs, node_weights)


def _sum_columns_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros((len(values), num_groups), values.dtype)
    for row_sums, row in zip(sums, values):
        np.add.at(row_sums, group_ids, row)
    return sums
