"""Count frequent prefixes with multikey quicksort (Bentley and Sedgewick, 1997), vectorized across partitions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Prefixes(NamedTuple):
    """Prefix `i` is the first `lengths[i]` keys of suffix `suffixes[i]`, and occurs `counts[i]` times."""

    suffixes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class _Partitions(NamedTuple):
    """Contiguous, non-empty segments of `pointers`. Each pointer is the index of its suffix's next key to compare."""

    pointers: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, dtype=np.int64)

    def pointers_where(self, mask: np.ndarray) -> _Partitions:
        indices = np.flatnonzero(mask)
        sizes = np.diff(np.searchsorted(indices, np.cumsum(self.sizes)), prepend=0)
        return _Partitions(self.pointers.take(indices), sizes[sizes > 0])

    def partitions_where(self, mask: np.ndarray) -> _Partitions:
        return _Partitions(self.pointers[np.repeat(mask, self.sizes)], self.sizes[mask])


def find_frequent_prefixes(
    keys: np.ndarray,
    end_key: int,
    weights: np.ndarray,
    min_count: int,
    is_exempt: np.ndarray,
) -> Prefixes:
    """Return the prefixes occurring at least `min_count` times in the rows of `keys`, with rows weighted by `weights`.

    Each partition is split into keys less than, equal to and greater than a pivot. The equal part's total weight is
    the count of a prefix, and only that part advances to the next key, unless its key is `end_key`. A partition whose
    weight is below `min_count` cannot contain a frequent prefix and is pruned without sorting. Prefixes that end at a
    key flagged in `is_exempt` are returned regardless of their count.
    """
    width, flat_keys = keys.shape[1], keys.ravel()
    capped_weights = np.minimum(weights, min_count).astype(
        np.min_scalar_type(min_count)
    )
    support = np.where(is_exempt, min_count, capped_weights[:, None]).ravel()

    def prune_infrequent(partitions: _Partitions) -> _Partitions:
        return partitions.partitions_where(
            partitions.sums(support.take(partitions.pointers)) >= min_count
        )

    rng = np.random.default_rng(0)
    results = [np.zeros((3, 0), np.int64)]
    active = _Partitions(np.arange(0, len(flat_keys), width), np.array([len(keys)]))
    while len(active.pointers):
        current_keys = flat_keys.take(active.pointers)
        pivot_samples = current_keys.take(
            active.starts + rng.integers(active.sizes, size=(3, len(active.sizes)))
        )
        pivots = np.repeat(np.sort(pivot_samples, axis=0)[1], active.sizes)
        less = active.pointers_where(current_keys < pivots)
        greater = active.pointers_where(current_keys > pivots)
        equal = prune_infrequent(
            active.pointers_where((current_keys == pivots) & (current_keys != end_key))
        )

        suffixes, depths = np.divmod(equal.pointers.take(equal.starts), width)
        results.append(
            np.stack(
                [
                    suffixes,
                    depths + 1,
                    equal.sums(weights.take(equal.pointers // width)),
                ]
            )
        )
        extendable = equal.partitions_where(depths + 1 < width)
        partitions = (
            less,
            extendable._replace(pointers=extendable.pointers + 1),
            greater,
        )
        active = prune_infrequent(_Partitions(*map(np.concatenate, zip(*partitions))))
    return Prefixes(*np.hstack(results))
