"""Exact counts of all frequent phrases, computed with a distributed suffix sort of the corpus.

A suffix consists of its document's group and the next few words. Suffixes are range-partitioned by the hashes of these
leading words into equal-sized ranges, so a frequent word or bigram spans several ranges instead of causing skew. Each
range is sorted within one task. Only prefixes of a range's first or last suffix can also occur in another range, so
those are never pruned locally and their partial counts are summed across ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.llm.multikey_sort import find_frequent_prefixes
from slotlens.llm.words import (
    split_batches_by_bytes,
    hash_strings,
    limit_arrow_batches,
    release_memory,
    sanitize_utf8,
)
from slotlens.operators.ranking import with_row_number
from slotlens.scratch import materialize_with_metrics

# Word delimiters and phrase delimiters, respectively.
_SPACES, _STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
# This byte never occurs in valid UTF-8, so it is a safe separator.
_SEPARATOR = b"\xff"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SUFFIXES_PER_STEP = 1 << 19
_SAMPLES_PER_RANGE = 512
_MAX_RANGES = 1 << 21


@dataclass(frozen=True)
class _Suffixes:
    """Dictionary-encoded suffixes.

    Each row of `codes` holds the `vocabulary` indices of a group followed by its words. Short suffixes are padded with
    the empty string.
    """

    vocabulary: pa.Array
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, codes: np.ndarray) -> _Suffixes:
        return cls(vocabulary, hash_strings(vocabulary).astype(">u4"), codes)

    def routes(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each suffix's partition key: the hashes of its group and leading words as one byte string."""
        return (
            self.hashes.take(self.codes[rows])
            .view(f"S{4 * self.codes.shape[1]}")
            .ravel()
        )


def count_phrases(
    docs: DataFrame,
    group: Column,
    min_count: int = 30,
    max_words: int = 4,
    range_suffixes: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Count, per `group`, every n-gram of up to `max_words` words that occurs at least `min_count` times.

    Returns the columns `group`, `words` and `count`. ASCII letters are lowercased. Words are split on spaces and tabs,
    and phrases never cross a line break or any of `.,;:!?`. Occurrences may overlap. The row with an empty `words`
    array holds the group's total word count.

    Each task sorts about `range_suffixes` suffixes at a time; this setting does not affect the counts. The bounds of at
    most 2^21 ranges are broadcast (40 MB at four words). Once a corpus reaches that limit, the ranges grow instead.

    Null and empty texts contribute no words, long texts are not truncated, and duplicate rows are each counted. Rows
    with a null group are dropped, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("the least count and the most words must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    # Prefix the group with a phrase delimiter so it cannot collide with any word, including the empty padding word.
    texts = docs.select(
        F.concat(F.lit("."), sanitize_utf8(group)).alias("group"),
        sanitize_utf8(text_col).alias("text"),
    )
    texts = texts.dropna()
    bounds = docs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(texts, max_words, range_suffixes)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _parcels(suffixes, bounds.value)
            for suffixes in _iter_suffixes(batches, max_words)
        )

    def count_prefixes(blocks: pa.Table) -> pa.Table:
        return _count_range_prefixes(blocks, max_words, min_count)

    return (
        texts.mapInArrow(
            partition_suffixes, "range long, suffixes binary, weights binary"
        )
        .groupBy("range")
        .applyInArrow(count_prefixes, "keys array<string>, count long")
        .groupBy("keys")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .select(
            F.substr(F.col("keys")[0], F.lit(2)), F.slice("keys", 2, max_words), "count"
        )
        .toDF("group", "words", "count")
    )


def _sample_range_bounds(
    texts: DataFrame, max_words: int, range_suffixes: int
) -> np.ndarray:
    """Pick evenly spaced partition keys from a random sample of suffixes. The bounds only affect load balancing."""
    fraction = min(_SAMPLES_PER_RANGE / range_suffixes, 1.0)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, max_words):
            size = len(suffixes.codes)
            rng = np.random.default_rng(int(suffixes.hashes.sum()))
            partition_keys = suffixes.routes(
                rng.integers(size, size=rng.binomial(size, fraction))
            )
            yield pa.record_batch(
                {"route": pa.array(partition_keys.tolist(), pa.binary())}
            )

    sample, metrics = materialize_with_metrics(
        texts.mapInArrow(sample_keys, "route binary"), as_table=True, rows=F.count("*")
    )
    num_ranges = max(
        metrics["rows"] / fraction / range_suffixes,
        settings.get_shuffle_partitions(texts.sparkSession),
    )
    step = max(math.ceil(metrics["rows"] / min(num_ranges, _MAX_RANGES)), 1)
    bounds = (
        with_row_number(sample, ["route"])
        .filter(F.col("position") % step == 0)
        .select("route")
        .toArrow()
    )
    return np.unique(np.array(bounds["route"].to_pylist(), f"S{4 * (1 + max_words)}"))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words with their text and segment indices. A segment is the span between two phrase delimiters."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", "\n"
    )
    text_ends = np.cumsum(pc.binary_length(terminated).to_numpy())
    data = terminated.buffers()[2].to_pybytes()[: text_ends[-1]]
    byte_classes = np.frombuffer(
        data.translate(bytes(2 * (i in _STOPS) + (i in _SPACES) for i in range(256))),
        np.uint8,
    )
    starts, ends = (
        np.flatnonzero(np.diff(byte_classes == 0, prepend=False)).reshape(-1, 2).T
    )
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(None, _SPACES + _STOPS)),
    ]

    def count_preceding(boundaries: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.bincount(np.searchsorted(starts, boundaries), minlength=len(starts) + 1)[
                :-1
            ],
            dtype=np.int32,
        )

    words = pa.Array.from_buffers(pa.string(), len(starts), buffers)
    return (
        words,
        count_preceding(text_ends),
        count_preceding(np.flatnonzero(byte_classes == 2)),
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_Suffixes]:
    """Yield the suffix starting at each word, in chunks of bounded size."""
    for batch in split_batches_by_bytes(batches):
        words, text_indices, segments = _tokenize(batch["text"])
        encoded = pa.concat_arrays(
            [pa.array([""]), batch["group"].cast(pa.string()), words]
        ).dictionary_encode()
        [pad_code], group_codes, codes = np.split(
            encoded.indices.to_numpy(), [1, 1 + len(batch)]
        )
        hashes = _Suffixes.of(encoded.dictionary, codes).hashes
        codes, segments = np.pad(codes, (0, max_words)), np.pad(
            segments, (0, max_words), constant_values=-1
        )
        chunk_offsets = np.linspace(
            0, len(words), math.ceil(len(words) / _SUFFIXES_PER_STEP) + 1
        ).astype(int)
        for start, end in pairwise(chunk_offsets):
            shifted_slices = (
                slice(start + shift, end + shift) for shift in range(max_words)
            )
            columns = [
                np.where(segments[rows] == segments[start:end], codes[rows], pad_code)
                for rows in shifted_slices
            ]
            yield _Suffixes(
                encoded.dictionary,
                hashes,
                np.column_stack([group_codes[text_indices[start:end]], *columns]),
            )


def _deduplicate_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index and the length of each run of equal rows. Rows with the same first word stay adjacent."""
    row_hashes = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        row_hashes = (row_hashes + column.astype(np.uint64)) * _MIX
    order = np.argsort(codes[:, 1].astype(np.uint64) << 32 | row_hashes >> 32)
    sorted_rows = codes.take(order, axis=0).view(f"V{codes.strides[0]}").ravel()
    run_starts = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
    return order[run_starts], np.diff(run_starts, append=len(order)).astype(np.int32)


def _parcels(suffixes: _Suffixes, bounds: np.ndarray) -> pa.RecordBatch:
    """Serialize one block per `range`, holding its deduplicated `suffixes` as text and their `weights`, both compressed."""
    rows, weights = _deduplicate_rows(suffixes.codes)
    range_ids = np.searchsorted(bounds, suffixes.routes(rows))
    order = np.argsort(range_ids, kind="stable")
    range_ids, weights, codes = (
        range_ids[order],
        weights[order],
        suffixes.codes.take(rows[order], axis=0),
    )
    offsets = np.append(np.flatnonzero(np.diff(range_ids, prepend=-1)), len(range_ids))
    decoded = pa.LargeListArray.from_arrays(
        offsets * codes.shape[1],
        suffixes.vocabulary.cast(pa.large_binary()).take(codes.ravel()),
    )
    joined = pc.binary_join(decoded, pa.scalar(_SEPARATOR, pa.large_binary()))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "suffixes": [compress(text.as_buffer()) for text in joined],
            "weights": [
                compress(weights[start:end].tobytes())
                for start, end in pairwise(offsets)
            ],
        }
    )


def _unpack(blocks: pa.Table, max_words: int) -> tuple[_Suffixes, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = pa.array(
        [decompress(blob.as_buffer()) for blob in blocks["suffixes"]], pa.large_binary()
    )
    encoded = pc.split_pattern(decompressed, _SEPARATOR).flatten().dictionary_encode()
    weights = np.frombuffer(
        b"".join(decompress(blob.as_buffer()) for blob in blocks["weights"]), np.int32
    )
    codes = encoded.indices.to_numpy().reshape(-1, 1 + max_words)
    return _Suffixes.of(encoded.dictionary.cast(pa.string()), codes), weights


def _count_range_prefixes(blocks: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """Return `keys` and `count` for the range's frequent prefixes and for any that may also occur in other ranges."""
    suffixes, weights = _unpack(blocks, max_words)
    partition_keys = suffixes.routes()
    hashes = partition_keys.view(np.uint32).reshape(suffixes.codes.shape)
    matches_min, matches_max = (
        np.logical_and.accumulate(hashes == hashes[row], 1)
        for row in (partition_keys.argmin(), partition_keys.argmax())
    )
    prefixes = find_frequent_prefixes(
        suffixes.codes,
        suffixes.vocabulary.index("").as_py(),
        weights,
        min_count,
        matches_min | matches_max,
    )

    keys = suffixes.codes[prefixes.suffixes][
        np.arange(1 + max_words) < prefixes.lengths[:, None]
    ]
    offsets = np.append(0, np.cumsum(prefixes.lengths)).astype(np.int32)
    release_memory()
    return pa.table(
        {
            "keys": pa.ListArray.from_arrays(offsets, suffixes.vocabulary.take(keys)),
            "count": prefixes.counts,
        }
    )
