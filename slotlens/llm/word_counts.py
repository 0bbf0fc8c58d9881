"""Count words and encode texts as word ids. Words are keyed by the 64-bit hash of their lowercase form."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.words import (
    TokenizedTexts,
    split_batches_by_bytes,
    hash_strings,
    limit_arrow_batches,
    sanitize_utf8,
)
from slotlens.scratch import materialize, materialize_with_metrics

OOV_ID = 0
WORD_ID_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class FrequentVocabulary:
    """The `hashes` of the most frequent words, with ids starting at 1. All other words map to `OOV_ID`.

    `counts` holds the number of corpus tokens for each id.
    """

    hashes: np.ndarray
    counts: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        return (find_indices(self.hashes, hashes) + 1).astype(WORD_ID_DTYPE)


class TokenStream(NamedTuple):
    """A batch of texts concatenated into one padded array of word ids, `numbers`.

    `places` holds each token's position in that array, and `owners` holds the index of its text.
    """

    numbers: np.ndarray
    places: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pad_id: int, pad_width: int) -> TokenStream:
        """Build a stream from the `numbers` column of `encode`, with `pad_width` copies of `pad_id` around each text."""
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            pc.binary_length(texts).to_numpy() // WORD_ID_DTYPE.itemsize,
        )
        positions = np.arange(len(text_idx)) + pad_width * (text_idx + 1)
        word_ids = np.full(
            len(positions) + pad_width * (len(texts) + 1), pad_id, WORD_ID_DTYPE
        )
        word_ids[positions] = np.frombuffer(b"".join(texts.to_pylist()), WORD_ID_DTYPE)
        return cls(word_ids, positions, text_idx)


def find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of `values` in the array of distinct `keys`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(keys)).fill_null(-1).to_numpy()


def hash_vocabulary(words: TokenizedTexts) -> np.ndarray:
    return hash_strings(words.vocabulary).view(np.int64)


def build_frequent_vocabulary(
    docs: DataFrame, size: int, min_count: int, text_col: str
) -> FrequentVocabulary:
    """Compute exact word counts and collect the `size` most frequent words that occur at least `min_count` times."""
    if not 0 <= size < np.iinfo(WORD_ID_DTYPE).max:
        raise ValueError(
            f"the head must have fewer than {np.iinfo(WORD_ID_DTYPE).max} words"
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = TokenizedTexts.split(batch["text"], lowercase=True)
            batch_counts = words.totals()
            yield pa.record_batch(
                {"word": hash_vocabulary(words), "count": batch_counts}
            ).filter(batch_counts > 0)

    limit_arrow_batches(docs.sparkSession)
    partial_counts_df = docs.select(sanitize_utf8(text_col).alias("text")).mapInArrow(
        count_words, "word long, count long"
    )
    counts_df, metrics = materialize_with_metrics(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        as_table=True,
        tokens=F.sum("count"),
    )
    top_words = (
        counts_df.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()
    )
    counts = top_words["count"].to_numpy()
    return FrequentVocabulary(
        top_words["word"].to_numpy(),
        np.append((metrics["tokens"] or 0) - counts.sum(), counts),
    )


def encode(
    docs: DataFrame, vocabulary: FrequentVocabulary, id_col: str, text_col: str
) -> DataFrame:
    """Materialize each document's `row`, `id`, packed word ids (`numbers`) and packed OOV word hashes (`tail`)."""

    def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = TokenizedTexts.split(batch["text"], lowercase=True)
            hashes = hash_vocabulary(words)
            word_ids = vocabulary.number(hashes).take(words.codes)
            oov_idx = np.flatnonzero(word_ids == OOV_ID)
            tail = to_binary_array(
                hashes[words.codes[oov_idx]], np.searchsorted(oov_idx, words.offsets)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "numbers": to_binary_array(word_ids, words.offsets),
                    "tail": tail,
                }
            )

    limit_arrow_batches(docs.sparkSession)
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    encoded_df = texts_df.mapInArrow(
        encode_batches, f"id {texts_df.dtypes[0][1]}, numbers binary, tail binary"
    )
    return materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), as_table=True
    )
