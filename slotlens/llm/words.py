"""Dictionary-encode the words of texts, so per-word work runs once per batch rather than once per occurrence."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` for the rest of the session, unless a limit is already configured.

    Every running task holds several copies of its batch, both off-heap in the executor and in its Python worker.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark strings may contain them, but Arrow strings must not."""
    return F.make_valid_utf8(text)


def lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII values use `lower`, which gives the same result and is much faster."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id` and `text`, so the caller's other columns cannot collide with an operator's internal ones."""
    return docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )


def slice_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Split an array of texts or byte sizes into slices of at most `max_bytes`, excluding each slice's last element."""
    sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    return [
        slice(*span)
        for span in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
        )
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` each, excluding the last row. `column` holds texts or byte sizes."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]
    release_memory()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lowercase: bool = False) -> TokenizedTexts:
        """Split texts on ASCII whitespace. Null texts are treated as empty."""
        texts = texts.fill_null("")
        word_lists = pc.ascii_split_whitespace(
            pc.utf8_lower(texts) if lowercase else texts
        )
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of `codes` belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def totals(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word across all texts."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count `values` (one 32-bit integer per code) per text. Return (text, value, count) arrays sorted by text."""
        keys, counts = np.unique(
            self.owners << 32 | values.astype(np.int64), return_counts=True
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts
