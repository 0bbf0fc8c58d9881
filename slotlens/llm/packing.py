"""Pack documents into training sequences with first-fit decreasing bin packing, within random groups of documents."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.tokens import TOKEN, TextEncoder
from slotlens.llm.words import (
    split_batches_by_bytes,
    select_id_and_text,
    limit_arrow_batches,
)

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = f"sequence_id long, ids binary, pieces array<struct<{' long, '.join(_PIECE_FIELDS)} long>>"
# Per-document memory overhead in a task, excluding the text.
_ROW_BYTES = 128


class CapacityTree:
    """A tournament tree over bins, where each internal node stores the maximum remaining capacity in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n). Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 4096,
    group_bytes: int = 4 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, `pieces`, `n_tokens`, and the `padding` a loader must add.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than a sequence are split, at
    multiples of `max_tokens`. Documents are hash-partitioned into groups of about `group_bytes`, and each group is
    packed independently, so the result depends on `seed` but not on the partitioning of `docs`. `ids` holds
    little-endian uint32 values. Sequences are padded to `max_tokens`, unless their length is a power of two. Sequence
    ids are unique but not consecutive. `tokenizer_file` is read only by the calling process.

    Null or empty text is encoded as just `end_id`. Duplicate rows are all packed: `copy` numbers them from 0, and they
    are assigned to groups independently. Rows with a null id are packed like any other. Other columns are ignored, and
    an empty table returns no rows. Pieces of equal length are placed in document hash order.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    texts = select_id_and_text(docs, id_col, text_col).fillna({"text": ""})
    n_rows, n_ids, text_bytes = texts.agg(
        F.count("*"), F.count_distinct("id"), F.sum(F.octet_length("text"))
    ).first()
    n_groups = ((text_bytes or 0) + n_rows * _ROW_BYTES) // group_bytes + 1
    if n_ids == n_rows:
        numbered = texts.withColumn("copy", F.lit(0).cast("long"))
    else:
        copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        numbered = (
            texts.groupBy("id", "text")
            .count()
            .select("id", "text", copy_index.alias("copy"))
        )

    # Workers cache broadcast values across tasks, so the encoder stored here keeps its word cache too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack(group: pa.Table) -> pa.Table:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return _pack_group(group, broadcast.value["encoder"], end_id, max_tokens)

    n_tokens = (F.octet_length("ids") / TOKEN.itemsize).cast("long")
    return (
        numbered.withColumn("lot", F.xxhash64(F.lit(seed), "id", "copy", "text"))
        .withColumn("group", F.pmod("lot", F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
        .withColumn("n_tokens", n_tokens)
        .withColumn(
            "padding",
            F.when(F.bit_count(n_tokens) == 1, 0).otherwise(max_tokens - n_tokens),
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with its document, its offsets in the document and sequence, and its `ids`."""
    piece_ids = F.substring(
        "ids", F.col("offset") * TOKEN.itemsize + 1, F.col("length") * TOKEN.itemsize
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def _pack_group(
    group: pa.Table, encoder: TextEncoder, end_id: int, max_tokens: int
) -> pa.Table:
    group = group.sort_by("lot")
    end_token = np.array([end_id], TOKEN)
    batches = split_batches_by_bytes(group.to_batches())
    encoded_docs = [
        np.concatenate([ids, end_token])
        for batch in batches
        for ids in encoder.encode(batch["text"])
    ]
    pieces = [
        (doc_id, copy_index, start, ids[start : start + max_tokens], len(ids))
        for doc_id, copy_index, ids in zip(
            group["id"].to_pylist(), group["copy"].to_pylist(), encoded_docs
        )
        for start in range(0, len(ids), max_tokens)
    ]
    tree = CapacityTree(len(pieces), max_tokens)
    sequence_tokens = []
    piece_metadata = []
    for doc_id, copy_index, start, ids, doc_tokens in sorted(
        pieces, key=lambda piece: -len(piece[3])
    ):
        sequence_index, offset = tree.place(len(ids))
        if sequence_index == len(sequence_tokens):
            sequence_tokens.append([])
            piece_metadata.append([])
        sequence_tokens[sequence_index].append(ids)
        piece_metadata[sequence_index].append(
            (doc_id, copy_index, start, len(ids), doc_tokens, offset)
        )
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32)
            + np.arange(len(sequence_tokens)),
            "ids": pa.array(
                [b"".join(chunks) for chunks in sequence_tokens], pa.binary()
            ),
            "pieces": pa.array(piece_metadata, _PIECES_TYPE),
        }
    )
