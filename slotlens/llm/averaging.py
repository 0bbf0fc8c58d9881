"""Distributed parameter averaging: combine per-group array updates with a blockwise tree aggregation in Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Schema for one block of `array`, starting at row `first`. For each row, `votes` holds the number of groups that
# updated it and `change` holds its mean delta as float16.
CHANGES = "array long, first long, group long, votes binary, change binary"

_BLOCK_ROWS = 2048
_FAN_IN = 128


def changes(
    before: Sequence[np.ndarray], after: Sequence[np.ndarray], group: int
) -> pa.Table:
    """Return one group's blockwise deltas as a table with the `CHANGES` schema."""
    blocks = []
    for array_idx, (old, new) in enumerate(zip(before, after)):
        for start in range(0, len(old), _BLOCK_ROWS):
            delta = new[start : start + _BLOCK_ROWS] - old[start : start + _BLOCK_ROWS]
            is_updated = delta.reshape(len(delta), -1).any(axis=1)
            blocks.append(
                {
                    "array": array_idx,
                    "first": start,
                    "group": group,
                    **_serialize_update(is_updated, delta),
                }
            )
    return pa.Table.from_pylist(blocks)


def apply_mean_updates(
    base_arrays: Sequence[np.ndarray], parts: DataFrame, groups: int
) -> list[np.ndarray]:
    """Add to each row its mean delta over only the groups that updated it, so that sparse updates are not diluted.

    Groups are numbered from 0 and merged in that order, so the result does not depend on task placement.
    """
    while groups > 1:
        grouped = parts.withColumn("bundle", F.expr(f"`group` div {_FAN_IN}")).groupBy(
            "array", "first", "bundle"
        )
        parts = grouped.applyInArrow(_average_updates, CHANGES)
        groups = math.ceil(groups / _FAN_IN)
    updated_arrays = [array.copy() for array in base_arrays]
    for block in parts.toArrow().to_pylist():
        rows = updated_arrays[block["array"]][block["first"] :][:_BLOCK_ROWS]
        rows += np.frombuffer(block["change"], np.float16).reshape(rows.shape)
    return updated_arrays


def _serialize_update(votes: np.ndarray, change: np.ndarray) -> dict[str, bytes]:
    return {
        "votes": votes.astype(np.float32).tobytes(),
        "change": change.astype(np.float16).tobytes(),
    }


def _average_updates(bundle: pa.Table) -> pa.Table:
    updates = bundle.sort_by("group").to_pylist()
    total_weights = 0
    weighted_sums = 0
    for update in updates:
        weights = np.frombuffer(update["votes"], np.float32)[:, None]
        total_weights = total_weights + weights
        weighted_sums = weighted_sums + weights * np.frombuffer(
            update["change"], np.float16
        ).reshape(len(weights), -1)
    block_key = {
        "array": updates[0]["array"],
        "first": updates[0]["first"],
        "group": updates[0]["bundle"],
    }
    return pa.Table.from_pylist(
        [
            block_key
            | _serialize_update(
                total_weights, weighted_sums / np.maximum(total_weights, 1)
            )
        ]
    )
