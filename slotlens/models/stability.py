"""Estimate the stability of the headline cell with a Poisson bootstrap.

Each resample gives every appointment a Poisson(1) weight. A sum of Poisson variables is also Poisson, so a cell's
cancelled and non-cancelled counts can each be resampled directly from the aggregates, and the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.operators.counts import (
    MIN_CELL_N,
    bucket_label,
    buckets_of,
    rounded_rate,
    tally_non_null,
)
from slotlens.operators.matrix import risk_sort_keys
from slotlens.operators.ranking import first_row, is_first, overall
from slotlens.schema import BUCKET_ORD, TYPE
from slotlens.scratch import materialize

_CELL_KEYS = [TYPE, BUCKET_ORD]


def riskiest_cell_stability(
    df: DataFrame, n_resamples: int = 10_000, min_n: int = MIN_CELL_N, seed: int = 0
) -> DataFrame:
    """Return each cell's `n`, `rate`, `is_headline` flag and `win_share`, the share of resamples in which it ranks first.

    Cells that are empty in a resample, and resamples in which all cells are empty, are excluded, so the shares sum to 1.
    With the defaults, their standard error is at most about 0.005. Each cell is seeded from its keys, so the result does
    not depend on how `df` is partitioned.
    """
    cells = materialize(
        tally_non_null(df, *_CELL_KEYS).select(
            *_CELL_KEYS, "n", "cancelled_n", rounded_rate().alias("rate")
        )
    )
    top_cells = first_row(
        _bootstrap_top_cells(cells, n_resamples, min_n, seed),
        risk_sort_keys(min_n),
        by=["redraw"],
    )
    win_counts = materialize(top_cells.groupBy(*_CELL_KEYS).count())
    return cells.join(win_counts, _CELL_KEYS, "left").select(
        TYPE,
        bucket_label(buckets_of(df)),
        "n",
        "rate",
        is_first(cells, *risk_sort_keys(min_n)).alias("is_headline"),
        F.coalesce(
            F.col("count") / overall(win_counts, F.sum("count")), F.lit(0.0)
        ).alias("win_share"),
    )


def _bootstrap_top_cells(
    cells: DataFrame, n_resamples: int, min_n: int, seed: int
) -> DataFrame:
    """Return the riskiest cell per Arrow batch and resample (`redraw`), with its resampled `n` and `rate`."""

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (best_index, best_n), best_rate = np.zeros(
                (2, n_resamples), np.int64
            ), np.full(n_resamples, -1.0)
            for index, cell in enumerate(batch.to_pylist()):
                means = [[cell["cancelled_n"]], [cell["n"] - cell["cancelled_n"]]]
                cancelled, not_cancelled = np.random.default_rng(
                    cell["seed"] % 2**64
                ).poisson(means, (2, n_resamples))
                n = cancelled + not_cancelled
                rate = np.rint(cancelled / np.maximum(n, 1) * 100 * 10) / 10
                # Cells are sorted in tie-break order, so a later cell must rank strictly higher to replace the best one.
                is_better = (n > 0) & np.where(
                    (n >= min_n) == (best_n >= min_n), rate > best_rate, n >= min_n
                )
                best_index[is_better], best_n[is_better], best_rate[is_better] = (
                    index,
                    n[is_better],
                    rate[is_better],
                )
            key_arrays = {name: batch[name].take(best_index) for name in _CELL_KEYS}
            yield pa.record_batch(
                {
                    **key_arrays,
                    "redraw": np.arange(n_resamples),
                    "n": best_n,
                    "rate": best_rate,
                }
            )

    return (
        cells.withColumn("seed", F.xxhash64(F.lit(seed), *_CELL_KEYS))
        .repartition(settings.get_shuffle_partitions(cells.sparkSession), "seed")
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(
            resample_batches,
            f"{cells.select(*_CELL_KEYS).schema.toDDL()}, redraw long, n long, rate double",
        )
        .filter(F.col("n") > 0)
    )
