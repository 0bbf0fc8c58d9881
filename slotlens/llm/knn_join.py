"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells (Lu et al., 2012).

An extra coordinate maps all rows onto the unit sphere (Bachrach et al., 2014). A higher inner product then corresponds
to a shorter distance, so the triangle inequality can be used to prune rows for each cell of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from slotlens import settings
from slotlens.llm.vectors import (
    to_padded_matrix,
    is_finite,
    sample_matrix,
    l2_normalize_rows,
)
from slotlens.scratch import materialize, materialize_with_metrics

# Added to every bound. It is far above the rounding error of a distance on the unit sphere, so ties survive pruning.
_SLACK = 1e-5
_SAMPLE_PER_PIVOT = 16
_BLOCK, _ROWS_PER_PRODUCT = 256, 8192
# Default number of vector components per join side in a task: 131,072 vectors of 64 dimensions, or 64 MB.
_TASK_COMPONENTS = 1 << 23
_LOCATION = "cell long, distance double"


@dataclass(frozen=True)
class _VoronoiCells:
    """Voronoi cells around `pivots`, on the unit sphere that rows with a norm of at most `longest` are mapped onto."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def lift_rows(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([l2_normalize_rows(queries), np.zeros(len(queries))])

    def located(self, batch: pa.RecordBatch, points: np.ndarray) -> pa.RecordBatch:
        """Append each point's `cell` and its `distance` to that cell's pivot to the batch."""
        cell_ids, distances = _find_nearest_pivots(points, self.pivots)
        return batch.append_column("cell", pa.array(cell_ids)).append_column(
            "distance", pa.array(distances)
        )

    def gaps(
        self, cell_ids: np.ndarray, other_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return _pairwise_distances(self.pivots[cell_ids], self.pivots[other_ids])


@dataclass(frozen=True)
class _JoinPlan:
    """Pruning bounds and partitioning for the kNN join.

    Per cell, a query's neighbours lie within `bound` of the query and within `reach` of the pivot. Each cell's queries
    occupy `count` positions from offset `start` in a global ordering, which is split into groups. Per group,
    `group_cells` lists its cells and `slices` is the number of slices that its data rows are hash-partitioned into.
    """

    cells: _VoronoiCells
    bound: np.ndarray
    reach: np.ndarray
    start: np.ndarray
    count: np.ndarray
    group_cells: list[np.ndarray]
    slices: np.ndarray

    def needed(
        self,
        points: np.ndarray,
        row_cells: np.ndarray,
        pivot_dists: np.ndarray,
        query_cells: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the rows that are candidates for at least one of `query_cells`.

        A candidate is within the cell's `reach` and close enough to the hyperplane between that cell and its own.
        """
        mask = np.zeros(len(points), bool)
        for block in _split_into_blocks(query_cells):
            pending = np.flatnonzero(~mask)
            dists = _pairwise_distances(points[pending], self.cells.pivots[block])
            margins = (
                2 * self.cells.gaps(row_cells[pending], block) * self.bound[block]
                + _SLACK
            )
            mask[pending] = (
                (dists <= self.reach[block])
                & (dists**2 - pivot_dists[pending, None] ** 2 <= margins)
            ).any(1)
        return mask


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    max_pivots: int = 4096,
    queries_per_group: int | None = None,
    rows_per_task: int | None = None,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the `k` rows of `data` with the highest inner product for each query.

    Returns `query_id`, `rank`, the id column and `score`. Ties are broken by the smaller id, and a query with fewer
    than `k` candidates returns all of them. If both sides have integer vectors, scores are exact bigints that saturate
    at the limits of that type; otherwise they are doubles.

    The number of pivots is the square root of the row count, capped at `max_pivots`. They are fitted on a sample of 16
    rows per pivot and affect only how much is pruned, never the result.

    Each task joins `queries_per_group` queries with `rows_per_task` rows, by default 64 MB of each. When nothing can be
    pruned, shuffle replication is inversely proportional to these sizes.

    Rows are dropped if the id or vector is null, or if the vector has a null or non-finite component. Shorter and empty
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and
    the result is empty if either side is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
        for df in (queries, data)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    (queries, query_metrics), (data, data_metrics) = (
        _prepare_vectors(df, element_type) for df in inputs
    )

    schema = f"query_id long, id long, score {element_type}"
    if query_metrics["rows"] and data_metrics["rows"]:
        space = _VoronoiCells(
            max(query_metrics["width"], data_metrics["width"]),
            data_metrics["longest"] or 1.0,
        )
        num_pivots = min(max_pivots, math.isqrt(data_metrics["rows"]))
        sample = space.lift_rows(
            sample_matrix(data, "id", _SAMPLE_PER_PIVOT * num_pivots, space.width, seed)
        )
        cells = _VoronoiCells(
            space.width, space.longest, _refine_pivots(sample, num_pivots)
        )
        wanted = k + exclude_own_id
        data_stats, ref_points = _compute_cell_stats(data, cells, wanted)
        queries = _assign_query_cells(queries, cells, ref_points, wanted)
        default_size = math.ceil(_TASK_COMPONENTS / max(space.width, 64))
        queries_per_group = queries_per_group or default_size
        plan = _build_join_plan(
            queries, data_stats, cells, queries_per_group, rows_per_task or default_size
        )

        def search(table: pa.Table) -> pa.Table:
            return _search_slice(
                table, plan, wanted, np.int64 if is_integral else np.float64
            )

        candidates = (
            _deal(queries, data, plan, queries_per_group)
            .groupBy("group", "slice")
            .applyInArrow(search, schema)
        )
    else:
        candidates = data.sparkSession.createDataFrame([], schema)

    return (
        (
            candidates.filter(F.col("query_id") != F.col("id"))
            if exclude_own_id
            else candidates
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _prepare_vectors(rows: DataFrame, element_type: str) -> tuple[DataFrame, dict]:
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    return materialize_with_metrics(
        rows.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").cast(f"array<{element_type}>").alias("vector")),
        as_table=True,
        rows=F.count("*"),
        width=F.max(F.array_size("vector")),
        longest=F.max(norm),
    )


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_dists = points @ (-2 * others.T)
    sq_dists += (points**2).sum(axis=1)[:, None]
    sq_dists += (others**2).sum(axis=1)
    return np.sqrt(np.maximum(sq_dists, 0, out=sq_dists), out=sq_dists)


def _split_into_blocks(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _BLOCK + 1)


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    cell_ids = np.concatenate(
        [
            _pairwise_distances(block, pivots).argmin(axis=1)
            for block in _split_into_blocks(points)
        ]
    )
    return cell_ids, np.linalg.norm(points - pivots[cell_ids], axis=1)


def _refine_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Run a few k-means iterations, initialized with the first `count` sample points, to tighten the bounds."""
    pivots = sample[:count].copy()
    for _ in range(4):
        assignments, _ = _find_nearest_pivots(sample, pivots)
        for cell_id in np.unique(assignments):
            pivots[cell_id] = sample[assignments == cell_id].mean(axis=0)
    return pivots


def _compute_cell_stats(
    data: DataFrame, cells: _VoronoiCells, wanted: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each cell's row count and radius, plus its `wanted` rows nearest to the pivot as reference points."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield cells.located(
                batch, cells.lift_rows(to_padded_matrix(batch["vector"], cells.width))
            )

    assigned = data.mapInArrow(assign_cells, f"{data.schema.toDDL()}, {_LOCATION}")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
    ref_rows = (
        assigned.withColumn("place", rank)
        .filter(F.col("place") <= wanted)
        .select("vector")
        .toArrow()
    )
    stats = (
        assigned.groupBy("cell")
        .agg(F.count("*").alias("rows"), F.max("distance").alias("radius"))
        .toArrow()
    )
    return stats, cells.lift_rows(to_padded_matrix(ref_rows["vector"], cells.width))


def _assign_query_cells(
    queries: DataFrame, cells: _VoronoiCells, ref_points: np.ndarray, wanted: int
) -> DataFrame:
    """Add each query's cell and an upper `bound` on neighbour distance, from its `wanted`-th nearest reference point."""

    def compute_bounds(points: np.ndarray) -> np.ndarray:
        # Pad with the sphere's diameter, since a small table may have fewer than `wanted` reference points.
        distances = np.pad(
            _pairwise_distances(points, ref_points),
            ((0, 0), (0, wanted)),
            constant_values=2,
        )
        return np.partition(distances, wanted - 1, axis=1)[:, wanted - 1] + _SLACK

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = cells.lift_queries(to_padded_matrix(batch["vector"], cells.width))
            bounds = np.concatenate(
                [compute_bounds(block) for block in _split_into_blocks(points)]
            )
            yield cells.located(batch, points).append_column("bound", pa.array(bounds))

    schema = f"{queries.schema.toDDL()}, {_LOCATION}, bound double"
    return materialize(queries.mapInArrow(assign_cells, schema), as_table=True)


def _build_join_plan(
    queries: DataFrame,
    data_stats: pa.Table,
    cells: _VoronoiCells,
    queries_per_group: int,
    rows_per_task: int,
) -> _JoinPlan:
    query_stats = (
        queries.groupBy("cell")
        .agg(
            F.count("*").alias("count"),
            F.max("bound").alias("bound"),
            F.expr("max(distance + bound)").alias("reach"),
        )
        .toArrow()
    )

    def to_cell_array(stats: pa.Table, name: str) -> np.ndarray:
        values = np.zeros(len(cells.pivots), stats[name].to_numpy().dtype)
        values[stats["cell"].to_numpy()] = stats[name].to_numpy()
        return values

    count, bound, reach = (
        to_cell_array(query_stats, name) for name in ("count", "bound", "reach")
    )
    row_counts = to_cell_array(data_stats, "rows")
    radius = to_cell_array(data_stats, "radius")

    def find_candidate_cells(query_cells: np.ndarray) -> np.ndarray:
        return np.any(
            [
                (cells.gaps(block) - radius <= reach[block, None]).any(axis=0)
                for block in _split_into_blocks(query_cells)
            ],
            axis=0,
        )

    # Order cells by greedy nearest-neighbour traversal, so the cells in a group mostly need the same rows.
    start, unvisited, cell_id, total = np.zeros_like(count), count > 0, 0, 0
    while unvisited.any():
        cell_id = np.where(unvisited, cells.gaps([cell_id])[0], np.inf).argmin()
        start[cell_id], unvisited[cell_id], total = total, False, total + count[cell_id]
    group_cells = [
        np.flatnonzero((start < offset + queries_per_group) & (start + count > offset))
        for offset in range(0, total, queries_per_group)
    ]
    group_rows = np.array(
        [
            row_counts[find_candidate_cells(query_cells)].sum()
            for query_cells in group_cells
        ]
    )
    # When there are few groups, use more slices than memory requires to keep the cluster utilized.
    tasks_per_group = settings.get_shuffle_partitions(queries.sparkSession) // len(
        group_cells
    )
    slices = (
        np.maximum(
            group_rows // rows_per_task,
            np.minimum(group_rows // _ROWS_PER_PRODUCT, tasks_per_group),
        )
        + 1
    )
    return _JoinPlan(cells, bound, reach, start, count, group_cells, slices)


def _deal(
    queries: DataFrame, data: DataFrame, plan: _JoinPlan, queries_per_group: int
) -> DataFrame:
    """Replicate each query to all slices of its group, and route each row to one slice of every group that needs it."""

    def tag_and_filter(
        batch: pa.RecordBatch, mask: np.ndarray, **routing_cols: np.ndarray | int
    ) -> pa.RecordBatch:
        columns = {name: batch[name] for name in ("id", "vector", "cell", "distance")}
        columns.update(
            {name: np.full(len(batch), value) for name, value in routing_cols.items()}
        )
        return pa.record_batch(columns).filter(mask)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = batch["cell"].to_numpy()
            group = (
                plan.start[cell_ids] + batch["hash"].to_numpy() % plan.count[cell_ids]
            ) // queries_per_group
            for slice_id in range(plan.slices[group].max()):
                yield tag_and_filter(
                    batch,
                    plan.slices[group] > slice_id,
                    is_query=True,
                    group=group,
                    slice=slice_id,
                )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = plan.cells.lift_rows(
                to_padded_matrix(batch["vector"], plan.cells.width)
            )
            batch = plan.cells.located(batch, points)
            row_cells, pivot_dists, hashes = (
                batch[name].to_numpy() for name in ("cell", "distance", "hash")
            )
            for group, query_cells in enumerate(plan.group_cells):
                is_candidate = plan.needed(points, row_cells, pivot_dists, query_cells)
                yield tag_and_filter(
                    batch,
                    is_candidate,
                    is_query=False,
                    group=group,
                    slice=hashes % plan.slices[group],
                )

    schema = (
        f"{data.schema.toDDL()}, {_LOCATION}, is_query boolean, group long, slice long"
    )
    queries, data = (df.withColumn("hash", F.xxhash64("id")) for df in (queries, data))
    return queries.mapInArrow(route_queries, schema).union(
        data.mapInArrow(route_rows, schema)
    )


def _search_slice(
    table: pa.Table, plan: _JoinPlan, wanted: int, dtype: type
) -> pa.Table:
    """Return a slice's top `wanted` rows for each query in its group, keeping only a running top-k between chunks."""
    queries = table.filter(pc.field("is_query"))
    rows = table.filter(~pc.field("is_query"))
    order = np.argsort(plan.start[queries["cell"].to_numpy()])
    queries, top_k = queries.take(order), []
    for offset in range(0, max(len(rows), 1), _ROWS_PER_PRODUCT):
        chunk = rows.slice(offset, _ROWS_PER_PRODUCT).sort_by("id")
        merged = pa.concat_tables(
            [*top_k, *_search_chunk(queries, chunk, plan, wanted, dtype)]
        )
        merged = merged.sort_by(
            [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
        )
        query_ids = merged["query_id"].to_numpy()
        top_k = [
            merged.filter(
                np.arange(len(merged)) - np.searchsorted(query_ids, query_ids) < wanted
            )
        ]
    return top_k[0]


def _search_chunk(
    queries: pa.Table, rows: pa.Table, plan: _JoinPlan, wanted: int, dtype: type
) -> Iterator[pa.Table]:
    """Yield the top matches for each block of queries, skipping the rows pruned by that block's cells."""
    vectors = to_padded_matrix(rows["vector"], plan.cells.width, dtype)
    row_ids, row_cells, pivot_dists = (
        rows[name].to_numpy() for name in ("id", "cell", "distance")
    )
    points = plan.cells.lift_rows(vectors)
    for offset in range(0, max(len(queries), 1), _BLOCK):
        block = queries.slice(offset, _BLOCK)
        candidates = np.flatnonzero(
            plan.needed(
                points, row_cells, pivot_dists, np.unique(block["cell"].to_numpy())
            )
        )
        scores = _inner_products(
            to_padded_matrix(block["vector"], plan.cells.width, dtype),
            vectors[candidates],
        )
        query, row = np.nonzero(_top_k_mask(scores, wanted))
        yield pa.table(
            {
                "query_id": block["id"].take(query),
                "id": row_ids[candidates[row]],
                "score": scores[query, row],
            }
        )


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use doubles, which are exact up to 2^53, and Python ints beyond that."""
    left = queries.astype(np.float64)
    right = rows.astype(np.float64)
    upper_bound = np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
    if queries.dtype == np.float64 or upper_bound < 2**53:
        return (left @ right.T).astype(queries.dtype)
    return np.clip(
        queries.astype(object) @ rows.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _top_k_mask(scores: np.ndarray, wanted: int) -> np.ndarray:
    """Return a mask of the `wanted` highest scores in each row, breaking ties by the lowest column index."""
    if scores.shape[1] <= wanted:
        return np.ones(scores.shape, bool)
    cutoff = np.partition(scores, -wanted, axis=1)[:, [-wanted]]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied & (np.cumsum(tied, axis=1) <= wanted - above.sum(axis=1, keepdims=True))
    )
