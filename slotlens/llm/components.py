"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize, materialize_with_metrics


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component. The graph must fit in one task."""
    labels = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the (`left`, `right`) edge list, with its component's smallest node as `component`.

    Each iteration contracts the graph by merging every node into a neighbour and dropping self-loops and duplicate
    edges. The first iteration picks the smallest neighbour, which resolves all star graphs. Later iterations pick by a
    reseeded hash, so that even a path graph shrinks by a constant factor. Once at most `spark.slotlens.rowsPerTask`
    edges remain, they are processed in a single task.
    """
    contractions = []
    while True:
        target_lookup = Lookup(
            _find_merge_targets(edges, len(contractions)), ["node"], as_table=True
        )
        contractions.append(target_lookup.table)
        for endpoint in ("left", "right"):
            edges = (
                target_lookup.join(edges.withColumnRenamed(endpoint, "node"))
                .drop("node")
                .withColumnRenamed("label", endpoint)
            )
        remaining_edges = edges.filter(F.col("left") != F.col("right")).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges, metrics = materialize_with_metrics(
            remaining_edges.distinct(), as_table=True, rows=F.count("*")
        )
        if metrics["rows"] <= settings.rows_per_task(edges.sparkSession):
            break

    labels = edges.groupBy(F.lit("rest")).applyInArrow(
        _label_remaining_edges, "node long, label long"
    )
    for contraction in reversed(contractions):
        label_lookup = Lookup(labels.toDF("label", "later"), ["label"], as_table=True)
        # A label absent from later iterations is a node of an already resolved component, so keep it.
        labels = label_lookup.join(contraction, "left").select(
            "node", F.coalesce("later", "label").alias("label")
        )
    labels = materialize(labels, as_table=True)
    component_lookup = Lookup(
        labels.groupBy("label").agg(F.min("node").alias("component")), ["label"]
    )
    return component_lookup.join(labels).select("node", "component")


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under this iteration's sort key."""

    def sort_key(col_name: str) -> Column:
        return F.xxhash64(col_name, F.lit(iteration)) if iteration else F.col(col_name)

    min_endpoint = F.when(
        sort_key("left") <= sort_key("right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("label")
    )


def _label_remaining_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoint_idx = np.unique(
        np.concatenate([edges["left"], edges["right"]]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[
                label_local_components(len(nodes), *np.split(endpoint_idx, 2))
            ],
        }
    )
