"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_small_data_mode = ContextVar("few_rows", default=False)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="slotlens-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _get_process_temp_dir().name
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def on_few_rows(are_few: bool = True) -> Iterator[None]:
    """Make `materialize` a no-op for input that is already persisted and known to be small, as recomputing is cheaper."""
    token = _small_data_mode.set(are_few)
    try:
        yield
    finally:
        _small_data_mode.reset(token)


def is_small_data_mode() -> bool:
    return _small_data_mode.get()


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute `df` once and truncate its lineage, for results that are reused or built iteratively.

    A checkpoint retains the size estimate of its source plan. With iterative self-joins that estimate is squared on
    every iteration, until planning takes longer than execution. Such loops set `as_table` to write to Parquet instead.
    """
    return df if is_small_data_mode() else _checkpoint(df, as_table)


def _checkpoint(df: DataFrame, as_table: bool) -> DataFrame:
    spark = df.sparkSession
    if as_table:
        path = new_folder(spark, "table")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df`, even in small-data mode, and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return _checkpoint(observed_df, as_table), observation.get
