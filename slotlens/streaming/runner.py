"""Helpers for starting streaming queries that write to versioned tables exactly once.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. Each table tracks the batch IDs it
has committed and skips a batch it has already written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.operators.ranking import first_row
from slotlens.scratch import materialize
from slotlens.sources.stored import MergedTable

BatchHandler = Callable[[DataFrame, str], None]

# Unless overridden in the Spark session, keep state off the heap in RocksDB and checkpoint only each batch's changes.
# Session windows are merged within each partition before the shuffle.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_id)` for each micro-batch and checkpoints under `output`.

    With a trigger `interval` such as "1 minute", the query runs until it is stopped. Otherwise it processes all
    available data and terminates, and the next run resumes from the checkpoint.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, str(batch_id))
    ).start()


def start_aggregation_stream(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a streaming aggregation via `start_foreach_batch`, passing `handler` the new totals of updated groups.

    When `mode` is "append", `handler` instead receives each group once, after the watermark has finalized it.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # State is committed as a side effect of consuming the batch, so materialize it fully even on a replay.
        handler(materialize(batch_df), batch_id)

    # A query copies the session config when it starts, so the defaults only need to be set until then.
    conf = aggregated_df.sparkSession.conf
    missing_defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    for key, value in missing_defaults.items():
        conf.set(key, value)
    try:
        return start_foreach_batch(aggregated_df, process_batch, output, interval, mode)
    finally:
        for key in missing_defaults:
            conf.unset(key)


class UpsertTable:
    """A table that keeps the most recently upserted row per key. A key is deleted if that row fails `is_live`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        is_live: Column | str = "true",
    ):
        self._table = MergedTable(
            spark,
            location,
            lambda df: first_row(df, [F.desc("_batch")], by=keys),
            is_live,
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self._table.merge(
            batch_df.withColumn("_batch", F.lit(int(batch_id)).cast("long")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("_batch")
