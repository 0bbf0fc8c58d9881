"""Session settings that select between small-data and large-data plans. Both plans produce the same result."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.slotlens.broadcastLimitBytes"
ROWS_PER_TASK_KEY = "spark.slotlens.rowsPerTask"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which the smaller side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per join key or ranking before they are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
