"""Collect per-stage shuffle write metrics from a Spark event log."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Stage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[Iterable[Stage]]:
    """Yield metrics for the stages run inside the block. The result is only populated once the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stages = defaultdict(Stage)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(f"file:{log_dir}"),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield stages.values()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if "Task Metrics" in event:
                write_metrics, stage = (
                    event["Task Metrics"]["Shuffle Write Metrics"],
                    stages[event["Stage ID"]],
                )
                stage.shuffled_rows += write_metrics["Shuffle Records Written"]
                stage.shuffled_bytes += write_metrics["Shuffle Bytes Written"]
