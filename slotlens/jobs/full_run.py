"""End-to-end pipeline: export the booking feed to CSV, load it into a table and build the three reports."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.jobs.export import export_appointments
from slotlens.jobs.load import query_stored_bucket_rates
from slotlens.operators.counts import rounded_rate, tally, tally_non_null
from slotlens.operators.matrix import rate_pivot
from slotlens.schema import BUCKET_ORD, CENTER, RATE, TYPE
from slotlens.scratch import materialize
from slotlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("n", "cancelled_n")


class RowCountError(RuntimeError):
    """Raised when the loaded row count does not match the exported row count."""


def run_reports(events: DataFrame, output: str, run_id: str) -> DataFrame:
    """Run all stages, each writing to its own directory under `output`, and return the appointment counts per stage.

    Rerunning with the same `run_id` resumes from the first incomplete stage; a new `run_id` starts over.
    """
    spark = events.sparkSession

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> VersionedTable:
        table = VersionedTable(spark, f"{output}/{name}")
        if table.has_batch(run_id):
            log.info("Stage %s of run %s is finished already", name, run_id)
        else:
            table.replace(compute(), run_id)
        return table

    export = export_appointments(events, f"{output}/export", run_id)
    loaded = run_stage("load", export.read)
    if loaded.row_count() != export.row_count():
        raise RowCountError(
            f"exported {export.row_count()} rows but loaded {loaded.row_count()}"
        )

    @functools.cache
    def get_export_counts() -> DataFrame:
        keys = (CENTER, TYPE, BUCKET_ORD)
        return materialize(tally(export.read(), *keys).select(*keys, *_COUNT_COLUMNS))

    centers = run_stage(
        "center_report", lambda: _build_center_report(get_export_counts())
    )
    matrix = run_stage(
        "matrix_report", lambda: rate_pivot(get_export_counts(), totals=_COUNT_COLUMNS)
    )
    buckets = run_stage(
        "bucket_query",
        lambda: query_stored_bucket_rates(spark, loaded.versions.location),
    )
    return _summarize_output_counts(
        export=get_export_counts(),
        load=loaded.read(),
        center_report=centers.read(),
        matrix_report=matrix.read(),
        bucket_query=buckets.read().withColumnRenamed("num_appointments", "n"),
    )


def _build_center_report(counts: DataFrame) -> DataFrame:
    return (
        tally_non_null(counts, CENTER)
        .withColumn(RATE, rounded_rate())
        .orderBy(F.desc(RATE), CENTER)
    )


def _summarize_output_counts(**outputs: DataFrame) -> DataFrame:
    totals = (
        tally(df).select(F.lit(name).alias("stage"), *_COUNT_COLUMNS)
        for name, df in outputs.items()
    )
    return functools.reduce(DataFrame.unionByName, totals).fillna(0)
