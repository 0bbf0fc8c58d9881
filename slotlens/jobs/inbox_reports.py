"""Reports computed directly from the CSV inbox, and quarantining of input that cannot be loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from slotlens.operators.counts import sum_if, tally
from slotlens.operators.matrix import rate_pivot
from slotlens.operators.rates import rank_centers, rate_by
from slotlens.schema import BUCKET_ORD, CENTER, TYPE
from slotlens.scratch import materialize_with_metrics
from slotlens.sources.inbox import Inbox, read_latest_files
from slotlens.sources.intake import (
    GOOD,
    VALIDATION_STATUSES,
    CsvBatch,
    ValidationReport,
    any_layout,
    observe_status_counts,
    get_valid_rows,
    get_rejected_lines,
)
from slotlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)


class InboxReport(NamedTuple):
    result: DataFrame
    intake: ValidationReport


def aggregate_intake(
    csv_batch: CsvBatch, *keys: str, measures: Sequence[str] = ("n", "cancelled_n")
) -> InboxReport:
    """Aggregate the valid rows by `keys`, and count all other lines in the same pass."""
    is_valid = F.col("verdict") == GOOD
    aggregated = tally(
        csv_batch.lines,
        "verdict",
        *(F.when(is_valid, F.col(key)).alias(key) for key in keys),
    )
    counts, status_counts = materialize_with_metrics(
        aggregated.select("verdict", *keys, *measures),
        **{
            status: sum_if(F.col("verdict") == status, "n")
            for status in VALIDATION_STATUSES
        },
    )
    return InboxReport(counts.filter(is_valid), csv_batch.report(status_counts))


def center_report(inbox: Inbox, by_header: bool = False) -> InboxReport:
    """Return each center's cancellation rate and rank, highest rate first."""
    counts, validation_report = aggregate_intake(
        read_latest_files(inbox, by_header), CENTER
    )
    return InboxReport(rank_centers(rate_by(counts, CENTER)), validation_report)


def matrix_report(inbox: Inbox, by_header: bool = False) -> InboxReport:
    """Return the matrix of cancellation rates by appointment type and utilization bucket."""
    counts, validation_report = aggregate_intake(
        read_latest_files(inbox, by_header), TYPE, BUCKET_ORD
    )
    return InboxReport(rate_pivot(counts), validation_report)


def quarantine_lines(lines: DataFrame, location: str) -> InboxReport:
    """Overwrite the quarantine table at `location` with every rejected line and its rejection reason."""
    csv_batch = CsvBatch(lines)
    observation = Observation()
    quarantine = VersionedTable(lines.sparkSession, location)
    quarantine.replace(
        get_rejected_lines(observe_status_counts(csv_batch.lines, observation))
    )
    return InboxReport(quarantine.read(), csv_batch.report(observation.get))


def read_all_layouts(lines: DataFrame, rejected_location: str) -> DataFrame:
    """Return valid rows from files of any layout, mapping columns by header name. Record rejected files in a table."""
    csv_batch = CsvBatch(lines, accepts=any_layout)
    rejected_table = VersionedTable(lines.sparkSession, rejected_location)
    rejected_table.replace(csv_batch.refused_files)
    log.info(
        "%d files were not read; they are listed at %s",
        rejected_table.row_count(),
        rejected_location,
    )
    return get_valid_rows(csv_batch.lines)
