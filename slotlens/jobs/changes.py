"""Row-level diffs of overwritten exports in the inbox. Records have no key, so files are compared as multisets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators.counts import sum_if
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import with_row_number
from slotlens.schema import APPOINTMENT_COLUMNS
from slotlens.scratch import materialize_with_metrics
from slotlens.sources.inbox import Inbox
from slotlens.sources.intake import (
    GOOD,
    VALIDATION_STATUSES,
    CsvBatch,
    ValidationReport,
)

_COMPARISON_KEYS = ["file_path", "file_id", "previous_file_id"]


class ExportChanges(NamedTuple):
    records: DataFrame
    """Records whose count in a file (`new_n`) differs from their count in its previous version (`old_n`)."""
    comparisons: DataFrame
    """The `added_n`, `removed_n` and `unchanged_n` counts per file pair, which cover all records in both files."""
    intake: ValidationReport


def compare_exports(inbox: Inbox) -> ExportChanges:
    """Diff each accepted file against the previous accepted version of its path, by `modified_at`, then `file_id`.

    Records are compared on their six typed values, so line order, quoting and number formatting are ignored. Rejected
    files and lines are excluded from the diff, but are counted in the same single pass over the lines.
    """
    batch = CsvBatch(inbox.read_lines(), inbox.files)
    pairs = Lookup(
        _pair_consecutive_versions(batch.files.filter("accepted")), ["file_id"]
    )
    counts, line_counts_by_status = materialize_with_metrics(
        _count_old_and_new_records(batch.lines, pairs.table),
        **{
            status: sum_if(F.col("verdict") == status, "new_n")
            for status in VALIDATION_STATUSES
        },
    )
    records = counts.filter(F.col("file_id").isNotNull())
    changed = pairs.join(records.filter(F.col("old_n") != F.col("new_n")))

    overlap = F.least("old_n", "new_n")
    metrics = {
        "added_n": F.col("new_n") - overlap,
        "removed_n": F.col("old_n") - overlap,
        "unchanged_n": overlap,
    }
    file_totals = records.groupBy("file_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    return ExportChanges(
        changed.select(*_COMPARISON_KEYS, *APPOINTMENT_COLUMNS, "old_n", "new_n"),
        pairs.table.join(file_totals, "file_id", "left")
        .fillna(0)
        .select(*_COMPARISON_KEYS, *metrics),
        batch.report(line_counts_by_status),
    )


def _pair_consecutive_versions(files: DataFrame) -> DataFrame:
    versions = with_row_number(files, ["modified_at", "file_id"], ["file_path"])
    previous = versions.selectExpr(
        "file_path", "position + 1 AS position", "file_id AS previous_file_id"
    )
    return versions.join(previous, ["file_path", "position"]).select(*_COMPARISON_KEYS)


def _count_old_and_new_records(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each record as new under its own `file_id` and as old under the next version's `file_id`.

    Invalid lines and lines from files with no previous version count as new under a null `file_id`.
    """
    version_links = pairs.select("file_id", "previous_file_id").join(
        pairs.select(
            F.col("previous_file_id").alias("file_id"),
            F.col("file_id").alias("next_id"),
        ),
        "file_id",
        "full",
    )
    is_valid = F.col("verdict") == GOOD
    current_id = F.when(
        is_valid & F.col("previous_file_id").isNotNull(), F.col("file_id")
    )
    is_compared = F.col("later_id").isNotNull()
    return (
        Lookup(version_links, ["file_id"])
        .join(lines, "left")
        .select(
            "*",
            F.posexplode(F.array(current_id, F.when(is_valid, F.col("next_id")))).alias(
                "age", "later_id"
            ),
        )
        .filter(is_compared | (F.col("age") == 0))
        .groupBy(
            "verdict",
            F.col("later_id").alias("file_id"),
            *(
                F.when(is_compared, F.col(name)).alias(name)
                for name in APPOINTMENT_COLUMNS
            ),
        )
        .agg(
            F.count_if(F.col("age") == 1).alias("old_n"),
            F.count_if(F.col("age") == 0).alias("new_n"),
        )
    )
