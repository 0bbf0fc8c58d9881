"""The CSV inbox: input files and their numbered lines, backed by either two tables or a directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.operators.joins import IdLookup, Lookup, filter_by_ids
from slotlens.operators.ranking import first_row
from slotlens.scratch import materialize
from slotlens.sources.csv_files import CsvTable
from slotlens.sources.filesystem import Folder
from slotlens.sources.intake import HeaderPredicate, CsvBatch, any_layout, exact_header
from slotlens.sources.stored import VERSION_LOG_DIR
from slotlens.sources.tables import create_file_stream_reader, read_table

_RECURSIVE_CSV_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]",
}
_FILES_PER_SCAN = 20_000
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size)"


class Inbox(Protocol):
    files: DataFrame
    """One row per file version: `file_id`, `file_path`, `modified_at`."""

    def read_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return `file_id`, `line_no` and `line_text` for all files, or for the given subset of `self.files`."""

    def newest(self, header_predicate: HeaderPredicate) -> CsvBatch:
        """Return a `CsvBatch` with the latest version of each path."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by landing tables for files and lines."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TableInbox:
        return cls(
            read_table(spark, data_dir, "csv_files"),
            read_table(spark, data_dir, "csv_lines"),
        )

    def read_lines(self, files: DataFrame | None = None) -> DataFrame:
        return (
            self.lines
            if files is None
            else filter_by_ids(self.lines, files.select("file_id"))
        )

    def newest(self, header_predicate: HeaderPredicate) -> CsvBatch:
        """Return the latest file versions, pruning the largest ranges of superseded ids to keep the scan cheap."""
        latest_lookup = IdLookup(get_latest_files(self.files), "file_id")
        return CsvBatch(
            latest_lookup.near(self.lines), latest_lookup.table, header_predicate
        )


class FolderInbox:
    """An inbox backed by the `*.csv` files (case-insensitive) in a directory tree. File ids change with size or mtime."""

    def __init__(self, spark: SparkSession, folder: str):
        # Order matters: a file modified between the two listings is recorded under its old id and read on the next run.
        listing_df = (
            spark.read.options(**_RECURSIVE_CSV_OPTIONS)
            .format("binaryFile")
            .load(folder)
        )
        self._text = spark.read.options(**_RECURSIVE_CSV_OPTIONS).text(folder)
        non_empty_df = listing_df.select(
            _file_id_column(),
            F.col("_metadata.file_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
        # Spark scans skip zero-byte files, so add them back: a file truncated to zero bytes must be rejected.
        uris_df = spark.createDataFrame(
            pa.table({"uri": pa.array(listing_df.inputFiles(), pa.string())})
        )
        paths_df = uris_df.select(
            F.regexp_replace("uri", r"^(\w+:)///", "$1/").alias("file_path")
        )
        empty_files_df = paths_df.join(
            non_empty_df, "file_path", "left_anti"
        ).withColumn("file_id", F.xxhash64("file_path"))
        self.files = non_empty_df.unionByName(empty_files_df, allowMissingColumns=True)

    def read_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read numbered lines, pruning the listing by the ids in `files` in bounded batches so no other file is opened."""
        if files is None:
            return add_line_numbers(_with_file_metadata(self._text))
        id_literals = (
            f"{row.file_id}L" for row in files.select("file_id").toLocalIterator()
        )
        scans = [self._text.filter("false")]
        while id_batch := ", ".join(islice(id_literals, _FILES_PER_SCAN)):
            scans.append(self._text.filter(f"{_FILE_ID_EXPR} IN ({id_batch})"))
        return add_line_numbers(
            reduce(DataFrame.union, map(_with_file_metadata, scans))
        )

    def newest(self, header_predicate: HeaderPredicate) -> CsvBatch:
        """Return all files, since a directory only contains the latest version of each path."""
        return CsvBatch(self.read_lines(), self.files, header_predicate)


def open_inbox(spark: SparkSession, location: str) -> Inbox:
    """Open the inbox at `location`: two landing tables, the current version of an export, or plain CSV files."""
    entries = Folder(spark, location).names()
    if "csv_files.parquet" in entries:
        return TableInbox.read(spark, location)
    return FolderInbox(
        spark,
        (
            CsvTable(spark, location).paths()[0]
            if VERSION_LOG_DIR in entries
            else location
        ),
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest version of each path by `modified_at`, breaking ties by highest `file_id`."""
    return first_row(
        files, [F.desc("modified_at"), F.desc("file_id")], by=["file_path"]
    )


def read_latest_files(inbox: Inbox, by_header: bool = False) -> CsvBatch:
    """Validate and parse the latest version of each path in the inbox."""
    return inbox.newest(any_layout if by_header else exact_header)


def stream_csv_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of `*.csv` files arriving in `folder`. Apply `add_line_numbers` to each micro-batch."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch)
        .options(**_RECURSIVE_CSV_OPTIONS)
        .text(folder)
    )


def add_line_numbers(text: DataFrame) -> DataFrame:
    """Add per-file line numbers to a raw text scan without moving a whole file into a single task.

    Spark splits a large file into blocks and reads each in order. A line's number is its position in its block plus
    the line count of the preceding blocks. The scan is materialized first to make those positions stable and to keep
    later passes consistent if a producer overwrites a file in the meantime.
    """
    block_keys = ["file_id", "block_start"]
    scanned_df = materialize(
        text.withColumn("scan_no", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("block_start")
    offsets_df = (
        scanned_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("scan_no").alias("last_scan_no"))
        .select(
            *block_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_scan_no")).alias(
                "shift"
            ),
        )
    )
    joined_df = Lookup(offsets_df, block_keys).join(scanned_df)
    return joined_df.select(
        "file_id",
        "file_path",
        (F.col("scan_no") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _file_id_column() -> Column:
    return F.expr(_FILE_ID_EXPR).alias("file_id")


def _with_file_metadata(text: DataFrame) -> DataFrame:
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return text.select(
        _file_id_column(),
        "_metadata.file_path",
        block_start,
        F.col("value").alias("line_text"),
    )
