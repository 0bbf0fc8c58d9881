"""Streaming ingestion of CSV files into versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.functions.outcomes import is_cancelled
from slotlens.sources.inbox import add_line_numbers, stream_csv_lines
from slotlens.sources.intake import (
    GOOD,
    REFUSALS,
    CsvBatch,
    get_file_key_columns,
    get_valid_rows,
    get_rejected_lines,
)
from slotlens.sources.stored import VersionedTable
from slotlens.streaming.runner import start_foreach_batch


class CsvIngest:
    """Appends valid rows to `appointments`, rejected lines to `quarantine`, and per-file counts to the ledger."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.appointments = VersionedTable(spark, f"{output}/appointments")
        self.quarantine = VersionedTable(spark, f"{output}/quarantine")
        self._ledger = VersionedTable(spark, f"{output}/ledger")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of numbered lines. All lines of a file must arrive in the same micro-batch."""
        return start_foreach_batch(lines, self.apply, self.output, interval)

    def watch(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Ingest `*.csv` files as they are moved into `input_dir`."""
        raw_lines = stream_csv_lines(self.spark, input_dir, files_per_batch)
        return start_foreach_batch(
            raw_lines,
            lambda df, batch_id: self.apply(add_line_numbers(df), batch_id),
            self.output,
            interval,
        )

    def apply(self, lines: DataFrame, batch_id: str) -> None:
        """Process one micro-batch of complete files, parsing the lines once for all three tables."""
        is_valid = F.col("verdict") == GOOD
        validated_df = (
            CsvBatch(lines)
            .lines.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
            .persist()
        )
        file_counts_df = validated_df.groupBy(*get_file_key_columns(lines)).agg(
            F.count_if(is_valid).alias("loaded_n"),
            F.count_if(is_valid & is_cancelled()).alias("cancelled_n"),
            F.count_if(F.col("verdict").isin(*REFUSALS)).alias("refused_n"),
        )
        try:
            self.appointments.append(get_valid_rows(validated_df), batch_id)
            self.quarantine.append(get_rejected_lines(validated_df), batch_id)
            self._ledger.append(file_counts_df, batch_id)
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        """Return the ledger of loaded, cancelled and rejected line counts per file."""
        return self._ledger.read()
