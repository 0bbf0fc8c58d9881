"""Jobs that compute a single table and replace its previous version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotlens.operators.centers import scorecards
from slotlens.operators.estimates import estimate_rates_from_sample, stratified_sample
from slotlens.operators.quality import apply_term_mapping, build_term_mapping
from slotlens.scratch import materialize
from slotlens.sources.stored import PublishedTable, VersionedTable

# Identifies a row in a Parquet source. Unlike its position within a task, this does not depend on cluster size.
PARQUET_ROW_ID = ("_metadata.file_name", "_metadata.row_index")


def publish_scorecards(appointments: DataFrame, output: str) -> DataFrame:
    """Write the center scorecards to `output`/current, partitioned by region, and return them."""
    scorecards_df = scorecards(appointments)
    table = PublishedTable(appointments.sparkSession, output)
    table.replace(scorecards_df, partition_by=["region"])
    return table.read().select(*scorecards_df.columns)


def publish_standardized(
    appointments: DataFrame, glossary: DataFrame, output: str
) -> DataFrame:
    """Write a copy of the appointments with case and whitespace normalized, and return the applied term mapping."""
    mapping = materialize(build_term_mapping(appointments, glossary))
    VersionedTable(appointments.sparkSession, output).replace(
        apply_term_mapping(appointments, mapping)
    )
    return mapping


def publish_sample(
    appointments: DataFrame,
    output: str,
    per_cell: int = 2000,
    seed: int = 0,
    row_id: Sequence[str] = PARQUET_ROW_ID,
) -> DataFrame:
    """Write a weighted sample, stratified by type and bucket, and return the rate matrix estimated from it."""
    sample = stratified_sample(appointments, row_id, per_cell, seed)
    VersionedTable(appointments.sparkSession, output).replace(sample)
    return estimate_rates_from_sample(sample)
