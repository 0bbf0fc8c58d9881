"""Register persisted tables as temp views for SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.sources.csv_files import CsvTable, csv_scan
from slotlens.sources.filesystem import Folder
from slotlens.sources.stored import (
    VERSION_DIR_PATTERN,
    VERSION_LOG_DIR,
    TableNotFoundError,
    PublishedTable,
    VersionedTable,
    VersionLog,
)


def create_or_replace_table(df: DataFrame, name: str, location: str) -> int:
    """Create or replace the table at `location`, register it as temp view `name`, and return the number of rows written."""
    table = VersionedTable(df.sparkSession, location)
    table.replace(df)
    table.read().createOrReplaceTempView(name)
    return table.row_count()


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read the versioned table or export at `location`, falling back to plain Parquet or CSV files."""
    entries = Folder(spark, location).names()
    if VERSION_LOG_DIR in entries:
        table_classes = {
            table_class.kind: table_class for table_class in (CsvTable, PublishedTable)
        }
        return table_classes.get(
            VersionLog(spark, location).latest()["kind"], VersionedTable
        )(spark, location).read()
    visible_entries = [name for name in entries if not name.startswith(("_", "."))]
    if not visible_entries or any(map(VERSION_DIR_PATTERN.fullmatch, visible_entries)):
        raise TableNotFoundError(
            f"no table has been loaded at {location}; run the load first"
        )
    return (
        csv_scan(spark, location)
        if visible_entries[0].lower().endswith(".csv")
        else spark.read.parquet(location)
    )


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the table at `location` as temp view `name`."""
    read_dataset(spark, location).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, **locations: str) -> DataFrame:
    """Run a SQL query after registering each `name=location` keyword argument as a temp view."""
    for name, location in locations.items():
        register_table(spark, name, location)
    return spark.sql(sql)
