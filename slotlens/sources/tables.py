"""Readers for source tables, each stored in the data directory as a file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from slotlens.schema import TABLE_SCHEMAS, require_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema, if any, so a missing column is not read as nulls."""
    df = spark.read.parquet(table_path(data_dir, name))
    return require_schema(df, TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else df


def read_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appointments")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_events")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that includes old files. By default, Spark skips any a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from `path` using the given `schema`."""
    # The file source requires a literal path to be a directory. A glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
