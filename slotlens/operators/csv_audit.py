"""Schema drift detection and column type inference for incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.functions.csv_text import unquote_field, parse_header, to_day, to_number
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import with_row_number
from slotlens.schema import APPOINTMENT_COLUMNS, OUTCOME
from slotlens.sources.intake import with_parsed_fields


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).select(
        "file_id", parse_header(F.col("line_text")).alias("names")
    )


def detect_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns and with the previous version of the file."""
    names = F.col("names")
    expected = F.lit(list(APPOINTMENT_COLUMNS))
    file_headers = files.join(_parse_headers(lines), "file_id", "left").withColumn(
        "names", F.coalesce(names, F.array())
    )
    # Self-join on the version number because `lag` would send all versions of a frequently rewritten path to one task.
    versions = with_row_number(
        file_headers, ["modified_at", "file_id"], by=["file_path"], name="version"
    )
    previous_versions = versions.select(
        "file_path",
        (F.col("version") + 1).alias("version"),
        names.alias("previous_names"),
    )
    status = (
        F.when(names == expected, "ok")
        .when(F.sort_array(names) == F.sort_array(expected), "reordered")
        .when(~F.arrays_overlap(names, expected), "no_header")
        .otherwise("changed")
    )
    return versions.join(previous_versions, ["file_path", "version"], "left").select(
        "file_id",
        "file_path",
        status.alias("status"),
        F.array_join(F.array_except(expected, names), ",").alias("missing_columns"),
        F.size(F.filter(names, lambda name: ~name.isin(*APPOINTMENT_COLUMNS)))
        .cast("long")
        .alias("extra_n"),
        (names != F.col("previous_names")).alias("differs_from_previous"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each file that has a header, using all of its well-formed records.

    A single value that fails to parse makes a column `string`. A column with no values is `unknown`.
    """
    headers = Lookup(
        _parse_headers(lines)
        .filter(F.array_contains("names", OUTCOME))
        .withColumn("width", F.size("names")),
        ["file_id"],
    )
    text = unquote_field(F.col("field"))
    counts = (
        with_parsed_fields(headers.join(lines.filter(F.col("line_no") != 1)))
        .filter("is_record")
        .select("file_id", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_id", "index")
        .agg(
            F.count_if(text.isNull()).alias("empty_n"),
            F.count(text).alias("filled_n"),
            F.count(to_number(text)).alias("number_n"),
            F.count(to_day(text)).alias("day_n"),
        )
    )
    inferred_type = (
        F.when(F.col("filled_n") == 0, "unknown")
        .when(F.col("filled_n") == F.col("number_n"), "double")
        .when(F.col("filled_n") == F.col("day_n"), "date")
        .otherwise("string")
    )
    return (
        headers.table.select(
            "file_id", F.posexplode("names").alias("index", "column_name")
        )
        .join(counts, ["file_id", "index"], "left")
        .fillna(0, ["empty_n", "filled_n"])
        .select(
            "file_id",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "empty_n",
            "filled_n",
        )
    )
