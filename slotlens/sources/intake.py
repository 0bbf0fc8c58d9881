"""Line-level validation and parsing of raw CSV text.

Each line gets one validation status in the `verdict` column. Lines are validated in place by joining a small lookup of
per-file header layouts, so a very large file is parallelized across tasks like any other data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from slotlens.functions.csv_text import (
    unquote_field,
    parse_header,
    is_record,
    split_raw_fields,
    to_day,
    to_number,
)
from slotlens.operators.joins import Lookup
from slotlens.schema import (
    APPOINTMENT_COLUMNS,
    APPOINTMENTS_SCHEMA,
    CHANNEL,
    DATE,
    UTILIZATION,
)

log = logging.getLogger(__name__)

HEADER_LINE = ",".join(APPOINTMENT_COLUMNS)

HEADER, GOOD = "header", "good"
BAD_HEADER, BAD_SHAPE, BAD_DATE, BAD_NUMBER = REFUSALS = (
    "bad_header",
    "bad_shape",
    "bad_date",
    "bad_number",
)
VALIDATION_STATUSES = (HEADER, GOOD, *REFUSALS)

_CONVERTERS = {DateType(): to_day, DoubleType(): to_number}


# Takes the column names in a file's header (line 1) and returns whether the file is accepted.
HeaderPredicate = Callable[[Column], Column]


def exact_header(names: Column) -> Column:
    """Check that the header has exactly the six appointment columns, in order."""
    return names == F.lit(list(APPOINTMENT_COLUMNS))


def any_layout(names: Column) -> Column:
    """Check for the required columns in any order, with no duplicates. `channel` is optional and extras are ignored."""
    required_columns = F.lit([name for name in APPOINTMENT_COLUMNS if name != CHANNEL])
    return (names == F.array_distinct(names)) & (
        F.size(F.array_except(required_columns, names)) == 0
    )


def all_columns_named(names: Column) -> Column:
    """Check that each of the six appointment columns appears exactly once, in any order. Extra columns are allowed."""
    known_columns = F.filter(names, lambda name: name.isin(*APPOINTMENT_COLUMNS))
    return F.sort_array(known_columns) == F.lit(sorted(APPOINTMENT_COLUMNS))


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for files and lines. The counts in `lines_by_verdict` sum to the total lines read."""

    file_n: int
    refused_file_n: int
    lines_by_verdict: Mapping[str, int]
    refused_files: DataFrame
    refused_lines: DataFrame

    @property
    def refused_line_n(self) -> int:
        return sum(self.lines_by_verdict[reason] for reason in REFUSALS)

    def __str__(self) -> str:
        counts = self.lines_by_verdict
        reasons = ", ".join(f"{counts[reason]:,} {reason}" for reason in REFUSALS)
        return (
            f"{self.file_n:,} files, {self.refused_file_n:,} refused; {sum(counts.values()):,} lines: "
            f"{counts[HEADER]:,} headers, {counts[GOOD]:,} good, {self.refused_line_n:,} refused ({reasons})"
        )


class CsvBatch:
    """CSV lines (`file_id`, `line_no`, `line_text`) validated against the declared appointments schema.

    A file is accepted if it has a header (line 1) that satisfies `accepts`; its columns are then resolved by name. If
    `files` is given, only lines from those files are read, and a file with no lines counts as rejected.
    """

    def __init__(
        self,
        lines: DataFrame,
        files: DataFrame | None = None,
        accepts: HeaderPredicate = exact_header,
    ):
        file_ids_df = (
            lines.select("file_id").distinct()
            if files is None
            else files.select("file_id")
        )
        layouts_df = file_ids_df.join(
            parse_header_layouts(lines, accepts), "file_id", "left"
        )
        self._files = files
        self._layouts = Lookup(
            layouts_df, ["file_id"], refused=F.count_if(F.isnull("width"))
        )
        self.lines = _validate_lines(self._layouts.join(lines)).select(
            *lines.columns, "verdict", *APPOINTMENT_COLUMNS
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with an `accepted` flag for whether its header passed validation."""
        status_df = self._layouts.table.select(
            "file_id", F.col("width").isNotNull().alias("accepted")
        )
        return (
            status_df if self._files is None else self._files.join(status_df, "file_id")
        )

    @property
    def refused_files(self) -> DataFrame:
        return self.files.filter(~F.col("accepted")).drop("accepted")

    @property
    def missing_columns(self) -> DataFrame:
        """The rejected files, each with a `missing_columns` array of the columns absent from its header."""
        missing_exprs = (
            F.when(F.coalesce(f"{name}_at", F.lit(-1)) < 0, name)
            for name in APPOINTMENT_COLUMNS
        )
        missing_df = self._layouts.table.select(
            "file_id", F.array_compact(F.array(*missing_exprs)).alias("missing_columns")
        )
        return self.refused_files.join(missing_df, "file_id")

    def report(self, status_counts: Mapping[str, int]) -> ValidationReport:
        """Log and return the validation report, given the line counts per status collected while reading the batch."""
        report = ValidationReport(
            file_n=self._layouts.metrics["rows"],
            refused_file_n=self._layouts.metrics["refused"],
            lines_by_verdict={
                status: status_counts.get(status, 0) for status in VALIDATION_STATUSES
            },
            refused_files=self.refused_files,
            refused_lines=get_rejected_lines(self.lines),
        )
        is_clean = not (report.refused_file_n or report.refused_line_n)
        log.log(logging.INFO if is_clean else logging.WARNING, "CSV intake: %s", report)
        return report


def get_file_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a line's source file: `file_id`, plus `file_path` if read from a directory."""
    return [name for name in ("file_id", "file_path") if name in lines.columns]


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows of `CsvBatch.lines` with their source file id and line number."""
    return validated_df.filter(F.col("verdict") == GOOD).select(
        "file_id", "line_no", *APPOINTMENT_COLUMNS
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines of `CsvBatch.lines` as raw text, with the first failed check as `reason`."""
    rejected_df = validated_df.filter(F.col("verdict").isin(*REFUSALS))
    return rejected_df.select(
        *get_file_key_columns(validated_df),
        "line_no",
        F.col("verdict").alias("reason"),
        "line_text",
    )


def observe_status_counts(
    validated_df: DataFrame, observation: Observation
) -> DataFrame:
    """Attach `observation` to `validated_df` so that writing the result also collects line counts per status."""
    return validated_df.observe(
        observation,
        *(
            F.count_if(F.col("verdict") == status).alias(status)
            for status in VALIDATION_STATUSES
        ),
    )


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add raw `fields` for lines with a non-null `width`, and an `is_record` flag for well-formed lines of that width."""
    text, width = F.col("line_text"), F.col("width")
    split_df = _with_pushdown_barrier(
        lines, {"fields": F.when(width.isNotNull(), split_raw_fields(text))}
    )
    return split_df.withColumn("is_record", is_record(text, F.col("fields"), width))


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add `columns` through a single-row generator to stop Catalyst from inlining them into downstream filters.

    Inlining would re-evaluate the regular expressions and make the generated code too large for the JVM to compile.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def parse_header_layouts(
    lines: DataFrame, accepts: HeaderPredicate = exact_header
) -> DataFrame:
    """Parse each file's header (line 1) into its field count (`width`, null if rejected) and the index of each column."""
    names = parse_header(F.col("line_text"))
    return lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.when(accepts(names), F.array_size(names)).alias("width"),
        *(
            (F.array_position(names, name) - 1).cast("int").alias(f"{name}_at")
            for name in APPOINTMENT_COLUMNS
        ),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add `verdict` and the six typed columns to lines already joined with their file's header layout."""
    converters = {
        field.name: _CONVERTERS[field.dataType]
        for field in APPOINTMENTS_SCHEMA
        if field.dataType in _CONVERTERS
    }
    text_columns = {
        f"{name}_text" if name in converters else name: unquote_field(
            F.get("fields", F.col(f"{name}_at"))
        )
        for name in APPOINTMENT_COLUMNS
    }
    typed_columns = {
        name: convert(F.col(f"{name}_text")) for name, convert in converters.items()
    }
    typed_df = _with_pushdown_barrier(
        with_parsed_fields(lines).withColumns(text_columns),
        {**typed_columns, "has_shape": F.col("is_record")},
    )
    status = (
        F.when(F.col("width").isNull(), BAD_HEADER)
        .when(F.col("line_no") == 1, HEADER)
        .when(~F.col("has_shape"), BAD_SHAPE)
        .when(F.col(DATE).isNull() & F.col(f"{DATE}_text").isNotNull(), BAD_DATE)
        .when(
            F.col(UTILIZATION).isNull() & F.col(f"{UTILIZATION}_text").isNotNull(),
            BAD_NUMBER,
        )
        .otherwise(GOOD)
    )
    return typed_df.withColumn("verdict", status)
