"""Strict parsing of individual CSV lines.

Spark's CSV reader is permissive: it tolerates unclosed quotes and accepts values like `2025-3-7` or `NaN`. External
files need strict validation, so that a malformed line is rejected rather than loaded with shifted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field: either consecutive quoted segments, which covers escaped quotes, or unquoted text. The
# possessive quantifier prevents a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*")++|[^",]*'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split `line` into fields, preserving quotes and stopping where the line becomes malformed."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"\G,({_FIELD_PATTERN})"), 1
    )


def is_record(line: Column, fields: Column, field_count: Column) -> Column:
    """Return whether `line` is a complete RFC 4180 record of `field_count` fields, given its `split_raw_fields`."""
    return (F.size(fields) == field_count) & (F.array_join(fields, ",") == line)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field without trimming it. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def to_day(text: Column) -> Column:
    """Parse `text` as a yyyy-MM-dd date, returning null if it is malformed or not a valid date."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_number(text: Column) -> Column:
    """Parse `text` as a double if it is digits with an optional minus sign and fractional part, else return null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_header(line: Column) -> Column:
    """Split a header line into column names at every comma, preserving quotes, case and whitespace."""
    return F.split(line, ",")
