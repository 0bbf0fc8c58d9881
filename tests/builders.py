"""Builders for small test datasets."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    BOOKING_EVENTS_SCHEMA,
    CSV_FILES_SCHEMA,
    CSV_LINES_SCHEMA,
)
from slotlens.sources.inbox import TableInbox

NAN = float("nan")
DEFAULT_DATE = date(2025, 3, 1)
DEFAULT_TIMESTAMP = datetime(2025, 3, 1, 12)


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.fieldNames(), row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_appointment(
    center="A, XX",
    kind="Check",
    channel="Desk",
    day=DEFAULT_DATE,
    load=50.0,
    outcome="Completed",
) -> tuple:
    return center, kind, channel, day, load, outcome


def group(cancelled_n: int, n: int, **overrides) -> list[tuple]:
    """Build `n` appointment rows with the given field overrides, the first `cancelled_n` of which are cancelled."""
    return [
        make_appointment(
            **overrides, outcome="Cancelled" if i < cancelled_n else "Completed"
        )
        for i in range(n)
    ]


def appointments(spark: SparkSession, *groups: list[tuple]) -> DataFrame:
    return make_df(spark, APPOINTMENTS_SCHEMA, [row for rows in groups for row in rows])


def make_event(
    event_id,
    booking_id,
    changed_at=DEFAULT_TIMESTAMP,
    delay=timedelta(0),
    center="A, XX",
    kind="Check",
    load=50.0,
    **overrides,
) -> tuple:
    channel = overrides.get("channel", "Desk")
    outcome = overrides.get("outcome")
    replaces = overrides.get("replaces")
    slot = overrides.get("slot", DEFAULT_TIMESTAMP)
    return (
        event_id,
        booking_id,
        changed_at,
        changed_at + delay,
        center,
        kind,
        channel,
        slot,
        load,
        outcome,
        replaces,
        None,
    )


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, BOOKING_EVENTS_SCHEMA, list(rows))


def csv_lines(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, CSV_LINES_SCHEMA, rows)


def inbox(spark: SparkSession, *versions: tuple[int, str, list[str]]) -> TableInbox:
    """Build an inbox from (file ID, path, lines) tuples, where a higher ID means a later version."""
    file_rows = [
        (file_id, path, DEFAULT_TIMESTAMP + timedelta(hours=file_id))
        for file_id, path, _ in versions
    ]
    lines_df = csv_lines(spark, {file_id: lines for file_id, _, lines in versions})
    return TableInbox(make_df(spark, CSV_FILES_SCHEMA, file_rows), lines_df)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as tuples, preserving their order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of `df` as a multiset for order-insensitive comparison."""
    return Counter(rows(df, *columns))
