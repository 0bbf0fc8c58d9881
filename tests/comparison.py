"""Helpers for comparing a Spark result against an equivalent DuckDB query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order and types match, and that rows match in any order, with a float tolerance."""
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )
