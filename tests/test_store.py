"""Test TableStore, which manages named tables in a directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotlens.operators.quality import profile_columns
from slotlens.sources.store import TableStore
from slotlens.sources.stored import TableNotFoundError
from tests.builders import NAN, make_appointment, appointments, rows
from tests.failures import stopped_before_publishing


def count_rows_on_disk(folder: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_tables_and_schemas_persist_across_sessions_and_replaced_versions_are_deleted(
    spark, tmp_path
):
    (tmp_path / "notes").write_text("the caller's own")
    store = TableStore(spark, tmp_path)
    assert [
        store.store("Visits", spark.range(7)),
        store.store("other", spark.range(2)),
    ] == [7, 2]
    for _ in range(2):
        assert store.store("visits", appointments(spark, [make_appointment()] * 3)) == 3

    new_store = TableStore(spark.newSession(), tmp_path)
    assert (
        new_store.names() == ["other", "visits"]
        and new_store.read("visits").dtypes == appointments(spark).dtypes
    )
    assert rows(
        new_store.sql(
            "SELECT count(*), (SELECT max(id) FROM other) AS most FROM VISITS"
        )
    ) == [(3, 1)]
    assert (
        count_rows_on_disk(tmp_path) == 5
        and new_store.expired_paths() == []
        and (tmp_path / "notes").exists()
    )


def test_version_from_another_run_is_listed_as_expired_but_not_deleted(spark, tmp_path):
    TableStore(spark, tmp_path).store("visits", spark.range(7))
    new_store = TableStore(spark, tmp_path)
    new_store.store("visits", spark.range(3))
    [expired_path] = new_store.expired_paths()
    assert (
        new_store.read("visits").count() == 3
        and count_rows_on_disk(Path(expired_path)) == 7
    )


def test_interrupted_overwrite_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.store("visits", spark.range(7))
    for name in ("visits", "unfinished"):
        with stopped_before_publishing():
            store.store(name, spark.range(3))
    assert store.names() == ["visits"] and store.read("visits").count() == 7


def test_unknown_and_unsafe_table_names_raise_clear_errors(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(TableNotFoundError, match="no table named absent"):
        store.sql("SELECT * FROM absent")
    with pytest.raises(TableNotFoundError, match="no table named absent"):
        store.read("absent")
    with pytest.raises(ValueError, match="a table's name"):
        store.store("../beside", spark.range(1))


def test_profile_distinct_count_normalizes_nan_and_signed_zero(spark):
    source = appointments(
        spark, [make_appointment(load=load) for load in (NAN, NAN, 0.0, -0.0, None)]
    )
    assert rows(profile_columns(source))[4] == (
        "technician_utilization_pct",
        5,
        5,
        1,
        2,
    )
