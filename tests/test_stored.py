import pytest
from pyspark.sql import functions as F

from slotlens.sources import catalog
from slotlens.sources.filesystem import Folder
from slotlens.sources.stored import (
    MergedTable,
    TableNotFoundError,
    PublishedTable,
    VersionedTable,
    VersionLog,
)
from tests.builders import rows
from tests.failures import stopped_before_publishing


def add_up(df):
    return df.groupBy("id").agg(F.sum("n").alias("n"))


def test_reload_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    assert (
        catalog.create_or_replace_table(spark.range(4), "replaced", str(tmp_path)) == 4
    )
    assert (
        catalog.create_or_replace_table(spark.range(2), "replaced", str(tmp_path)) == 2
    )
    assert spark.table("replaced").count() == 2
    assert rows(
        catalog.run_sql(
            spark.newSession(), "SELECT count(*) FROM later", later=str(tmp_path)
        )
    ) == [(2,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_interrupted_initial_load_does_not_create_table(spark, tmp_path):
    with stopped_before_publishing():
        VersionedTable(spark, tmp_path).replace(spark.range(4))
    for location in (tmp_path, tmp_path / "absent"):
        with pytest.raises(TableNotFoundError, match="run the load first"):
            catalog.read_dataset(spark, str(location))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(spark.range(1), "1")
    with stopped_before_publishing():
        table.append(spark.range(10), "10")
    assert table.read().count() == 1
    for _ in range(2):
        table.append(spark.range(10), "10")
    assert table.read().count() == table.row_count() == 11


def test_superseded_paths_exclude_live_and_uncommitted_folders(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    replaced_paths = table.paths()
    table.replace(spark.range(2))
    table.append(spark.range(3))
    with stopped_before_publishing():
        table.append(spark.range(4))
    assert table.versions.superseded_paths() == replaced_paths


def test_append_keeps_part_count_bounded(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.max_parts = 4
    table.append(spark.range(100, 200), "all")
    [base_path] = table.paths()
    for batch_id in [*range(7), 0, 3]:
        table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
        assert len(table.paths()) <= 5 and table.paths()[0] == base_path
    assert sorted(rows(table.read())) == [
        (key,) for key in [*range(7), *range(100, 200)]
    ]


@pytest.mark.parametrize(
    "failing", ["name", "new_name"], ids=["moving the old aside", "moving the new in"]
)
def test_next_run_completes_publish_interrupted_during_rename(
    spark, tmp_path, monkeypatch, failing
):
    table = PublishedTable(spark, tmp_path)
    original_rename = Folder.rename
    table.replace(spark.range(1), "first")

    def failing_rename(folder, name, new_name):
        if {"name": name, "new_name": new_name}[failing] == "current":
            raise RuntimeError("stopped on purpose")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Folder, "rename", failing_rename)
        table.replace(spark.range(2), "second")
    assert table.read().count() == 2
    table.replace(spark.range(9), "second")
    assert (
        spark.read.parquet(f"{tmp_path}/current").count() == 2
        and len(table.versions.superseded_paths()) == 1
    )


def test_publish_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="not published by this job"):
        PublishedTable(spark, tmp_path).replace(spark.range(1))


def test_merge_bounds_part_count_and_stays_idempotent_across_compactions(
    spark, tmp_path
):
    table = MergedTable(spark, tmp_path, add_up)
    for batch_id in [100, 1, 2, 3, 4, 1]:
        table.merge(
            spark.range(batch_id).withColumn("n", F.lit(1).cast("long")), str(batch_id)
        )
        assert len(table.paths()) <= 3
    expected = [(0, 5), (1, 4), (2, 3), (3, 2), *((i, 1) for i in range(4, 100))]
    assert sorted(rows(table.read())) == expected
    table.compact()
    assert sorted(rows(spark.read.parquet(*table.paths()))) == expected


def test_small_batches_delete_keys_without_rewriting_base_part(spark, tmp_path):
    table = MergedTable(spark, tmp_path, add_up, is_live="n > 0")
    table.merge(spark.range(100).selectExpr("id", "1L AS n"), "all")
    [base_path] = table.paths()
    for key in range(6):
        table.merge(spark.range(key, key + 1).selectExpr("id", "-1L AS n"), str(key))
    assert table.paths()[0] == base_path and len(table.paths()) <= 4
    assert sorted(rows(table.read())) == [(key, 1) for key in range(6, 100)]


def test_read_dataset_rejects_merged_table(spark, tmp_path):
    MergedTable(spark, tmp_path, add_up).merge(
        spark.range(1).withColumn("n", F.col("id")), "1"
    )
    with pytest.raises(TypeError, match="merged"):
        catalog.read_dataset(spark, str(tmp_path))


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        VersionedTable(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_version_log_finds_latest_version_and_all_committed_batches(spark, tmp_path):
    for version in range(1, 20):
        writer = VersionLog(spark, tmp_path)
        writer.publish(writer.new_folder(), "note", str(version))
        assert VersionLog(spark, tmp_path).latest()["batch"] == str(version)
    assert [
        batch_id
        for batch_id in range(25)
        if VersionLog(spark, tmp_path).has_batch(str(batch_id))
    ] == list(range(1, 20))


def test_slower_concurrent_writer_fails_to_commit(spark, tmp_path):
    slow_writer = VersionLog(spark, tmp_path)
    fast_writer = VersionLog(spark, tmp_path)
    folder = slow_writer.new_folder()
    fast_writer.publish(fast_writer.new_folder(), "quick")
    with pytest.raises(FileExistsError):
        slow_writer.publish(folder, "slow")
    assert slow_writer.latest()["kind"] == "quick"
