"""Versioned tables with atomic commits.

Overwriting a directory in place makes the data unavailable during the write and loses it if the write fails. Instead,
Spark writes each change to a new directory, and a small commit record in `_versions` then lists the directories that
make up the table. Readers see the previous version until that record exists. Data is never deleted, and each location
supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotlens.sources.filesystem import Folder

VERSION_LOG_DIR = "_versions"
CURRENT_DIR = "current"
VERSION_DIR_PATTERN = re.compile(r"_?v(\d+)-[0-9a-f]{8}")
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")

Transform = Callable[[DataFrame], DataFrame]


class TableNotFoundError(LookupError):
    """Raised when a location has no committed version."""


class VersionLog:
    """Commit log for one location, with versions numbered from 1. A commit may store a batch ID to detect replays.

    The log directory is never listed, so a stream does not slow down as commits accumulate.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._spark = spark
        self._records = Folder(spark, f"{self.location}/{VERSION_LOG_DIR}")
        self._known = 0

    def number(self) -> int:
        """Return the latest version number, found by exponential search, or 0 if there are no commits."""
        step = 1
        while step:
            if self._records.has(f"{self._known + step}.json"):
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def latest(self) -> dict[str, Any]:
        if not self.number():
            raise TableNotFoundError(f"nothing has been stored at {self.location}")
        return self.record(self._known)

    def record(self, version: int) -> dict[str, Any]:
        return json.loads(self._records.read(f"{version}.json"))

    def has_batch(self, batch: str | None) -> bool:
        if batch is None:
            return False
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-' only, got {batch!r}"
            )
        return batch == self._latest_batch() or self._records.has(f"batch-{batch}")

    def new_folder(self) -> str:
        """Return a unique directory name for the next version, so a retry never collides with an earlier attempt."""
        return f"v{self.number() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def publish(
        self, folder: str, kind: str, batch: str | None = None, **metadata: Any
    ) -> None:
        """Commit a directory from `new_folder` as the latest version. Raises `FileExistsError` on a write conflict."""
        # The latest batch ID is read from its commit record, so it needs a marker file before that is superseded.
        previous_batch = self._latest_batch()
        if previous_batch is not None and not self._records.has(
            f"batch-{previous_batch}"
        ):
            self._records.create(f"batch-{previous_batch}", "")
        version = int(VERSION_DIR_PATTERN.fullmatch(folder)[1])
        self._records.create(
            f"{version}.json",
            json.dumps({"kind": kind, "folder": folder, "batch": batch, **metadata}),
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories that are safe to expire, excluding the latest version and any in-progress write."""
        commit = self.latest()
        in_use = {
            commit["folder"],
            *(part["folder"] for part in commit.get("parts", [])),
        }
        matches = filter(
            None,
            map(
                VERSION_DIR_PATTERN.fullmatch,
                Folder(self._spark, self.location).names(),
            ),
        )
        return [
            self.path(match[0])
            for match in matches
            if int(match[1]) <= self._known and match[0] not in in_use
        ]

    def _latest_batch(self) -> str | None:
        return self.latest()["batch"] if self.number() else None


class VersionedTable:
    """A Parquet table that supports overwrite and append. Writes with a batch ID are idempotent."""

    kind = "parquet"
    max_parts = 64

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.versions = VersionLog(spark, location)

    def exists(self) -> bool:
        return self.versions.number() > 0

    def has_batch(self, batch: str | None) -> bool:
        return self.versions.has_batch(batch)

    def paths(self) -> list[str]:
        """Return the data directories of the current version."""
        return [self._place(part["folder"]) for part in self._parts()]

    def row_count(self) -> int:
        """Return the number of rows in the current data directories, as recorded at write time."""
        return sum(part["rows"] for part in self._parts())

    def read(self) -> DataFrame:
        """Read the current version. Raises `TableNotFoundError` if nothing has been committed."""
        return self._read_parts(self._record())

    def replace(
        self, df: DataFrame, batch: str | None = None, partition_by: Sequence[str] = ()
    ) -> str | None:
        """Overwrite the table with `df` and return the new directory, or None if the batch was already committed.

        A table written with `partition_by` can be overwritten again, but not appended to.
        """
        return self._write(df, batch, kept=slice(0), partition_by=partition_by)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df` as a new part. Once `max_parts` is reached, the smaller recent parts are compacted first."""
        if len(self._parts()) >= self.max_parts and (
            compact_from := self._first_outweighed()
        ) < len(self._parts()):
            self._write(
                self._read_parts(self._record(), compact_from),
                None,
                kept=slice(compact_from),
            )
        self._write(df, batch, kept=slice(None))

    def compact(self) -> None:
        """Compact the table into a single directory that any reader can load directly."""
        if len(self._parts()) > 1:
            self.replace(self.read())

    def _record(self) -> dict[str, Any]:
        commit = self.versions.latest()
        if commit["kind"] != self.kind:
            raise TypeError(
                f"{self.versions.location} holds a {commit['kind']} result, not a {self.kind} table"
            )
        return commit

    def _parts(self) -> list[dict[str, Any]]:
        return self._record()["parts"] if self.exists() else []

    def _first_outweighed(self) -> int:
        """Return the index of the first part no larger than all later parts combined, or the part count if none is."""
        sizes = [part["rows"] for part in self._parts()]
        return next(
            (i for i, size in enumerate(sizes[:-1]) if sum(sizes[i + 1 :]) >= size),
            len(sizes),
        )

    def _new_folder(self) -> str:
        return self.versions.new_folder()

    def _place(self, folder: str) -> str:
        return self.versions.path(folder)

    def _read_parts(self, commit: dict[str, Any], first: int = 0) -> DataFrame:
        paths = [self._place(part["folder"]) for part in commit["parts"][first:]]
        return self._load(paths, StructType.fromJson(commit["schema"]))

    def _write(
        self,
        df: DataFrame,
        batch: str | None,
        kept: slice,
        partition_by: Sequence[str] = (),
    ) -> str | None:
        """Commit a version made of the existing parts selected by `kept` and a new part containing `df`."""
        folder = self._new_folder()
        observation = Observation()
        if self.has_batch(batch):
            return None
        retained_parts = self._parts()[kept]
        writer = df.observe(observation, F.count("*").alias("rows")).write
        self._save(
            writer.partitionBy(*partition_by) if partition_by else writer,
            self.versions.path(folder),
        )
        parts = [*retained_parts, {"folder": folder, "rows": observation.get["rows"]}]
        self.versions.publish(
            folder, self.kind, batch, parts=parts, schema=df.schema.jsonValue()
        )
        return self.versions.path(folder)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


class PublishedTable(VersionedTable):
    """A table for external tools, which exposes only the current version in a plain directory named `current`.

    Each version is written to a hidden staging directory and committed. The previous version is then renamed back to
    its original name and the new one is renamed to `current`, so nothing is deleted. An interrupted swap is completed
    by the next run.
    """

    kind = "published"

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        raise TypeError(
            f"a {self.kind} table is one folder, so it can only be replaced"
        )

    def replace(
        self, df: DataFrame, batch: str | None = None, partition_by: Sequence[str] = ()
    ) -> str | None:
        if self.exists():
            self._move_into_place()
        elif self._entries().has(CURRENT_DIR):
            raise FileExistsError(
                f"{self.versions.path(CURRENT_DIR)} exists and was not published by this job"
            )
        staging_path = super().replace(df, batch, partition_by)
        self._move_into_place()
        return staging_path and self.versions.path(CURRENT_DIR)

    def _entries(self) -> Folder:
        return Folder(self.spark, self.versions.location)

    def _new_folder(self) -> str:
        return f"_{super()._new_folder()}"

    def _place(self, folder: str) -> str:
        return super()._place(folder if self._entries().has(folder) else CURRENT_DIR)

    def _move_into_place(self) -> None:
        table_dir = self._entries()
        latest_folder = self._record()["folder"]
        if table_dir.has(latest_folder):
            if table_dir.has(CURRENT_DIR):
                table_dir.rename(
                    CURRENT_DIR,
                    self.versions.record(self.versions.number() - 1)["folder"],
                )
            table_dir.rename(latest_folder, CURRENT_DIR)


class MergedTable(VersionedTable):
    """A merge-on-read table with one row per key.

    `combine` reduces rows to one per key, for example by summing them or keeping the latest. A key whose combined row
    does not satisfy `is_live` is treated as deleted. With `order_by`, each part is sorted by that column, so filters
    on it can skip most of the data.

    Rewriting the table for every batch would make each write as expensive as the full history. Each batch is therefore
    stored as a separate part and combined with the others at read time. A part is compacted only once the later parts
    together are at least as large, which keeps both the part count and the rewrites per row logarithmic.
    """

    kind = "merged"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Transform,
        is_live: Column | str = "true",
        order_by: str = "",
    ):
        super().__init__(spark, location)
        self.combine = combine
        self.is_live = is_live
        self.order_by = order_by

    def read(self, key_filter: Transform = lambda df: df) -> DataFrame:
        """Read the current rows. `key_filter` is applied first, so only the selected keys have to be combined."""
        commit = self._record()
        df = key_filter(self._read_parts(commit))
        return (self.combine(df) if len(commit["parts"]) > 1 else df).filter(
            self.is_live
        )

    def merge(self, changes_df: DataFrame, batch: str | None) -> None:
        """Upsert `changes_df`, which must have one row per key."""
        compact_from = self._first_outweighed()
        if compact_from < len(self._parts()):
            changes_df = self.combine(
                self._read_parts(self._record(), first=compact_from).unionByName(
                    changes_df
                )
            )
        if self.order_by:
            changes_df = changes_df.orderBy(self.order_by)
        # Keep tombstones (rows that fail `is_live`) as long as an earlier part may contain the same key.
        self._write(
            changes_df if compact_from else changes_df.filter(self.is_live),
            batch,
            kept=slice(compact_from),
        )
