"""A persistent, directory-based table store. Later sessions can look up tables by name without a metastore."""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from slotlens.sources.filesystem import Folder
from slotlens.sources.stored import TableNotFoundError, VersionedTable

log = logging.getLogger(__name__)

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class TableStore:
    """Stores each table in a subdirectory named after it. Names are case-insensitive, as in SQL. Other files are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._own_copies: dict[str, Folder] = {}

    def names(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        subdirs = Folder(self.spark, self.folder).subfolders()
        return [
            name
            for name in subdirs
            if _TABLE_NAME_PATTERN.fullmatch(name) and self._table(name).exists()
        ]

    def store(self, name: str, df: DataFrame) -> int:
        """Create or replace a table with the schema of `df` and return the number of rows written.

        Readers see the previous version until the new one is committed. It is then deleted if this instance wrote it.
        The library never deletes data from other runs: those versions are logged and listed by `expired_paths`.
        """
        table = self._table(name)
        version_path = table.replace(df)
        if previous_version_dir := self._own_copies.get(name.lower()):
            previous_version_dir.remove()
        self._own_copies[name.lower()] = Folder(self.spark, version_path)
        log.info("Stored %d rows as %s", table.row_count(), name)
        if expired_paths := table.versions.superseded_paths():
            log.warning(
                "Copies of %s from earlier runs are no longer read and can be deleted: %s",
                name,
                expired_paths,
            )
        return table.row_count()

    def expired_paths(self) -> list[str]:
        """Return the directories of superseded versions and incomplete writes from earlier runs."""
        return [
            path
            for name in self.names()
            for path in self._table(name).versions.superseded_paths()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with. Raises `TableNotFoundError` if it does not exist."""
        if not self._table(name).exists():
            raise self._unknown(name)
        return self._table(name).read()

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against this store, registering the tables it references as temp views."""
        for name in set(self.names()) & set(_TABLE_NAME_PATTERN.findall(query.lower())):
            self.read(name).createOrReplaceTempView(name)
        try:
            return self.spark.sql(query)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            raise self._unknown(
                error.getMessageParameters()["relationName"].strip("`")
            ) from error

    def _table(self, name: str) -> VersionedTable:
        if not _TABLE_NAME_PATTERN.fullmatch(name.lower()):
            raise ValueError(
                f"a table's name is a letter followed by letters, digits and underscores, got {name!r}"
            )
        return VersionedTable(self.spark, f"{self.folder}/{name.lower()}")

    def _unknown(self, name: str) -> TableNotFoundError:
        return TableNotFoundError(
            f"no table named {name} has been stored in {self.folder}; it holds {self.names()}"
        )
