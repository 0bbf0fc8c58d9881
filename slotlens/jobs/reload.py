"""Incrementally sync a stored table with an inbox whose files can be overwritten."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotlens.operators.counts import tally
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize_with_metrics
from slotlens.sources.filesystem import Folder
from slotlens.sources.inbox import Inbox, get_latest_files
from slotlens.sources.intake import CsvBatch, observe_status_counts, get_valid_rows
from slotlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)


class InboxMirror:
    """A table holding the rows of the latest accepted file for each path.

    `rows` is append-only, and each run tags its rows with a unique run ID. `paths` is the manifest: for each path it
    records the last file seen, the last file accepted and the run that loaded it. Only rows referenced by the manifest
    are visible. Committing `paths` therefore swaps the rows of all changed paths atomically, and rows from a run that
    was interrupted before the commit are never visible.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.rows = VersionedTable(spark, f"{location}/rows")
        self.paths = VersionedTable(spark, f"{location}/paths")

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        return {"rows", "paths"} <= set(Folder(spark, location).names())

    def read(self) -> DataFrame:
        """Return the current appointments with their `file_id` and `line_no`."""
        return self._live_rows().drop("run_id")

    def sync(self, inbox: Inbox) -> DataFrame:
        """Load new and changed files, and return the action taken and the current row count for each path.

        A file with an invalid header is reported as `refused`, and the stored rows for its path are left unchanged.
        """
        changed_files = get_latest_files(inbox.files)
        if self.paths.exists():
            seen_files = self.paths.read().select(
                "file_path", F.col("seen_file_id").alias("file_id")
            )
            changed_files = changed_files.join(
                seen_files, ["file_path", "file_id"], "left_anti"
            )
        changed_files, metrics = materialize_with_metrics(
            changed_files, files=F.count("*")
        )
        log.info("%d files are new or changed", metrics["files"])

        run_id = uuid.uuid4().hex
        if metrics["files"] or not self.paths.exists():
            csv_batch = CsvBatch(inbox.read_lines(changed_files), changed_files)
            observation = Observation()
            self.rows.append(
                get_valid_rows(
                    observe_status_counts(csv_batch.lines, observation)
                ).withColumn("run_id", F.lit(run_id))
            )
            self.paths.replace(self._paths_after(csv_batch.files, run_id))
            csv_batch.report(observation.get)

        action = (
            F.when(F.col("seen_run_id") != run_id, "unchanged")
            .when(F.col("loaded.run_id") == run_id, "loaded")
            .otherwise("refused")
        )
        return (
            self.paths.read()
            .select(
                "file_path",
                action.alias("action"),
                F.col("loaded.file_id").alias("loaded_file_id"),
                "loaded.n",
                "loaded.cancelled_n",
            )
            .fillna(0, ["n", "cancelled_n"])
        )

    def compact(self) -> None:
        """Rewrite `rows` without superseded rows, so that reads no longer have to scan them."""
        self.rows.replace(self._live_rows())

    def _live_rows(self) -> DataFrame:
        loaded_files = (
            self.paths.read()
            .select("loaded.file_id", "loaded.run_id")
            .filter(F.col("file_id").isNotNull())
        )
        return Lookup(loaded_files, ["file_id", "run_id"]).join(
            self.rows.read(), "left_semi"
        )

    def _paths_after(self, files: DataFrame, run_id: str) -> DataFrame:
        """Return the `paths` table with this run's `files` upserted. Only rows written by this run are counted."""
        appended_rows = self.rows.spark.read.parquet(self.rows.paths()[-1])
        load_info = F.struct(
            "file_id", F.lit(run_id).alias("run_id"), "n", "cancelled_n"
        )
        updates = files.join(tally(appended_rows, "file_id"), "file_id", "left").select(
            "file_path",
            F.col("file_id").alias("seen_file_id"),
            F.lit(run_id).alias("seen_run_id"),
            F.when(F.col("accepted"), load_info).alias("loaded"),
        )
        if not self.paths.exists():
            return updates
        joined = updates.alias("new").join(
            self.paths.read().alias("old"), "file_path", "full"
        )
        return joined.select(
            "file_path",
            *(
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in updates.columns[1:]
            ),
        )
