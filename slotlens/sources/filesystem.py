"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet, with helpers for reading and writing small text files."""

    def __init__(self, spark: SparkSession, location: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order. If the path is a file, list only its name."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def subfolders(self) -> list[str]:
        return [
            name
            for name in self.names()
            if self._fs.isDirectory(self._make_path(self._path, name))
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._path, name))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target exists or the rename fails."""
        target = self._make_path(self._path, new_name)
        if self.has(new_name) or not self._fs.rename(
            self._make_path(self._path, name), target
        ):
            raise FileExistsError(f"could not create {target.toString()}")

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it to `name`."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._make_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in the current run."""
        self._fs.delete(self._path, True)
