"""Lightweight operations on individual paths, using the session's configured Hadoop file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including the scheme, without percent-encoding."""
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_vacant(self) -> bool:
        """Return whether this path is missing or is an empty folder."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder is missing. Not for large folders."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Move to ``target`` with a single rename. Raises ``FileExistsError`` instead of overwriting."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"Cannot create {target}")
            )

    def create_folder(self) -> None:
        """Create the folder if it does not already exist."""
        self._fs.mkdirs(self._path)


class TemporaryFolder(Location):
    """A newly created folder with a random name. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/batchgate-{uuid.uuid4().hex}")
        self.create_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for recursive deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
