"""Executor-side file listing and writing that preserves exact file names.

Spark's file sources skip empty files and names that start with '_' or '.', fail on names containing ':'
and generate their own output file names. Here the file name is the experiment ID, so tasks
access shared storage through Arrow's file systems instead.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchgate.sources.locations import Location

READ_BYTES = 1 << 20
ROWS_PER_BATCH = 10_000

_BYTES_PER_TASK = 128 << 20
_SPLITS_PER_TASK = 4

# Estimated cost of opening a file, expressed as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class Directory:
    """A serializable handle to a folder on shared storage. Tasks use it to access files by relative path."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Directory:
        """Return the folder at ``path``, resolved the same way Spark resolves paths."""
        scheme, remainder = str(Location(spark, path)).split(":", 1)
        return cls(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, safe='/:@')}"
        )

    @classmethod
    def vacant(cls, spark: SparkSession, path: str) -> Directory:
        """Return an output folder, creating it if needed. Raises ``FileExistsError`` if it is not empty."""
        location = Location(spark, path)
        if not location.is_vacant():
            raise FileExistsError(f"{location} is not empty")
        location.create_folder()
        return cls.at(spark, path)

    @cached_property
    def _storage(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of {self.uri}")
        filesystem, base_path = self._storage
        return filesystem, posixpath.join(base_path, path)

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subfolders."""
        filesystem, base_path = self._storage
        entries = filesystem.get_file_info(fs.FileSelector(base_path))
        return [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]

    def file_sizes(self, subfolder: str) -> dict[str, int]:
        """List ``subfolder`` recursively and return file sizes keyed by path relative to it."""
        filesystem, base_path = self._resolve(subfolder)
        entries = filesystem.get_file_info(
            fs.FileSelector(base_path, recursive=True, allow_not_found=True)
        )
        return {
            entry.path.removeprefix(f"{base_path}/"): entry.size
            for entry in entries
            if entry.is_file
        }

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading."""
        filesystem, full_path = self._resolve(path)
        return filesystem.open_input_file(full_path)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a task can safely run more than once."""
        filesystem, target_path = self._resolve(path)
        _, temp_path = self._resolve(f".draft-{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's input rows as dicts. Intended for inputs with one row per file or file block."""
    for batch in batches:
        yield from batch.to_pylist()


def list_subfolders(spark: SparkSession, root: Directory) -> DataFrame:
    """Return one ``folder`` row per immediate subfolder of ``root``, repartitioned across the cluster."""

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"folder": pa.array(root.subfolders(), pa.string())})

    listing = spark.range(1, numPartitions=1).mapInArrow(list_names, "folder string")
    return listing.repartition(spark.sparkContext.defaultParallelism, "folder")


def list_files(folders: DataFrame, root: Directory) -> DataFrame:
    """Return ``(folder, file_path, size)`` per file. A folder with no files gets one row with null path and size."""
    schema = pa.schema(
        {"folder": pa.string(), "file_path": pa.string(), "size": pa.int64()}
    )

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            row | {"file_path": path, "size": size}
            for row in iter_rows(batches)
            for path, size in (root.file_sizes(row["folder"]) or {None: None}).items()
        )
        while batch_rows := list(islice(entries, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return folders.mapInArrow(walk_folders, from_arrow_schema(schema))


@dataclass(frozen=True)
class ReadPlan:
    """The task count and split size for a distributed file read."""

    n_tasks: int
    piece_bytes: int
    largest_file: int

    @classmethod
    def of(cls, files: DataFrame) -> ReadPlan:
        """Build a plan from each file's ``size`` that uses every core and keeps tasks short."""
        total_bytes, max_size = (
            files.agg(F.sum(F.col("size") + _OPEN_COST_BYTES), F.max("size"))
            .fillna(0)
            .first()
        )
        n_tasks = max(
            files.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _BYTES_PER_TASK),
        )
        return cls(
            n_tasks,
            max(total_bytes // (n_tasks * _SPLITS_PER_TASK), READ_BYTES),
            max_size,
        )


def write_files(blocks: DataFrame, root: Directory) -> int:
    """Write ``(path, content)`` rows to files and return the file count. Each file's rows must be contiguous."""
    file_counts = blocks.mapInArrow(partial(_write_blocks, root), "n_files bigint")
    return file_counts.agg(F.sum("n_files")).first()[0] or 0


def _write_blocks(
    root: Directory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_files = 0
    for path, blocks in groupby(iter_rows(batches), itemgetter("path")):
        with root.create(path) as stream:
            stream.writelines(block["content"] for block in blocks)
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
