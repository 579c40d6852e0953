"""Batch folders on shared storage, read into the same raw table format used to stage other batches.

The folder name is the ``batch_id``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.filenames import (
    MANIFEST_PATH,
    RESULTS_FOLDER,
    is_results_file,
    results_path,
)
from batchgate.schema import MANIFEST_COLUMNS, RESULT_COLUMNS, SUBMISSION_KEY
from batchgate.session import run_concurrently
from batchgate.sources.csv_files import CsvScan, scan_csv, write_csv
from batchgate.sources.files import Directory, list_files, list_subfolders, write_files
from batchgate.sources.locations import Location
from batchgate.sources.scratch import materialize


@dataclass(frozen=True)
class BatchFolders:
    """A point-in-time listing of batch folders directly under ``root``."""

    root: Directory
    listing: DataFrame
    """``(folder, file_path, size)`` per file. A folder with no files has one row with null path and size."""

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BatchFolders:
        """List ``path`` as a single batch if it has a manifest or results; otherwise list its subfolders."""
        folder = Location(spark, path)
        results = Location(spark, path) / RESULTS_FOLDER
        # A results folder that contains a manifest is itself a batch that happens to have that name.
        is_batch = (folder / MANIFEST_PATH).exists() or (
            results.exists() and not (results / MANIFEST_PATH).exists()
        )
        return cls.single(spark, path) if is_batch else cls.inside(spark, path)

    @classmethod
    def inside(cls, spark: SparkSession, path: str) -> BatchFolders:
        """List each immediate subfolder of ``path`` as a batch."""
        if not Location(spark, path).exists():
            raise FileNotFoundError(path)
        root = Directory.at(spark, path)
        return cls._listed(list_subfolders(spark, root), root)

    @classmethod
    def single(cls, spark: SparkSession, path: str) -> BatchFolders:
        """List the folder at ``path`` as a single batch."""
        parent, name = posixpath.split(str(Location(spark, path)))
        folder_df = spark.range(1, numPartitions=1).select(F.lit(name).alias("folder"))
        return cls._listed(folder_df, Directory.at(spark, f"{parent}/"))

    @classmethod
    def _listed(cls, folders: DataFrame, root: Directory) -> BatchFolders:
        return cls(root, materialize(list_files(folders, root), "listing"))

    def batches(self) -> DataFrame:
        """Return ``(batch_id, turn)``, where ``turn`` is a sort key: numeric IDs by value, then the rest by name."""
        numeric_id = F.col("batch_id").try_cast("bigint")
        sort_key = F.struct(
            numeric_id.isNull().alias("is_named"),
            numeric_id.alias("number"),
            "batch_id",
        )
        return (
            self.listing.select(F.col("folder").alias("batch_id"))
            .distinct()
            .withColumn("turn", sort_key)
        )

    def without(self, batches: DataFrame) -> BatchFolders:
        """Return a copy that excludes folders whose ``batch_id`` is in ``batches``."""
        excluded_folders = batches.select(F.col("batch_id").alias("folder")).distinct()
        return BatchFolders(
            self.root, self.listing.join(excluded_folders, "folder", "left_anti")
        )

    def result_files(self) -> DataFrame:
        """Return ``(batch_id, file_name)`` for every results file, without opening any files."""
        return self._results_listing().select(
            F.col("folder").alias("batch_id"), _file_name()
        )

    def check(self) -> tuple[CsvScan, CsvScan]:
        """Validate the manifests and results files concurrently, without retaining their records."""
        spark = self.listing.sparkSession
        manifests, results = run_concurrently(
            spark, lambda: self.scan_manifests(()), lambda: self.scan_results(())
        )
        return manifests, results

    def scan_manifests(self, columns: Sequence[str] = MANIFEST_COLUMNS) -> CsvScan:
        """Read the manifests with ``scan_csv``, renaming ``folder`` to ``batch_id``."""
        scan = scan_csv(
            self.listing.filter(F.col("file_path") == MANIFEST_PATH), self.root, columns
        )
        return CsvScan(
            *(
                df.withColumnRenamed("folder", "batch_id")
                for df in (scan.files, scan.records)
            )
        )

    def scan_results(self, columns: Sequence[str] | None = RESULT_COLUMNS) -> CsvScan:
        """Read the results files with ``scan_csv``, renaming ``folder`` to ``batch_id`` and adding ``file_name``."""
        scan = scan_csv(self._results_listing(), self.root, columns)
        renamed_dfs = (
            df.withColumnRenamed("folder", "batch_id")
            for df in (scan.files, scan.records)
        )
        return CsvScan(*(df.select("*", _file_name()) for df in renamed_dfs))

    def _results_listing(self) -> DataFrame:
        return self.listing.filter(
            F.col("file_path").startswith(RESULTS_FOLDER)
            & is_results_file(_file_name())
        )


def _file_name() -> Column:
    return F.substr("file_path", F.lit(len(RESULTS_FOLDER) + 1)).alias("file_name")


def unpack_uploads(upload_files: DataFrame, path: str) -> int:
    """Write ``(upload_id, file_path, content)`` rows to one folder per upload under a new or empty ``path``."""
    files = upload_files.select(
        F.concat_ws("/", "upload_id", "file_path").alias("path"), "content"
    )
    return write_files(files, Directory.vacant(upload_files.sparkSession, path))


def write_batch_folders(
    manifest_rows: DataFrame, files: DataFrame, results: DataFrame, path: str
) -> int:
    """Write string columns as CSV to one folder per ``batch_id`` under a new or empty ``path``.

    ``files`` has one row per results file, keyed by ``batch_id`` and ``experiment_id``. ``results`` holds
    their records; a file with no records gets only a header. Returns the number of files written.
    """
    spark = manifest_rows.sparkSession
    root = Directory.vacant(spark, path)

    def write(
        file_keys: DataFrame,
        records: DataFrame,
        file_path: Column,
        columns: Sequence[str],
    ) -> int:
        return write_csv(
            file_keys,
            records,
            file_keys.columns,
            F.concat_ws("/", "batch_id", file_path),
            columns,
            root,
        )

    batches = (
        manifest_rows.select("batch_id").union(files.select("batch_id")).distinct()
    )
    return sum(
        run_concurrently(
            spark,
            lambda: write(
                batches, manifest_rows, F.lit(MANIFEST_PATH), MANIFEST_COLUMNS
            ),
            lambda: write(
                files.select(*SUBMISSION_KEY),
                results,
                results_path("experiment_id"),
                RESULT_COLUMNS,
            ),
        )
    )
