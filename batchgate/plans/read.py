"""Read batch folders into typed DataFrames without ingesting them, and report unreadable files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.folder_checks import (
    find_unreadable_manifests,
    find_unreadable_results_files,
)
from batchgate.operators.staging import stage_manifest, cast_results
from batchgate.schema import RESULT_COLUMNS, STORED_COLUMNS
from batchgate.sources.folders import BatchFolders
from batchgate.sources.tables import write_parquet


def read_manifests(
    folders: BatchFolders, run_date: date, report_path: str
) -> DataFrame:
    """Read all manifest records and conform them to the store schema.

    Manifests that are malformed or contain an unparseable date are skipped and reported at ``report_path``.
    """
    manifests = folders.scan_manifests()
    unreadable_files = write_parquet(find_unreadable_manifests(manifests), report_path)
    readable_rows = manifests.records.join(unreadable_files, "batch_id", "left_anti")
    return stage_manifest(readable_rows, run_date).select("batch_id", *STORED_COLUMNS)


def read_results(folders: BatchFolders, report_path: str) -> DataFrame:
    """Read all results files into typed rows, adding the experiment id from each file name.

    Files that are malformed or contain an unparseable number are skipped and reported at ``report_path``.
    """
    results = folders.scan_results()
    unreadable_files = write_parquet(
        find_unreadable_results_files(results), report_path
    )
    readable_rows = results.records.join(
        unreadable_files, ["batch_id", "file_path"], "left_anti"
    )
    file_experiment_id = F.col("experiment_id").alias("file_experiment_id")
    return cast_results(readable_rows).select(
        "batch_id", file_experiment_id, *RESULT_COLUMNS
    )


def read_distinct_manifest_ids(folders: BatchFolders) -> tuple[DataFrame, DataFrame]:
    """Read only the ids from each manifest that parses as CSV and has an ``experiment_id`` column.

    Returns the ``batch_id`` of each such manifest and the distinct ``(batch_id, experiment_id)`` pairs.
    Only empty strings become null; 'NA' is treated as a regular id.
    """
    manifests = folders.scan_manifests(["experiment_id"])
    readable_files = manifests.files.filter(
        F.isnull("fault") & F.array_contains("header", "experiment_id")
    )
    id_rows = manifests.records.filter(F.isnotnull("experiment_id"))
    ids = id_rows.select(
        "batch_id", F.nullif("experiment_id", F.lit("")).alias("experiment_id")
    )
    return readable_files.select("batch_id"), ids.distinct()
