"""Diagnose mismatches between file names and manifest ids in batch folders."""

from pyspark.sql import DataFrame

from batchgate.operators import reconcile
from batchgate.plans.read import read_distinct_manifest_ids
from batchgate.sources.folders import BatchFolders
from batchgate.sources.scratch import materialize
from batchgate.sources.tables import Tables


def compare_folder_names(folders: BatchFolders) -> tuple[DataFrame, DataFrame]:
    """Return the ``batch_id`` of each folder with readable manifest ids, and their ``reconcile.compare_names`` output."""
    batches, manifest_ids = read_distinct_manifest_ids(folders)
    result_files = folders.result_files().join(batches, "batch_id", "left_semi")
    return batches, reconcile.compare_names(result_files, manifest_ids)


def diagnose_folders(folders: BatchFolders, report_folder: str) -> dict[str, DataFrame]:
    """Write three mismatch reports, sorted by folder and id, and a summary. Return them keyed by name.

    Does not require a store, open results files or raise on a mismatch. Folders whose
    manifest ids cannot be read are skipped.
    """
    batches, names = compare_folder_names(folders)
    names = materialize(names, "names")
    reports = {
        "unmatched_files": reconcile.find_unmatched_files(names).orderBy(
            "batch_id", "filename_id"
        ),
        "unmatched_ids": reconcile.find_unmatched_ids(names).orderBy(
            "batch_id", "csv_id"
        ),
        "unfixable_files": reconcile.find_unfixable_files(names).orderBy(
            "batch_id", "filename_id"
        ),
        "summary": reconcile.summarize_matches(batches, names).orderBy("batch_id"),
    }
    return Tables(names.sparkSession, report_folder).write(reports)
