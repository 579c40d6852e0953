"""Queries over the uploaded batch folders on disk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators.folder_checks import (
    find_layout_and_manifest_errors,
    find_results_errors,
)
from batchgate.operators.joins import union_all
from batchgate.operators.log import with_experiment_lineage
from batchgate.operators.reconcile import summarize_matches
from batchgate.operators.staging import filter_result_files
from batchgate.plans import read
from batchgate.plans.canonicalize import canonicalize_folders
from batchgate.plans.diagnose import compare_folder_names, diagnose_folders
from batchgate.plans.ingest import check_folders, ingest_folders
from batchgate.queries.rehearsal import (
    RUN_DATE,
    restore_upload_id,
    create_scratch_store,
    unpack_uploads_to_scratch,
    list_upload_folders,
)
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.scratch import scratch_path
from batchgate.sources.tables import Tables, literal_path


def list_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract experiment ids from each upload's file names without opening the files."""
    result_files = list_upload_folders(Tables(spark, tables_dir)).result_files()
    return restore_upload_id(filter_result_files(result_files).select(*SUBMISSION_KEY))


def folder_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report uploaded folders and CSV files that cannot be read as a batch, with the reason for each."""
    folders = list_upload_folders(Tables(spark, tables_dir))
    manifests, results = folders.check()
    layout_and_manifest_errors = find_layout_and_manifest_errors(
        folders.batches(), manifests, folders.result_files()
    )
    return restore_upload_id(
        layout_and_manifest_errors.union(find_results_errors(results))
    )


def read_manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records of every readable uploaded manifest, conformed to the store schema."""
    folders = list_upload_folders(Tables(spark, tables_dir))
    return restore_upload_id(
        read.read_manifests(
            folders, RUN_DATE, scratch_path(spark, "unreadable-manifests")
        )
    )


def read_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed records from every readable uploaded results file, matching columns by header name."""
    folders = list_upload_folders(Tables(spark, tables_dir))
    return restore_upload_id(
        read.read_results(folders, scratch_path(spark, "unreadable-results"))
    )


def read_manifest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the distinct raw ids of each uploaded manifest, without applying a schema or missing-value tokens."""
    _, raw_ids = read.read_distinct_manifest_ids(
        list_upload_folders(Tables(spark, tables_dir))
    )
    return restore_upload_id(raw_ids)


def diagnose_batch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each upload's mismatches by ``section``: 1 unmatched files, 2 unmatched ids, 3 unfixable file names."""
    reports = diagnose_folders(
        list_upload_folders(Tables(spark, tables_dir)), scratch_path(spark, "diagnosis")
    )
    column_mapping = {
        "filename_id": "experiment_id",
        "csv_id": "experiment_id",
        "filename_codepoints": "codepoints",
        "csv_codepoints": "codepoints",
    }
    sections = (
        reports[name]
        .withColumnsRenamed(column_mapping)
        .withColumn("section", F.lit(section))
        for section, name in enumerate(
            ("unmatched_files", "unmatched_ids", "unfixable_files"), start=1
        )
    )
    return restore_upload_id(union_all(*sections)).select(
        "upload_id",
        "section",
        "experiment_id",
        "codepoints",
        "matches_after_normalization",
    )


def upload_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files, ids, exact matches and matches after normalization for each upload."""
    return restore_upload_id(
        summarize_matches(
            *compare_folder_names(list_upload_folders(Tables(spark, tables_dir)))
        )
    )


def upload_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report all violations the uploads would have if ingested in order, without ingesting them."""
    tables = Tables(spark, tables_dir)
    return restore_upload_id(
        check_folders(create_scratch_store(tables), unpack_uploads_to_scratch(tables))
    )


def canonicalize_batch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of every upload with canonical delta characters and report the outcome for each file."""
    uploads_path = unpack_uploads_to_scratch(Tables(spark, tables_dir))
    return restore_upload_id(
        canonicalize_folders(spark, uploads_path, scratch_path(spark, "cleaned")).report
    )


def ingest_batch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each upload atomically, in order, and report its outcome."""
    tables = Tables(spark, tables_dir)
    run = ingest_folders(
        create_scratch_store(tables), unpack_uploads_to_scratch(tables), RUN_DATE
    )
    return restore_upload_id(run["receipts"]).select(
        "upload_id",
        "outcome",
        "ingest_id",
        "n_experiments",
        "n_results",
        "n_results_dropped",
    )


def canonicalize_then_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonicalize and ingest the uploads, and return the newly added experiments."""
    tables = Tables(spark, tables_dir)
    run = ingest_folders(
        create_scratch_store(tables),
        unpack_uploads_to_scratch(tables),
        RUN_DATE,
        clean=True,
    )
    new_experiments = with_experiment_lineage(
        run["experiments"], run["de_results"], run["ingest_log"]
    )
    return new_experiments.join(
        restore_upload_id(run["receipts"]).select("ingest_id", "upload_id"), "ingest_id"
    ).select(
        "experiment_id",
        "upload_id",
        "ingest_id",
        "display_label",
        "genetic_background",
        "date_added",
        "n_results",
    )


def write_intake_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonicalize and ingest the uploads, and report each one's changes, outcome, violations and dropped rows."""
    tables = Tables(spark, tables_dir)
    report_path = scratch_path(spark, "intake-report")
    ingest_folders(
        create_scratch_store(tables),
        unpack_uploads_to_scratch(tables),
        RUN_DATE,
        clean=True,
        report_path=report_path,
    )
    return restore_upload_id(spark.read.parquet(literal_path(report_path)))
