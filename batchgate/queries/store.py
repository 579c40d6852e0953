"""Queries that read, audit, repair and export the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import integrity, variants
from batchgate.operators.groups import group_into_studies
from batchgate.operators.joins import union_all
from batchgate.operators.log import get_logged_ids, get_published_results
from batchgate.operators.merging import preview_merges
from batchgate.plans.audit import audit_store
from batchgate.plans.export import export_store
from batchgate.plans.read import read_manifests, read_results
from batchgate.plans.rebuild import rebuild_store
from batchgate.plans.repair import repair_store
from batchgate.plans.withdraw import roll_back_ingests
from batchgate.queries.rehearsal import RUN_DATE, create_scratch_store
from batchgate.sources.folders import BatchFolders
from batchgate.sources.scratch import scratch_path
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables


def read_published_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored results of logged experiments with their ingest ids."""
    tables = Tables(spark, tables_dir)
    return get_published_results(
        tables["de_results"], tables["experiments"], tables["ingest_log"]
    )


def audit_experiment_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored experiments with a delta homoglyph in any audited column."""
    return variants.audit_experiments(Tables(spark, tables_dir)["experiments"])


def audit_result_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stored results for each id that contains a delta homoglyph."""
    return variants.audit_results(Tables(spark, tables_dir)["de_results"])


def audit_store_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both audit reports, and return the one-row summary."""
    return audit_store(
        create_scratch_store(Tables(spark, tables_dir)), scratch_path(spark, "audit")
    )["summary"]


def explain_stored_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the code points of each stored non-ASCII value, flagging homoglyphs and combining marks."""
    return variants.describe_non_ascii_cells(Tables(spark, tables_dir)["experiments"])


def preview_delta_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the ids a repair would merge, counting the results it would drop and how many of them conflict."""
    tables = Tables(spark, tables_dir)
    return preview_merges(tables["experiments"], tables["de_results"])


def repair_stored_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonicalize delta characters across the store and return all stored results."""
    return repair_store(create_scratch_store(Tables(spark, tables_dir)))["de_results"]


def reconcile_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each ingest log row against the current contents of the store."""
    tables = Tables(spark, tables_dir)
    return integrity.reconcile_log(
        tables["ingest_log"], tables["experiments"], tables["de_results"]
    )


def store_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored data that violates the integrity constraints enforced at ingest."""
    tables = Tables(spark, tables_dir)
    return integrity.audit_integrity(
        tables["genes"],
        tables["experiments"],
        tables["de_results"],
        tables["ingest_log"],
    )


def study_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stored experiments into studies linked by shared publications and dataset accessions."""
    return group_into_studies(Tables(spark, tables_dir)["experiments"])


def export_store_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store as batch folders, read them back with the ingest readers, and summarize each experiment."""
    output_folder = scratch_path(spark, "export")
    export_store(
        create_scratch_store(Tables(spark, tables_dir)),
        f"{output_folder}/batches",
        f"{output_folder}/skipped",
    )

    folders = BatchFolders.inside(spark, f"{output_folder}/batches")
    manifests = read_manifests(
        folders, RUN_DATE, f"{output_folder}/unreadable-manifests"
    )
    log2fc = F.when(~F.isnan("log2fc"), F.col("log2fc"))
    file_stats = (
        read_results(folders, f"{output_folder}/unreadable-results")
        .groupBy(F.col("file_experiment_id").alias("experiment_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(log2fc).alias("min_log2fc"),
            F.max(log2fc).alias("max_log2fc"),
        )
    )
    return manifests.join(file_stats, "experiment_id", "left").select(
        "experiment_id",
        F.col("batch_id").try_cast("bigint").alias("ingest_id"),
        "notes",
        "date_added",
        F.zeroifnull("n_rows").alias("n_rows"),
        "min_log2fc",
        "max_log2fc",
    )


def rebuild_store_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store, ingest the export into a new store, and report which experiments are not restored and why."""
    old_store = create_scratch_store(Tables(spark, tables_dir))
    new_store = Store(spark, scratch_path(spark, "store"))
    return rebuild_store(old_store, scratch_path(spark, "export"), new_store)


def withdraw_ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll back ingests whose log rows are inconsistent with the store, and summarize the remaining data per id."""
    inconsistent_ingests = reconcile_ingest_log(spark, tables_dir).filter(
        ~F.col("consistent")
    )
    snapshot = roll_back_ingests(
        create_scratch_store(Tables(spark, tables_dir)), inconsistent_ingests
    )
    id_occurrences = union_all(
        snapshot["experiments"].select("experiment_id", F.lit(True).alias("is_stored")),
        snapshot["de_results"].select("experiment_id", F.lit(True).alias("is_result")),
        get_logged_ids(snapshot["ingest_log"]),
    )
    return id_occurrences.groupBy("experiment_id").agg(
        (F.count("is_stored") > 0).alias("in_experiments"),
        F.count("is_result").alias("n_results"),
        F.max("ingest_id").alias("ingest_id"),
    )
