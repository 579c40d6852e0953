"""Queries on the experiment ids and file names of pending batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import reconcile, typos, variants
from batchgate.operators.staging import filter_result_files
from batchgate.schema import MANIFEST_COLUMNS
from batchgate.sources.tables import Tables


def _compare_table_ids(tables: Tables) -> DataFrame:
    return reconcile.compare_names(tables["result_files"], tables["manifest_rows"])


def unmatched_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find file names with no exact manifest id match, flagging those that match after normalization."""
    return reconcile.find_unmatched_files(_compare_table_ids(Tables(spark, tables_dir)))


def unmatched_manifest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find manifest ids that do not exactly match any results file name."""
    tables = Tables(spark, tables_dir)
    return reconcile.find_unmatched_ids(
        reconcile.list_names(tables["result_files"], tables["manifest_rows"])
    )


def unfixable_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find file names that match no manifest id even after normalization."""
    return reconcile.find_unfixable_files(_compare_table_ids(Tables(spark, tables_dir)))


def id_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files, ids, exact matches and matches after normalization for each pending batch."""
    tables = Tables(spark, tables_dir)
    return reconcile.summarize_matches(tables["batches"], _compare_table_ids(tables))


def file_rename_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan safe renames for look-alike file names and flag cases that need manual review."""
    return reconcile.plan_renames(_compare_table_ids(Tables(spark, tables_dir)))


def typo_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the most likely manifest id for each file name that normalization cannot fix."""
    return typos.suggest_ids(_compare_table_ids(Tables(spark, tables_dir)))


def discover_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count single-character substitutions in unfixable mismatches to identify candidate homoglyphs."""
    return typos.count_substitutions(_compare_table_ids(Tables(spark, tables_dir)))


def experiment_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each pending id or file as complete, missing, empty, unusable or not in the manifest."""
    tables = Tables(spark, tables_dir)
    return reconcile.file_coverage(
        tables["manifest_rows"], tables["result_files"], tables["result_rows"]
    )


def canonicalize_manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every delta homoglyph in the pending manifest rows with the Greek capital delta."""
    return variants.canonicalize_and_count(
        Tables(spark, tables_dir)["manifest_rows"], MANIFEST_COLUMNS
    )


def normalize_id_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every pending or stored spelling of an experiment id with its normalized key."""
    tables = Tables(spark, tables_dir)
    rows_with_ids = tables["manifest_rows"].filter(F.col("experiment_id") != "")
    file_ids = filter_result_files(tables["result_files"])
    return variants.count_spellings_per_key(
        rows_with_ids, file_ids, tables["experiments"], tables["de_results"]
    )


def lookalikes_of_stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pending ids that already exist in the store under a look-alike spelling."""
    tables = Tables(spark, tables_dir)
    return variants.find_stored_lookalikes(
        tables["manifest_rows"], tables["experiments"]
    )
