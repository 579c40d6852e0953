"""Reconciliation of results file names against the ids in their batch's manifest.

These diagnostics use raw ids: only a null or empty cell counts as missing, so 'NA' is treated as an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.filenames import CSV_SUFFIX
from batchgate.functions.text import format_codepoints, match_key
from batchgate.operators.joins import union_all, with_group_aggregates
from batchgate.operators.staging import (
    count_file_rows,
    filter_result_files,
    get_manifest_ids,
)
from batchgate.schema import SUBMISSION_KEY

_ALL_ASCII = "(all ASCII)"


def list_names(result_files: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Return one row per batch and ``name``, flagged as a file stem (``is_file``), an id (``is_id``), or both.

    Blank ids are grouped under the name '', which no file can have.
    """
    stems = filter_result_files(result_files).select(
        *SUBMISSION_KEY, F.lit(True).alias("from_file")
    )
    ids = manifest_rows.select(*SUBMISSION_KEY, F.lit(False).alias("from_file"))
    return (
        stems.union(ids)
        .groupBy("batch_id", F.coalesce("experiment_id", F.lit("")).alias("name"))
        .agg(
            F.bool_or("from_file").alias("is_file"),
            F.bool_or(~F.col("from_file")).alias("is_id"),
        )
    )


def compare_names(result_files: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Return ``list_names`` with each name's match ``key`` and aggregates per batch and key.

    ``n_files`` and ``n_ids`` count the stems and ids with the key; ``first_id`` is the smallest such id.
    """
    return with_group_aggregates(
        list_names(result_files, manifest_rows).withColumn("key", match_key("name")),
        ["batch_id", "key"],
        n_files=F.count_if("is_file"),
        n_ids=F.count_if("is_id"),
        first_id=F.min(F.when(F.col("is_id"), F.col("name"))),
    )


def is_nonblank_id() -> Column:
    """Check whether a ``list_names`` row is an id other than the placeholder for blank cells."""
    return F.col("is_id") & (F.col("name") != "")


def find_unmatched_files(names: DataFrame) -> DataFrame:
    """Return stems from ``compare_names`` with no exact id match, flagging those that match once normalized."""
    return names.filter(~F.col("is_id")).select(
        "batch_id",
        F.col("name").alias("filename_id"),
        format_codepoints("name", _ALL_ASCII).alias("filename_codepoints"),
        (F.col("n_ids") > 0).alias("matches_after_normalization"),
    )


def find_unfixable_files(names: DataFrame) -> DataFrame:
    """Return stems from ``compare_names`` that match no id even after normalization, i.e. real typos."""
    fixable_col = "matches_after_normalization"
    return find_unmatched_files(names).filter(~F.col(fixable_col)).drop(fixable_col)


def find_unmatched_ids(names: DataFrame) -> DataFrame:
    """Return ids from ``list_names`` or ``compare_names`` that match no file stem exactly."""
    return names.filter(is_nonblank_id() & ~F.col("is_file")).select(
        "batch_id",
        F.col("name").alias("csv_id"),
        format_codepoints("name", _ALL_ASCII).alias("csv_codepoints"),
    )


def summarize_matches(batches: DataFrame, names: DataFrame) -> DataFrame:
    """Count each batch's files, distinct id values, and files matched before and after normalization."""
    is_file = F.col("is_file")
    counts = names.groupBy("batch_id").agg(
        F.count_if(is_file).alias("results_files"),
        F.count_if("is_id").alias("experiments_rows"),
        F.count_if(is_file & F.col("is_id")).alias("matched_raw"),
        F.count_if(is_file & (F.col("n_ids") > 0)).alias("matched_normalized"),
    )
    return batches.select("batch_id").join(counts, "batch_id", "left").fillna(0)


def plan_renames(names: DataFrame) -> DataFrame:
    """Build a rename plan for files from ``compare_names`` that match an id only after normalization.

    The ``action`` is 'rename' only if one file and one id share the key, so no rename overwrites a
    file. Otherwise it is 'ambiguous' (several ids) or 'clash' (several files) and needs manual review.
    """
    action = (
        F.when(F.col("n_ids") > 1, "ambiguous")
        .when(F.col("n_files") > 1, "clash")
        .otherwise("rename")
    )
    return names.filter(~F.col("is_id") & (F.col("n_ids") > 0)).select(
        "batch_id",
        F.concat("name", F.lit(CSV_SUFFIX)).alias("file_name"),
        action.alias("action"),
        F.when(action == "rename", F.concat("first_id", F.lit(CSV_SUFFIX))).alias(
            "new_file_name"
        ),
    )


def apply_renames(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Update ``file_name`` according to a plan from ``plan_renames``."""
    joined = df.join(plan, ["batch_id", "file_name"], "left")
    return joined.withColumn(
        "file_name", F.coalesce("new_file_name", "file_name")
    ).select(*df.columns)


def file_coverage(
    manifest_rows: DataFrame, result_files: DataFrame, result_rows: DataFrame
) -> DataFrame:
    """Reconcile manifests, file listings and row counts to distinguish missing, empty and unusable files."""
    combined = union_all(
        get_manifest_ids(manifest_rows).withColumn("in_manifest", F.lit(True)),
        filter_result_files(result_files).select(
            *SUBMISSION_KEY, F.lit(True).alias("file_listed")
        ),
        count_file_rows(result_rows),
    )
    coverage = combined.groupBy(*SUBMISSION_KEY).agg(
        *(
            (F.count(flag_col) > 0).alias(flag_col)
            for flag_col in ("in_manifest", "file_listed")
        ),
        *(
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in ("n_rows", "n_complete")
        ),
    )
    has_rows = F.col("n_rows") > 0
    status = (
        F.when(
            ~F.col("in_manifest"),
            F.when(has_rows, "orphan_file").otherwise("unused_file"),
        )
        .when(F.col("n_complete") > 0, "ok")
        .when(has_rows, "all_dropped")
        .when(F.col("file_listed"), "empty_file")
        .otherwise("no_file")
    )
    return coverage.withColumn("status", status)
