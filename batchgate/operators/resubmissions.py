"""Handling of resubmissions: pending experiments whose id is already in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.joins import join_dimension, guard_broadcast
from batchgate.operators.screening import add_rejection_reason
from batchgate.operators.staging import (
    filter_result_files,
    get_loadable_rows,
    get_manifest_ids,
    cast_numeric_columns,
)
from batchgate.schema import RESULT_COLUMNS, RESULT_KEY, SUBMISSION_KEY
from batchgate.sources.scratch import materialize

# The source of a corrected result, in the sort order used to pick the latest correction.
LINEAGE_COLUMNS = ("source_received_at", "source_batch_id")


def _find_resubmitted_ids(
    manifest_rows: DataFrame, experiments: DataFrame
) -> DataFrame:
    return materialize(
        get_manifest_ids(manifest_rows).join(experiments, "experiment_id", "left_semi"),
        "resubmitted",
    )


def compare_with_store(
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    experiments: DataFrame,
    de_results: DataFrame,
) -> DataFrame:
    """Count the genes added, removed, changed and unchanged in each resubmitted experiment.

    The removed count is derived from the stored total, to avoid replicating stored rows per batch.
    """
    ids = _find_resubmitted_ids(manifest_rows, experiments)
    stored = de_results.join(ids, "experiment_id", "left_semi").select(
        *RESULT_KEY,
        F.col("log2fc").alias("stored_log2fc"),
        F.col("stat_value").alias("stored_stat_value"),
    )
    stored = materialize(stored, "stored-before")
    # Null for a gene that is not stored.
    is_same = F.when(
        F.isnotnull("stored_log2fc"),
        (F.col("log2fc") == F.col("stored_log2fc"))
        & F.equal_null("stat_value", "stored_stat_value"),
    )
    gene_diffs = (
        get_loadable_rows(result_rows, ids)
        .join(guard_broadcast(stored), list(RESULT_KEY), "left")
        .groupBy(*SUBMISSION_KEY, "gene_id")
        .agg(F.bool_and(is_same).alias("is_same"))
    )
    diff_counts = gene_diffs.groupBy(*SUBMISSION_KEY).agg(
        F.count_if(F.isnull("is_same")).alias("n_added"),
        F.count_if(~F.col("is_same")).alias("n_changed"),
        F.count_if("is_same").alias("n_same"),
    )
    totals = stored.groupBy("experiment_id").agg(F.count("*").alias("n_stored"))
    counts = join_dimension(
        ids.join(diff_counts, list(SUBMISSION_KEY), "left"),
        totals,
        ["experiment_id"],
        "left",
    ).fillna(0)
    n_removed = F.col("n_stored") - F.col("n_changed") - F.col("n_same")
    return counts.select(
        *SUBMISSION_KEY, "n_added", n_removed.alias("n_removed"), "n_changed", "n_same"
    )


def validate_corrections(
    result_rows: DataFrame,
    manifest_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
) -> DataFrame:
    """Return the raw rows of resubmitted experiments with a rejection ``reason``, null for valid corrections."""
    ids = _find_resubmitted_ids(manifest_rows, experiments)
    resubmitted = filter_result_files(result_rows).join(
        ids, list(SUBMISSION_KEY), "left_semi"
    )
    resubmitted = materialize(
        resubmitted.select(*SUBMISSION_KEY, *RESULT_COLUMNS), "resubmitted-rows"
    )
    return add_rejection_reason(
        resubmitted.withColumn("in_manifest", F.lit(True)), genes
    )


def get_latest_corrections(valid_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the most recently received typed values per gene and experiment, with ``LINEAGE_COLUMNS``."""
    version = F.struct(*LINEAGE_COLUMNS, "log2fc", "stat_value")
    return (
        cast_numeric_columns(valid_rows)
        .join(batches, "batch_id")
        .withColumnsRenamed(
            {"received_at": "source_received_at", "batch_id": "source_batch_id"}
        )
        .groupBy(*RESULT_KEY)
        .agg(F.max(version).alias("latest"))
        .select(
            *RESULT_KEY,
            "latest.log2fc",
            "latest.stat_value",
            *(f"latest.{name}" for name in LINEAGE_COLUMNS),
        )
    )
