"""Dry-run validation of pending batches: what would be rejected, why, and what can still be ingested."""

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import backlog, rejections, rules, screening
from batchgate.operators.groups import find_conflict_groups
from batchgate.operators.validation import check_batches, check_manifests, check_results
from batchgate.plans import triage
from batchgate.sources.scratch import scratch_path
from batchgate.sources.tables import Tables


def _get_validation_inputs(tables: Tables) -> list[DataFrame]:
    return [
        tables[name]
        for name in ("manifest_rows", "result_rows", "genes", "experiments")
    ]


def manifest_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report all violations of the manifest rules in pending batches."""
    tables = Tables(spark, tables_dir)
    return rules.build_violation_report(
        check_manifests(tables["manifest_rows"], tables["experiments"])
    )


def result_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report all violations of the results rules in pending batches."""
    tables = Tables(spark, tables_dir)
    return rules.build_violation_report(
        check_results(
            tables["result_rows"], tables["manifest_rows"], tables["genes"]
        ).offences
    )


def validate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each pending batch independently, reporting its first failed rule and offending values, if any."""
    tables = Tables(spark, tables_dir)
    return rules.get_validation_results(
        tables["batches"], check_batches(*_get_validation_inputs(tables)).offences
    )


def backlog_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each pending batch's outcome if ingested in arrival order, and any earlier batch that blocks it."""
    tables = Tables(spark, tables_dir)
    queue = backlog.order_by_arrival(tables["batches"])
    return backlog.get_batch_outcomes(
        queue, backlog.check_queued_batches(queue, *_get_validation_inputs(tables))
    )


def batch_conflict_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pending batches that share experiment ids, directly or transitively."""
    tables = Tables(spark, tables_dir)
    return find_conflict_groups(tables["batches"], tables["manifest_rows"])


def rejections_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rejected batches and blocked rows per lab and month, with the most common rejection reason."""
    tables = Tables(spark, tables_dir)
    return rejections.rejections_by_sender(
        tables["batches"], check_batches(*_get_validation_inputs(tables))
    )


def canonicalization_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which pending batches would newly pass or fail validation after canonicalizing or normalizing ids."""
    tables = Tables(spark, tables_dir)
    return rejections.simulate_normalization(
        tables["batches"], *_get_validation_inputs(tables)
    )


def rename_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which pending batches would pass validation once look-alike file names match the manifest."""
    tables = Tables(spark, tables_dir)
    return rejections.simulate_renames(
        tables["result_files"], *_get_validation_inputs(tables)
    )


def duplicate_pair_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate genes in pending files, distinguishing exact duplicates from conflicting measurements."""
    tables = Tables(spark, tables_dir)
    return screening.summarize_duplicate_conflicts(
        tables["result_rows"], tables["manifest_rows"]
    )


def unknown_gene_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report unknown gene ids in pending batches, how much data they block, and the most likely known gene."""
    tables = Tables(spark, tables_dir)
    return screening.suggest_genes(
        tables["result_rows"], tables["manifest_rows"], tables["genes"]
    )


def quarantine_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid pending result rows and return them with their rejection reasons."""
    tables = Tables(spark, tables_dir)
    output_folder = scratch_path(spark, "quarantine")
    output_tables = triage.quarantine_rows(
        tables["result_rows"], tables["manifest_rows"], tables["genes"], output_folder
    )
    return output_tables["quarantined"]


def salvage_valid_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split pending batches into valid and invalid experiments, and return each experiment's verdict."""
    tables = Tables(spark, tables_dir)
    return triage.salvage_experiments(
        tables["batches"],
        *_get_validation_inputs(tables),
        scratch_path(spark, "salvage")
    )
