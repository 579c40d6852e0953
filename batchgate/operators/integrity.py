"""Check that a store still satisfies the ingest invariants after any external modifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import match_key
from batchgate.operators.joins import join_dimension, union_all, with_group_aggregates
from batchgate.operators.log import get_logged_ids
from batchgate.sources.scratch import materialize


def _count_rows_by_id(**tables: DataFrame) -> DataFrame:
    """Return per-table row counts for each ``experiment_id`` that appears in any of the tables."""
    tagged_dfs = (
        df.select("experiment_id", F.lit(True).alias(name))
        for name, df in tables.items()
    )
    return (
        union_all(*tagged_dfs)
        .groupBy("experiment_id")
        .agg(*(F.count(name).alias(name) for name in tables))
    )


def reconcile_log(
    ingest_log: DataFrame, experiments: DataFrame, de_results: DataFrame
) -> DataFrame:
    """Reconcile each ingest log entry with the data currently stored under the ids it lists."""
    stored_counts = _count_rows_by_id(n_stored=experiments, n_results=de_results)
    counts = (
        join_dimension(
            get_logged_ids(ingest_log), stored_counts, ["experiment_id"], "left"
        )
        .groupBy("ingest_id")
        .agg(
            F.count("*").alias("n_listed"),
            F.sum("n_stored").alias("n_found"),
            F.sum("n_results").alias("n_stored_results"),
        )
    )
    results_gap = F.col("n_results") - F.col("n_stored_results")
    n_listed = F.col("n_listed")
    is_consistent = (
        (F.col("n_experiments") == n_listed)
        & (F.col("n_found") == n_listed)
        & (results_gap == 0)
    )
    entries = ingest_log.join(counts, "ingest_id", "left").fillna(0)
    return entries.select(
        *counts.columns,
        results_gap.alias("results_gap"),
        is_consistent.alias("consistent")
    )


def audit_integrity(
    genes: DataFrame,
    experiments: DataFrame,
    de_results: DataFrame,
    ingest_log: DataFrame,
) -> DataFrame:
    """Return ``(finding, offender, n_results)`` for each experiment id or gene that violates an ingest invariant."""
    ids = _count_rows_by_id(
        n_stored=experiments, n_results=de_results, n_logged=get_logged_ids(ingest_log)
    )
    ids = materialize(ids.withColumn("key", match_key("experiment_id")), "stored-ids")
    ids = with_group_aggregates(ids, ["key"], n_spellings=F.sum("n_stored"))

    is_stored = F.col("n_stored") > 0
    has_results = F.col("n_results") > 0
    n_logged = F.col("n_logged")
    checks = {
        "results_without_experiment": has_results & ~is_stored,
        "experiment_without_results": is_stored & ~has_results,
        "unlogged_experiment": is_stored & (n_logged == 0),
        "logged_not_stored": ~is_stored & (n_logged > 0),
        "logged_twice": n_logged > 1,
        "ambiguous_id": is_stored & (F.col("n_spellings") > 1),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    id_findings = ids.select(
        finding.alias("finding"), F.col("experiment_id").alias("offender"), "n_results"
    )

    unknown_genes = (
        de_results.groupBy("gene_id").count().join(genes, "gene_id", "left_anti")
    )
    return id_findings.filter(F.isnotnull("finding")).union(
        unknown_genes.select(F.lit("unknown_gene"), "gene_id", "count")
    )
