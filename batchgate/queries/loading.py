"""Queries that run individual ingest stages or the full pipeline on pending batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import staging
from batchgate.operators.log import get_latest_ingests
from batchgate.operators.ranking import with_rank
from batchgate.operators.reconcile import apply_renames, compare_names, plan_renames
from batchgate.operators.resubmissions import compare_with_store
from batchgate.plans.compact import compact
from batchgate.plans.corrections import upsert_corrections
from batchgate.plans.ingest import IngestRun, ingest_waiting, retry_rejected
from batchgate.queries.rehearsal import RUN_DATE, create_scratch_store
from batchgate.sources.scratch import materialize, scratch_path
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables


def stage_manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform pending manifest rows to the store schema, converting missing values to null and parsing dates."""
    return staging.stage_manifest(Tables(spark, tables_dir)["manifest_rows"], RUN_DATE)


def resolve_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast pending result rows and add the manifest id that matches each file name."""
    tables = Tables(spark, tables_dir)
    return staging.resolve_results(tables["result_rows"], tables["manifest_rows"])


def keep_complete_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pending result rows that have a gene, an experiment and a usable fold change."""
    tables = Tables(spark, tables_dir)
    return staging.get_loadable_rows(
        tables["result_rows"], staging.get_manifest_ids(tables["manifest_rows"])
    )


def drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows that ingest would drop from each pending results file, by reason."""
    tables = Tables(spark, tables_dir)
    return staging.drop_report(
        staging.count_file_rows(tables["result_rows"]), tables["manifest_rows"]
    )


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all pending batches in arrival order and return the new log rows with their batch ids."""
    tables = Tables(spark, tables_dir)
    run = ingest_waiting(
        create_scratch_store(tables),
        tables["batches"],
        tables["manifest_rows"],
        tables["result_rows"],
        RUN_DATE,
    )
    batches = run["receipts"].select("ingest_id", F.col("batch_id").cast("bigint"))
    return batches.join(run["ingest_log"], "ingest_id")


def create_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a new store from the gene list and pending batches, and return its experiments."""
    tables = Tables(spark, tables_dir)
    store = Store(spark, scratch_path(spark, "store"))
    store.create(tables["genes"])
    ingest_waiting(
        store,
        tables["batches"],
        tables["manifest_rows"],
        tables["result_rows"],
        RUN_DATE,
    )
    snapshot = store.snapshot()
    return snapshot["experiments"].join(
        get_latest_ingests(snapshot["ingest_log"]), "experiment_id"
    )


def retry_rejected_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the backlog, apply safe renames, retry rejected batches, and return both outcomes per batch."""
    tables = Tables(spark, tables_dir)
    store = create_scratch_store(tables)
    batches = tables["batches"]
    manifest_rows = tables["manifest_rows"]
    first_run = ingest_waiting(
        store, batches, manifest_rows, tables["result_rows"], RUN_DATE
    )
    renames = materialize(
        plan_renames(compare_names(tables["result_files"], manifest_rows)), "renames"
    )
    retry_run = retry_rejected(
        store,
        batches,
        manifest_rows,
        apply_renames(tables["result_rows"], renames),
        RUN_DATE,
    )

    def get_outcomes(run: IngestRun, prefix: str) -> DataFrame:
        receipts = run["receipts"].select(
            F.col("batch_id").cast("bigint"), "outcome", "ingest_id"
        )
        return receipts.toDF("batch_id", f"{prefix}_outcome", f"{prefix}_id")

    return (
        get_outcomes(first_run, "first")
        .join(get_outcomes(retry_run, "retry"), "batch_id", "left")
        .join(
            retry_run.after["ingest_log"],
            F.coalesce("first_id", "retry_id") == F.col("ingest_id"),
            "left",
        )
        .select("batch_id", "first_outcome", "retry_outcome", "ingest_id", "n_results")
    )


def compact_store(spark: SparkSession, tables_dir: str, n_runs: int = 3) -> DataFrame:
    """Ingest the backlog in several runs, compact the store, and return all results with their ingest id and date."""
    tables = Tables(spark, tables_dir)
    store = create_scratch_store(tables)
    ranked_batches = with_rank(
        tables["batches"].withColumn("line", F.lit(0)),
        ["line"],
        ["received_at", "batch_id"],
    )
    for run_index in range(n_runs):
        run_batches = ranked_batches.filter(
            F.floor((F.col("rank") - 1) * n_runs / F.col("group_size")) == run_index
        )
        ingest_waiting(
            store, run_batches, tables["manifest_rows"], tables["result_rows"], RUN_DATE
        )
    compact(store)

    snapshot = store.snapshot()
    dates = snapshot["experiments"].select("experiment_id", "date_added")
    lineage = materialize(
        get_latest_ingests(snapshot["ingest_log"]).join(dates, "experiment_id", "full"),
        "known-ids",
    )
    results = snapshot["de_results"]
    return results.join(lineage, "experiment_id", "left").select(
        *results.columns, "ingest_id", "date_added"
    )


def resubmission_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each resubmitted experiment's results with its stored results."""
    tables = Tables(spark, tables_dir)
    return compare_with_store(
        tables["manifest_rows"],
        tables["result_rows"],
        tables["experiments"],
        tables["de_results"],
    )


def upsert_resubmitted_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert corrected results for existing experiments and return all stored results."""
    tables = Tables(spark, tables_dir)
    store = create_scratch_store(tables)
    merged = upsert_corrections(
        store, tables["batches"], tables["manifest_rows"], tables["result_rows"]
    )
    return merged["de_results"].drop("source_received_at")
