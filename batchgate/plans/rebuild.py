"""Rebuild a store from an export and reconcile every experiment against the original."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.log import with_experiment_lineage
from batchgate.operators.rules import ACCEPTED, get_first_failed_rule, rule_name
from batchgate.plans.export import UNLISTED_FOLDER, export_store
from batchgate.plans.ingest import ingest_folders
from batchgate.sources.store import Snapshot, Store

NOT_EXPORTED = "not_exported"
RESTORED = "restored"


def rebuild_store(old_store: Store, export_folder: str, new_store: Store) -> DataFrame:
    """Export ``old_store`` and create ``new_store`` from only the exported files and the gene list.

    Under ``export_folder``, batch folders are written to ``batches`` and skipped ids to ``skipped``.
    Rejections are recorded in the new store's journal. Returns each original experiment's ``outcome``
    (``restored``, ``not_exported`` or the rule that rejected its folder), whether the experiment itself
    caused the failure (``at_fault``), and its ingest id and result count in both stores.
    """
    snapshot = old_store.snapshot()
    new_store.create(snapshot["genes"])
    skipped = export_store(
        old_store, f"{export_folder}/batches", f"{export_folder}/skipped"
    )
    # Every stored experiment has a date, so the run date is never used.
    run = ingest_folders(new_store, f"{export_folder}/batches", date.today())

    folder_name = F.coalesce(
        F.col("old_ingest_id").cast("string"), F.lit(UNLISTED_FOLDER)
    )
    lineage = (
        _get_experiment_lineage(snapshot, "old_ingest_id", "n_results_before")
        .join(
            _get_experiment_lineage(run.after, "new_ingest_id", "n_results_after"),
            "experiment_id",
            "left",
        )
        .join(skipped, "experiment_id", "left")
        .join(
            get_first_failed_rule(run.findings.offences, "experiment_id"),
            "experiment_id",
            "left",
        )
        .join(
            run["receipts"].select("batch_id", "outcome"),
            folder_name == F.col("batch_id"),
            "left",
        )
    )
    is_skipped = F.isnotnull("reason")
    outcome = F.col("outcome")
    return lineage.select(
        "experiment_id",
        "old_ingest_id",
        F.when(is_skipped, NOT_EXPORTED)
        .when(outcome == ACCEPTED, RESTORED)
        .otherwise(outcome)
        .alias("outcome"),
        (is_skipped | rule_name("rule").eqNullSafe(outcome)).alias("at_fault"),
        "new_ingest_id",
        "n_results_before",
        F.zeroifnull("n_results_after").alias("n_results_after"),
    )


def _get_experiment_lineage(
    snapshot: Snapshot, ingest_id_col: str, n_results_col: str
) -> DataFrame:
    lineage = with_experiment_lineage(
        snapshot["experiments"], snapshot["de_results"], snapshot["ingest_log"]
    )
    return lineage.select("experiment_id", "ingest_id", "n_results").toDF(
        "experiment_id", ingest_id_col, n_results_col
    )
