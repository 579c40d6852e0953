"""Audit the store for rows that contain a non-canonical delta character."""

from pyspark.sql import DataFrame

from batchgate.operators import variants
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables


def audit_store(store: Store, report_folder: str) -> dict[str, DataFrame]:
    """Write the experiment and result audit reports, sorted by id, without modifying the store.

    Returns both reports and the single-row ``summary``, keyed by name.
    """
    snapshot = store.snapshot()
    reports = Tables(store.spark, report_folder).write(
        {
            "experiment_variants": variants.audit_experiments(
                snapshot["experiments"]
            ).orderBy("experiment_id"),
            "result_variants": variants.audit_results(snapshot["de_results"]).orderBy(
                "experiment_id"
            ),
        }
    )
    return reports | {
        "summary": variants.summarize_audit(
            snapshot["experiments"], reports["result_variants"]
        )
    }
