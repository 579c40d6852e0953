"""Canonicalize delta characters across a store, merging experiments stored under multiple spellings."""

from pyspark.sql import DataFrame

from batchgate.operators.merging import find_affected_ids, split_duplicates
from batchgate.operators.variants import AUDITED_COLUMNS, canonicalize_columns
from batchgate.session import run_concurrently
from batchgate.sources.store import Snapshot, Store


def repair_store(store: Store) -> Snapshot:
    """Canonicalize the variants detected by the audit, updating all three tables atomically.

    Rows removed by deduplication are appended unchanged to ``merged_experiments`` and ``merged_de_results``.
    In ``de_results``, only the files that contain an affected id are rewritten.
    """
    snapshot = store.snapshot()
    (experiments, duplicate_experiments), (
        results,
        duplicate_results,
        base_snapshot,
    ) = run_concurrently(
        store.spark,
        lambda: split_duplicates(
            snapshot["experiments"], find_affected_ids(snapshot["experiments"])
        ),
        lambda: _extract_affected_results(snapshot),
    )
    return store.publish(
        base_snapshot,
        replace={
            "experiments": canonicalize_columns(experiments, AUDITED_COLUMNS),
            "ingest_log": canonicalize_columns(
                snapshot["ingest_log"], ["experiment_ids"]
            ),
        },
        append={
            "de_results": canonicalize_columns(results, ["experiment_id"]),
            "merged_experiments": duplicate_experiments,
            "merged_de_results": duplicate_results,
        },
    )


def _extract_affected_results(
    snapshot: Snapshot,
) -> tuple[DataFrame, DataFrame, Snapshot]:
    """Return the retained and duplicate rows of the affected files, and the snapshot without those files."""
    affected_ids = find_affected_ids(snapshot["de_results"])
    rows, base_snapshot = snapshot.take_out(
        "de_results", affected_ids.select("experiment_id")
    )
    return *split_duplicates(rows, affected_ids, ["gene_id"]), base_snapshot
