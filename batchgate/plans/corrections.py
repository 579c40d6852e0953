"""Upsert corrected results for stored experiments. Ingest itself never updates existing results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.joins import guard_broadcast, union_all
from batchgate.operators.resubmissions import (
    LINEAGE_COLUMNS,
    get_latest_corrections,
    validate_corrections,
)
from batchgate.schema import RESULT_KEY
from batchgate.sources.scratch import materialize
from batchgate.sources.store import Snapshot, Store


def upsert_corrections(
    store: Store, batches: DataFrame, manifest_rows: DataFrame, result_rows: DataFrame
) -> Snapshot:
    """Upsert the results resubmitted by pending batches, keeping the row from the latest batch for each key.

    Nothing is deleted, and only files containing a corrected experiment are rewritten. ``de_results``
    gains the lineage columns ``source_received_at`` and ``source_batch_id``, which are null for rows that
    were never corrected and prevent an out-of-order batch from overwriting a newer one. Invalid
    resubmitted rows are published in the same commit as ``unusable_corrections``.
    """
    snapshot = store.snapshot()
    pending_manifest_rows = manifest_rows.join(batches, "batch_id", "left_semi")
    validated = validate_corrections(
        result_rows, pending_manifest_rows, snapshot["genes"], snapshot["experiments"]
    )
    corrections = materialize(
        get_latest_corrections(validated.filter(F.isnull("reason")), batches),
        "corrections",
    )

    affected_rows, remaining = snapshot.take_out(
        "de_results", corrections.select("experiment_id")
    )
    if set(LINEAGE_COLUMNS) <= set(affected_rows.columns):
        corrections = materialize(
            _drop_stale_corrections(corrections, affected_rows), "corrections"
        )
    unchanged_rows = affected_rows.join(
        guard_broadcast(corrections), list(RESULT_KEY), "left_anti"
    )
    return store.publish(
        remaining,
        append={"de_results": union_all(unchanged_rows, corrections)},
        replace={"unusable_corrections": validated.filter(F.isnotnull("reason"))},
    )


def _drop_stale_corrections(
    corrections: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    stored_lineage = stored_rows.filter(F.isnotnull("source_batch_id")).select(
        *RESULT_KEY, F.struct(*LINEAGE_COLUMNS).alias("stored")
    )
    joined = corrections.join(stored_lineage.hint("merge"), list(RESULT_KEY), "left")
    return joined.filter(
        F.isnull("stored") | (F.struct(*LINEAGE_COLUMNS) >= F.col("stored"))
    ).drop("stored")
