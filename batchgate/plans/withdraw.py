"""Roll back entire ingests so that their batches can be resubmitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.log import get_logged_ids
from batchgate.sources.scratch import materialize
from batchgate.sources.store import Snapshot, Store

WITHDRAWN = "withdrawn"


def roll_back_ingests(store: Store, ingest_ids: DataFrame) -> Snapshot:
    """Delete the log rows for the given ingest ids, along with the experiments and results they reference.

    Experiments also referenced by a remaining log row are retained. All tables are updated in a single
    version, and only files containing deleted rows are rewritten. The batch receipts are marked
    ``withdrawn``, making the batches eligible for ``retry_rejected``. Ingest ids not in the log are ignored.
    """
    snapshot = store.snapshot()
    log = snapshot["ingest_log"]
    withdrawn_log = materialize(
        log.join(ingest_ids, "ingest_id", "left_semi"), "withdrawn"
    )
    if withdrawn_log.isEmpty():
        return snapshot
    retained_ids = get_logged_ids(log.join(withdrawn_log, "ingest_id", "left_anti"))
    experiment_keys = materialize(
        get_logged_ids(withdrawn_log)
        .join(retained_ids, "experiment_id", "left_anti")
        .drop("ingest_id"),
        "removed-ids",
    )

    ingest_keys = withdrawn_log.select("ingest_id")
    base_snapshot = snapshot
    for name, keys in {
        "experiments": experiment_keys,
        "de_results": experiment_keys,
        "ingest_log": ingest_keys,
        "receipts": ingest_keys,
    }.items():
        base_snapshot = base_snapshot.without(name, keys)
    batches = (
        snapshot["receipts"]
        .join(ingest_keys, "ingest_id", "left_semi")
        .select("source", "batch_id")
    )
    return store.publish(
        base_snapshot,
        append={"receipts": batches.withColumn("outcome", F.lit(WITHDRAWN))},
    )
