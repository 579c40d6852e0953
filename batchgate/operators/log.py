"""The ingest log: one row per accepted batch, listing the experiments ingested from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.sources.scratch import materialize

ID_SEPARATOR = ";"


def build_log_entries(accepted_batches: DataFrame, ids: DataFrame) -> DataFrame:
    """Build log rows listing each batch's ``ids``. Batches must already have ``ingest_id`` and counts."""
    id_list = F.expr(
        f"listagg(experiment_id, '{ID_SEPARATOR}') WITHIN GROUP (ORDER BY experiment_id)"
    )
    ids_by_batch = ids.groupBy("batch_id").agg(id_list.alias("experiment_ids"))
    return accepted_batches.join(ids_by_batch, "batch_id", "left").select(
        "ingest_id", "n_experiments", "n_results", "n_results_dropped", "experiment_ids"
    )


def _explode_ids(ingest_log: DataFrame) -> DataFrame:
    experiment_id = F.explode(F.split("experiment_ids", ID_SEPARATOR))
    return ingest_log.select("ingest_id", experiment_id.alias("experiment_id"))


def get_logged_ids(ingest_log: DataFrame) -> DataFrame:
    """Return the distinct logged ``(ingest_id, experiment_id)``, ignoring empty ids from extra separators."""
    return _explode_ids(ingest_log).filter(F.col("experiment_id") != "").distinct()


def get_latest_ingests(ingest_log: DataFrame) -> DataFrame:
    """Return the latest ``ingest_id`` for each ``experiment_id``."""
    return (
        _explode_ids(ingest_log)
        .groupBy("experiment_id")
        .agg(F.max("ingest_id").alias("ingest_id"))
    )


def get_published_results(
    de_results: DataFrame, experiments: DataFrame, ingest_log: DataFrame
) -> DataFrame:
    """Return results of experiments that are both stored and logged, with ``ingest_id`` and ``date_added``."""
    published = get_latest_ingests(ingest_log).join(
        experiments.select("experiment_id", "date_added"), "experiment_id"
    )
    # Materialize first: Spark estimates a join's size as the product of its inputs and would broadcast the results.
    return de_results.join(materialize(published, "published"), "experiment_id").select(
        "gene_id", "experiment_id", "log2fc", "stat_value", "ingest_id", "date_added"
    )


def with_experiment_lineage(
    experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame
) -> DataFrame:
    """Add each experiment's result count, ``n_results``, and its latest ``ingest_id`` (null if not logged)."""
    counts = de_results.groupBy("experiment_id").agg(F.count("*").alias("n_results"))
    with_counts = experiments.join(counts, "experiment_id", "left").fillna(
        0, ["n_results"]
    )
    return with_counts.join(get_latest_ingests(ingest_log), "experiment_id", "left")
