"""Group related batches and experiments using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import as_text
from batchgate.functions.text import match_key
from batchgate.operators.components import with_component
from batchgate.operators.joins import with_group_aggregates
from batchgate.operators.ranking import with_rank
from batchgate.operators.staging import get_manifest_ids


def find_conflict_groups(batches: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Group batches that share a normalised experiment id, directly or transitively.

    Groups are independent, so each can be reviewed and loaded separately. ``group_id`` is the group's
    smallest ``batch_id``, and ``turn`` is a batch's arrival rank within the group.
    """
    claims = get_manifest_ids(manifest_rows).join(batches, "batch_id", "left_semi")
    links = claims.select("batch_id", match_key("experiment_id").alias("key"))
    grouped = with_component(
        batches.select("batch_id", "received_at"), links, "batch_id"
    )
    ranked = with_rank(grouped, ["component"], ["received_at", "batch_id"])
    labelled = with_group_aggregates(ranked, ["component"], group_id=F.min("batch_id"))
    return labelled.select(
        "batch_id", "group_id", "group_size", F.col("rank").alias("turn")
    )


def group_into_studies(experiments: DataFrame) -> DataFrame:
    """Group experiments that share a paper (``doi``) or a data deposit (``geo_id``), directly or transitively.

    ``study_id`` is the study's smallest ``experiment_id``.
    """
    sources = experiments.select(
        "experiment_id", as_text("doi").alias("doi"), as_text("geo_id").alias("geo_id")
    )
    links = sources.unpivot(
        "experiment_id", ["doi", "geo_id"], "kind", "source"
    ).filter(F.isnotnull("source"))
    aggregates = {
        "study_id": F.min("experiment_id"),
        "n_experiments": F.count("*"),
        "n_papers": F.count_distinct("doi"),
        "n_deposits": F.count_distinct("geo_id"),
    }
    grouped = with_component(sources, links, "experiment_id")
    return with_group_aggregates(grouped, ["component"], **aggregates).select(
        "experiment_id", *aggregates
    )
