"""Deduplication of stored rows when ids that differ only by character variants are merged.

Among rows that share a key after the merge, the one whose original id is smallest by code point is
kept intact. The canonical delta character sorts before all its variants, so it always takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import replace_variants
from batchgate.operators.joins import guard_broadcast, with_group_aggregates
from batchgate.sources.scratch import materialize


def find_affected_ids(df: DataFrame) -> DataFrame:
    """Return ``(experiment_id, folded_id, collides)`` for ids that change or collide when variants are replaced."""
    ids = (
        df.select("experiment_id")
        .distinct()
        .withColumn("folded_id", replace_variants("experiment_id"))
    )
    ids = with_group_aggregates(ids, ["folded_id"], collides=F.count("*") > 1)
    return materialize(
        ids.filter(F.col("collides") | (F.col("experiment_id") != F.col("folded_id"))),
        "affected-ids",
    )


def _with_survivor(
    df: DataFrame,
    ids: DataFrame,
    other_keys: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return rows with colliding ids, adding a ``winner`` struct for the row retained per merged key."""
    collisions = guard_broadcast(
        materialize(df.join(ids.filter("collides"), "experiment_id"), "rivals")
    )
    return with_group_aggregates(
        collisions,
        ["folded_id", *other_keys],
        winner=F.min(F.struct("experiment_id", *value_cols)),
    )


def split_duplicates(
    df: DataFrame, ids: DataFrame, other_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows the merge retains and the duplicates it drops, both unchanged.

    ``ids`` comes from ``find_affected_ids``; ``df`` is keyed by ``experiment_id`` and ``other_keys``.
    """
    collisions = _with_survivor(df, ids, other_keys)
    duplicates = collisions.filter(
        F.col("experiment_id") != F.col("winner.experiment_id")
    ).select(*df.columns)
    duplicates = materialize(duplicates, "losers")
    deduplicated = df.join(
        guard_broadcast(duplicates), ["experiment_id", *other_keys], "left_anti"
    )
    return deduplicated.select(*df.columns), duplicates


def preview_merges(experiments: DataFrame, de_results: DataFrame) -> DataFrame:
    """Report, for each colliding id in either table, its result count and what a merge would drop.

    A dropped result counts towards ``n_conflicting`` if the retained row has different values.
    ``loses_experiment`` indicates whether the id's row in ``experiments`` would be dropped.
    """
    ids = find_affected_ids(
        experiments.select("experiment_id").union(de_results.select("experiment_id"))
    )
    is_dropped = F.col("experiment_id") != F.col("winner.experiment_id")
    is_same = F.equal_null("log2fc", "winner.log2fc") & F.equal_null(
        "stat_value", "winner.stat_value"
    )
    result_counts = (
        _with_survivor(de_results, ids, ["gene_id"], ["log2fc", "stat_value"])
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("n_results"),
            F.count_if(is_dropped).alias("n_lost"),
            F.count_if(~is_same).alias("n_conflicting"),
        )
    )
    colliding_experiments = _with_survivor(experiments.select("experiment_id"), ids, [])
    return (
        ids.filter("collides")
        .select("experiment_id", F.col("folded_id").alias("merged_id"))
        .join(result_counts, "experiment_id", "left")
        .join(
            colliding_experiments.select(
                "experiment_id", is_dropped.alias("loses_experiment")
            ),
            "experiment_id",
            "left",
        )
        .fillna(0)
        .fillna(False)
    )
