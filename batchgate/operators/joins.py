"""Skew-tolerant join, aggregation and union helpers."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.sources.scratch import materialize

BROADCAST_ROWS = 100_000
PAIRS_PER_TASK = 20_000_000

_TILES_PER_TASK = 4


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialized DataFrame if it has too many rows to broadcast.

    The planner estimates from file size, and repeated ids compress so well that tens of millions of
    rows could fall under the default broadcast threshold.
    """
    return df if df.count() <= BROADCAST_ROWS else df.hint("merge")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a dimension that was just aggregated by the join keys.

    AQE splits skewed partitions only if both sides of the join come directly from a shuffle. An
    aggregate on the join keys would reuse its existing partitioning, so it is rebalanced first.
    Spark decides whether the dimension is small enough to broadcast.
    """
    return facts.join(dimension.hint("rebalance"), list(keys), how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group into one task.

    The keys must not be null.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_dimension(df, aggregated, keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = 200,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides, causing a large fan-out.

    Spark balances tasks by input size and would miss this skew, so both sides are counted first. Each
    key's right-side rows are hashed into tiles (salt buckets) of about ``tile_rows`` or more, a few per
    task that the key can occupy. The task count follows from ``pairs_per_task``, with at least one per core.
    """
    n_cores = left.sparkSession.sparkContext.defaultParallelism
    all_keys = union_all(
        left.select(*keys, F.lit(True).alias("is_left")), right.select(*keys)
    )
    n_left = F.count("is_left")
    n_right = F.count("*") - n_left
    n_pairs = n_left.cast("double") * n_right
    n_tiles = F.least(
        n_right / tile_rows,
        _TILES_PER_TASK * F.greatest(n_pairs / pairs_per_task, F.lit(n_cores)),
    )
    tiles = all_keys.groupBy(*keys).agg(
        F.ceil(n_tiles).alias("_n_tiles"), n_pairs.alias("n_pairs")
    )
    tiles = materialize(tiles.filter("n_pairs > 0"), "tiles")
    n_keys, total_pairs = tiles.agg(
        F.count("*"), F.zeroifnull(F.sum("n_pairs"))
    ).first()
    n_tasks = max(n_cores, math.ceil(total_pairs / pairs_per_task))

    tiles = (
        tiles.drop("n_pairs")
        if n_keys <= BROADCAST_ROWS
        else tiles.drop("n_pairs").hint("merge")
    )
    salted = right.join(tiles, list(keys)).withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), "_n_tiles")
    )
    replicated = left.join(tiles, list(keys)).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.col("_n_tiles") - 1))
    )
    # A sort-merge join preserves this partitioning and processes each tile while it is in the CPU cache.
    repartitioned = replicated.repartition(n_tasks, *keys, "_tile").hint("merge")
    return repartitioned.join(salted, [*keys, "_tile"]).drop("_tile", "_n_tiles")


def union_all(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
