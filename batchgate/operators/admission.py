"""First-come, first-served conflict resolution for batches that claim the same experiment ids.

A batch is admitted unless it shares an id with an earlier admitted batch. Rejected batches do not
block later ones, so each decision can depend on an arbitrarily long chain of earlier decisions.

Conflicting claims are range-partitioned by ``turn`` into partitions of bounded size. Each task resolves
the chains within its partition and leaves cross-partition dependencies undecided. Decided batches are
removed before the next pass, so a chain costs one pass per partition it spans rather than one per link.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.values import set_fingerprint
from batchgate.operators.joins import union_all, with_group_aggregates
from batchgate.sources.scratch import materialize

CLAIMS_PER_TASK = 250_000

# A batch's state within one partition. If a batch spans partitions, the highest value takes precedence.
_ADMITTED, _OPEN, _REFUSED = range(3)


def find_rejected_batches(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the ``batch_id`` of each batch that shares an id with an earlier admitted batch.

    ``claims`` holds distinct ``(batch_id, turn, experiment_id)`` rows; ``turn`` is the batch sort key.
    """
    undecided = claims.select(
        "batch_id", "turn", F.col("experiment_id").alias("contest")
    )
    rejected_dfs = []
    while (n_claims := undecided.count()) > claims_per_task:
        undecided = _merge_conflicts(undecided)
        admitted = _admit_by_slices(undecided, math.ceil(n_claims / claims_per_task))
        resolved_conflicts = undecided.join(admitted, "batch_id", "left_semi").select(
            "contest"
        )
        remaining = undecided.join(admitted, "batch_id", "left_anti")
        rejected = materialize(
            remaining.join(resolved_conflicts, "contest", "left_semi")
            .select("batch_id")
            .distinct(),
            "refused",
        )
        rejected_dfs.append(rejected)
        undecided = remaining.join(rejected, "batch_id", "left_anti")

    # The remaining claims fit in one partition, so there are no cross-partition dependencies.
    final_partition = undecided.repartition(1).withColumns(
        {"is_first": F.lit(True), "n_contests": F.lit(0)}
    )
    return union_all(
        *rejected_dfs,
        _sweep_slices(final_partition)
        .where(F.col("state") == _REFUSED)
        .select("batch_id"),
    )


def _merge_conflicts(claims: DataFrame) -> DataFrame:
    """Drop non-conflicting claims and merge conflicts among the same batches, which resolve identically."""
    claims = with_group_aggregates(
        claims, ["contest"], rivals=set_fingerprint("batch_id"), n_rivals=F.count("*")
    )
    conflicts = claims.where(F.col("n_rivals") > 1).select(
        "batch_id", "turn", F.col("rivals").alias("contest")
    )
    return materialize(conflicts.distinct(), "contests")


def _admit_by_slices(claims: DataFrame, n_partitions: int) -> DataFrame:
    """Return the batches that one pass confirms as admitted, which always include the earliest."""
    claims = with_group_aggregates(claims, ["contest"], first_turn=F.min("turn"))
    claims = with_group_aggregates(claims, ["batch_id"], n_contests=F.count("*"))
    claims = claims.withColumn("is_first", F.col("turn") == F.col("first_turn"))
    states = _sweep_slices(claims.repartitionByRange(n_partitions, "turn", "contest"))
    states = states.groupBy("batch_id").agg(F.max("state").alias("state"))
    return materialize(states.where(F.col("state") == _ADMITTED), "admitted")


def _sweep_slices(claims: DataFrame) -> DataFrame:
    sorted_claims = claims.sortWithinPartitions("turn").select(
        "batch_id", "contest", "is_first", "n_contests"
    )
    return sorted_claims.mapInPandas(
        _sweep_slice, claims.select("batch_id", F.lit(_OPEN).alias("state")).schema
    )


def _sweep_slice(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # For each conflict seen so far, the state it implies for the next batch involved.
    conflict_states: dict[str, int] = {}
    batch_states = []
    rows = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
    for batch_id, group in groupby(rows, attrgetter("batch_id")):
        claims = list(group)
        state = max(
            conflict_states.setdefault(c.contest, _ADMITTED if c.is_first else _OPEN)
            for c in claims
        )
        batch_states.append((batch_id, state))
        if state != _REFUSED:
            is_confirmed = state == _ADMITTED and len(claims) >= claims[0].n_contests
            conflict_states.update(
                (claim.contest, _REFUSED if is_confirmed else _OPEN) for claim in claims
            )
    if batch_states:
        yield pd.DataFrame(batch_states, columns=["batch_id", "state"])
