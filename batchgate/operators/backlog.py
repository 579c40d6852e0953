"""Determine the outcome of each queued batch as if the batches were loaded sequentially.

A *queue* is a DataFrame of ``(batch_id, turn)``, where ``turn`` is any sort key that orders the batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.admission import find_rejected_batches
from batchgate.operators.joins import join_dimension, union_all, with_group_aggregates
from batchgate.operators.ranking import with_rank
from batchgate.operators.rules import ACCEPTED, Rule, get_first_failed_rule, rule_name
from batchgate.operators.staging import count_manifest_ids
from batchgate.operators.validation import ValidationResult, check_batches
from batchgate.session import run_concurrently
from batchgate.sources.scratch import materialize


def order_by_arrival(batches: DataFrame) -> DataFrame:
    """Build a queue whose sort key is ``received_at``, then ``batch_id``."""
    return batches.select("batch_id", F.struct("received_at", "batch_id").alias("turn"))


def check_queued_batches(
    queue: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
) -> ValidationResult:
    """Validate each batch with ``check_batches``, treating ids from earlier accepted batches as stored."""
    return add_queue_conflicts(
        queue,
        manifest_rows,
        lambda: check_batches(manifest_rows, result_rows, genes, experiments),
    )


def add_queue_conflicts(
    queue: DataFrame,
    manifest_rows: DataFrame,
    validate_batches: Callable[[], ValidationResult],
) -> ValidationResult:
    """Run per-batch validation and add violations for ids claimed by an earlier accepted batch.

    Each added violation identifies the earlier batch in ``owner``, a struct of its ``turn`` and ``batch_id``.
    """
    validation, claims = run_concurrently(
        queue.sparkSession,
        validate_batches,
        lambda: _find_shared_claims(queue, manifest_rows),
    )
    valid_claims = join_dimension(
        claims, get_first_failed_rule(validation.offences), ["batch_id"], "left_anti"
    )
    accepted = valid_claims.join(
        find_rejected_batches(valid_claims), "batch_id", "left_anti"
    )
    owners = accepted.select(
        "experiment_id", F.struct("turn", "batch_id").alias("owner")
    )
    conflicts = (
        claims.join(owners, "experiment_id")
        .filter(F.col("owner.turn") < F.col("turn"))
        .drop("turn")
    )
    violations = conflicts.withColumns(
        {"rule": F.lit(Rule.ALREADY_STORED.value), "offender": F.col("experiment_id")}
    )
    return ValidationResult(
        union_all(validation.offences, materialize(violations, "offences")),
        validation.file_counts,
    )


def _find_shared_claims(queue: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Return the manifest ids that appear in multiple batches, with each batch's ``turn``."""
    claims = count_manifest_ids(manifest_rows).join(queue, "batch_id")
    claims = with_group_aggregates(
        claims, ["experiment_id"], is_shared=F.count("*") > 1
    )
    return materialize(claims.filter("is_shared").drop("is_shared"), "shared-claims")


def get_batch_outcomes(queue: DataFrame, validation: ValidationResult) -> DataFrame:
    """Return ``(batch_id, outcome, blocked_by)`` for each batch, given the result of ``check_queued_batches``."""
    rejected = validation.offences.groupBy("batch_id").agg(
        F.min("rule").alias("rule"), F.min("owner")["batch_id"].alias("blocked_by")
    )
    outcome = rule_name("rule", if_null=ACCEPTED)
    return queue.join(rejected, "batch_id", "left").select(
        "batch_id", outcome.alias("outcome"), "blocked_by"
    )


def build_receipts(
    queue: DataFrame, validation: ValidationResult, ingest_log: DataFrame
) -> DataFrame:
    """Return each batch's failed ``rule`` if rejected, or its ``ingest_id`` and counts to log if accepted.

    Accepted batches get consecutive ids in queue order, continuing from the highest id in the log.
    """
    # In an accepted batch, manifest rows map one-to-one to non-empty results files.
    counts = {
        "n_experiments": F.count("*"),
        "n_results": F.sum("n_complete"),
        "n_results_dropped": F.sum(F.col("n_rows") - F.col("n_complete")),
    }
    totals = validation.file_counts.groupBy("batch_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    outcomes = queue.join(
        get_first_failed_rule(validation.offences), "batch_id", "left"
    )
    ranked = with_rank(
        outcomes.withColumn("accepted", F.isnull("rule")), ["accepted"], ["turn"]
    )
    last_id = ingest_log.select(F.zeroifnull(F.max("ingest_id"))).scalar()
    return ranked.join(totals, "batch_id", "left").select(
        "batch_id",
        "rule",
        F.when(F.col("accepted"), last_id + F.col("rank")).alias("ingest_id"),
        *(F.when(F.col("accepted"), F.zeroifnull(name)).alias(name) for name in counts),
    )
