"""Validate batches and load each one into the store atomically.

Regardless of the number of batches, a run scans their cells twice: once to validate them all, and once
to write those that passed. It then publishes everything as one new version of the store. A batch is
rejected for the first ``Rule`` it violates, in order of precedence: layout rules, manifest rules, then
results rules.

Besides ``experiments``, ``de_results`` and ``ingest_log``, the commit appends to three journal tables
that record the outcome of each batch, identified by ``source`` and ``batch_id``:

* ``receipts``: the outcome, plus the ``ingest_id`` and counts for an accepted batch;
* ``rejections``: one row per value violating the rule that rejected the batch;
* ``drop_report``: dropped row counts by results file and reason, for the batches that
  reached the row filtering stage.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators import backlog, folder_checks, staging
from batchgate.operators.intake import build_intake_report
from batchgate.operators.joins import BROADCAST_ROWS, union_all
from batchgate.operators.log import build_log_entries
from batchgate.operators.rules import ACCEPTED, Rule, count_violations, rule_name
from batchgate.operators.validation import (
    ValidationResult,
    check_manifests,
    check_results,
)
from batchgate.plans.canonicalize import copy_canonical
from batchgate.schema import JOURNAL_SCHEMAS, STORED_COLUMNS, SUBMISSION_KEY
from batchgate.session import run_concurrently
from batchgate.sources.folders import BatchFolders
from batchgate.sources.locations import Location
from batchgate.sources.scratch import materialize, scratch_path
from batchgate.sources.store import Snapshot, Store
from batchgate.sources.tables import write_parquet

WAITING = "waiting"

_MAX_OFFENDERS_IN_MESSAGE = 20


@dataclass(frozen=True)
class IngestRun:
    """The result of an ingest run. ``run[name]`` returns the rows it appended to that table."""

    before: Snapshot
    after: Snapshot
    findings: ValidationResult | None = None
    """The validation result, or None if there were no batches. Readable only while the scratch space exists."""

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.after.since(self.before, table_name)


class BatchRejected(Exception):
    """Raised when a batch violates ``rule``. The message lists the first violations; ``offenders`` and the report list all."""

    def __init__(self, rule: str, offenders: DataFrame, drop_report: DataFrame):
        self.rule = rule
        self.offenders = offenders
        self.drop_report = drop_report
        preview = [
            row.offender
            for row in offenders.orderBy("offender").take(_MAX_OFFENDERS_IN_MESSAGE)
        ]
        n_omitted = offenders.count() - len(preview)
        super().__init__(
            f"{rule}: {', '.join(preview)}"
            + (f" and {n_omitted} more" if n_omitted else "")
        )


@dataclass(frozen=True)
class _ValidatedBatches:
    """A queue of batches with their raw rows and validation result. The rows may include other batches."""

    source: str
    line: DataFrame
    manifest_rows: DataFrame
    result_rows: DataFrame
    findings: ValidationResult


def ingest_folder(
    store: Store,
    batch_folder: str,
    run_date: date,
    clean: bool = False,
    report_path: str | None = None,
) -> IngestRun:
    """Load one batch folder, or raise ``BatchRejected`` and leave the store unchanged.

    If ``clean`` is set, load a copy with canonicalized delta characters. Whether the batch is accepted or
    rejected, the full output of ``build_intake_report`` is written to ``report_path``, which must not exist.
    If layout or manifest validation fails, no results file is opened for loading.
    """
    before = store.snapshot()
    folder, cleaning_report = _prepare_folders(
        BatchFolders.single(store.spark, batch_folder), clean, report_path
    )
    validated = _validate_folders(before, folder, source=batch_folder)
    rows_to_append = _build_rows_to_append(before, validated, run_date)
    outcome = rows_to_append["receipts"].first().outcome
    if outcome != ACCEPTED:
        _write_report(rows_to_append, cleaning_report, report_path)
        raise BatchRejected(
            outcome,
            rows_to_append["rejections"].select("offender", "n_rows"),
            rows_to_append["drop_report"],
        )
    run = IngestRun(
        before, store.publish(before, append=rows_to_append), validated.findings
    )
    _write_report(run, cleaning_report, report_path)
    return run


def ingest_folders(
    store: Store,
    uploads_folder: str,
    run_date: date,
    clean: bool = False,
    report_path: str | None = None,
) -> IngestRun:
    """Load every subfolder in name order, as in ``ingest_folder``. A rejected batch does not block the others."""
    before = store.snapshot()
    folders, cleaning_report = _prepare_folders(
        BatchFolders.inside(store.spark, uploads_folder), clean, report_path
    )
    run = _commit_batches(
        before, _validate_folders(before, folders, source=uploads_folder), run_date
    )
    _write_report(run, cleaning_report, report_path)
    return run


def check_folders(store: Store, uploads_folder: str) -> DataFrame:
    """Dry-run a batch folder or a parent of batch folders, reporting violations of every rule, not just the first.

    This lets submitters fix a batch in one pass. Only cascading violations caused by a missing or
    unreadable file are omitted. Returns ``(batch_id, rule, offender, n_rows)``.
    """
    folders = BatchFolders.at(store.spark, uploads_folder)
    violations = _validate_folders(
        store.snapshot(), folders, uploads_folder, open_all=True
    ).findings.offences
    return count_violations(
        folder_checks.drop_cascading_violations(violations)
    ).withColumn("rule", rule_name("rule"))


def ingest_waiting(
    store: Store,
    batches: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    run_date: date,
    source: str = WAITING,
) -> IngestRun:
    """Load pending batches from raw tables in arrival order.

    Batches from this ``source`` that already have a receipt are skipped, including rejected ones; use
    ``retry_rejected`` for those. Receipts are committed atomically with the data, so the job is idempotent
    and can be rerun after a failure at any point.
    """
    before = store.snapshot()
    pending = _join_receipts(
        batches, before["receipts"].filter(F.col("source") == source), "left_anti"
    )
    validated = _validate_pending_batches(
        before, pending, manifest_rows, result_rows, source
    )
    return (
        _commit_batches(before, validated, run_date)
        if validated
        else IngestRun(before, before)
    )


def retry_rejected(
    store: Store,
    batches: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    run_date: date,
    source: str = WAITING,
) -> IngestRun:
    """Retry the ``batches`` that were previously rejected or withdrawn, keeping their original ids.

    Each is fully revalidated against the current snapshot. The new attempt replaces the old one in
    the journal, so a batch always has one receipt. Accepted and unknown batches are skipped.
    """
    snapshot = store.snapshot()
    retryable_receipts = snapshot["receipts"].filter(
        (F.col("source") == source) & (F.col("outcome") != ACCEPTED)
    )
    validated = _validate_pending_batches(
        snapshot,
        _join_receipts(batches, retryable_receipts, "left_semi"),
        manifest_rows,
        result_rows,
        source,
    )
    if not validated:
        return IngestRun(snapshot, snapshot)
    retry_keys = validated.line.select(
        F.lit(source).alias("source"), F.col("batch_id").cast("string")
    )
    for table_name in JOURNAL_SCHEMAS:
        snapshot = snapshot.without(table_name, retry_keys)
    return _commit_batches(snapshot, validated, run_date)


def _join_receipts(batches: DataFrame, receipts: DataFrame, how: str) -> DataFrame:
    processed_ids = receipts.select(F.col("batch_id").alias("settled_id"))
    return batches.join(
        processed_ids, F.col("batch_id").cast("string") == F.col("settled_id"), how
    )


def _validate_pending_batches(
    snapshot: Snapshot,
    batches: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    source: str,
) -> _ValidatedBatches | None:
    queue = materialize(backlog.order_by_arrival(batches), "line")
    n_batches, min_batch_id, max_batch_id = queue.agg(
        F.count("*"), F.min("batch_id"), F.max("batch_id")
    ).first()
    if not n_batches:
        return None

    # The range predicate is pushed down to the Parquet scan, so a small run need not read the whole backlog.
    in_range = F.col("batch_id").between(min_batch_id, max_batch_id)
    manifest_rows = manifest_rows.filter(in_range)
    result_rows = result_rows.filter(in_range)
    # Validation results for other batches are ignored, so filtering out their rows is not worth a shuffle by batch.
    if n_batches <= BROADCAST_ROWS:
        result_rows = result_rows.join(
            F.broadcast(queue.select("batch_id")), "batch_id", "left_semi"
        )
    validation_result = backlog.check_queued_batches(
        queue, manifest_rows, result_rows, snapshot["genes"], snapshot["experiments"]
    )
    return _ValidatedBatches(
        source, queue, manifest_rows, result_rows, validation_result
    )


def _prepare_folders(
    folders: BatchFolders, clean: bool, report_path: str | None
) -> tuple[BatchFolders, DataFrame | None]:
    """Return the folders to load and the cleaning report, if any. Fail fast if ``report_path`` already exists."""
    spark = folders.listing.sparkSession
    if report_path and Location(spark, report_path).exists():
        raise FileExistsError(report_path)
    if not clean:
        return folders, None
    canonical_copy = copy_canonical(folders, scratch_path(spark, "cleaned"))
    return canonical_copy.folders, canonical_copy.report


def _write_report(
    journal: IngestRun | dict[str, DataFrame],
    cleaning_report: DataFrame | None,
    path: str | None,
) -> None:
    if path:
        write_parquet(
            build_intake_report(
                journal["receipts"],
                journal["rejections"],
                journal["drop_report"],
                cleaning_report,
            ),
            path,
        )


def _validate_folders(
    snapshot: Snapshot, folders: BatchFolders, source: str, open_all: bool = False
) -> _ValidatedBatches:
    spark = snapshot.store.spark
    genes = snapshot["genes"]
    queue = folders.batches()
    manifests = folders.scan_manifests()
    folder_violations = folder_checks.errors_to_violations(
        folder_checks.find_layout_and_manifest_errors(
            queue, manifests, folders.result_files()
        )
    )
    precheck_violations = materialize(
        union_all(
            folder_violations,
            check_manifests(manifests.records, snapshot["experiments"]),
        ),
        "offences",
    )
    results = (
        folders if open_all else folders.without(precheck_violations)
    ).scan_results()

    def validate_independently() -> ValidationResult:
        cell_validation, file_violations = run_concurrently(
            spark,
            lambda: check_results(results.records, manifests.records, genes),
            lambda: materialize(
                folder_checks.errors_to_violations(
                    folder_checks.find_results_errors(results)
                ),
                "offences",
            ),
        )
        return ValidationResult(
            union_all(precheck_violations, file_violations, cell_validation.offences),
            cell_validation.file_counts,
        )

    validation_result = backlog.add_queue_conflicts(
        queue, manifests.records, validate_independently
    )
    return _ValidatedBatches(
        source, queue, manifests.records, results.records, validation_result
    )


def _commit_batches(
    before: Snapshot, validated: _ValidatedBatches, run_date: date
) -> IngestRun:
    after = before.store.publish(
        before, append=_build_rows_to_append(before, validated, run_date)
    )
    return IngestRun(before, after, validated.findings)


def _build_rows_to_append(
    snapshot: Snapshot, validated: _ValidatedBatches, run_date: date
) -> dict[str, DataFrame]:
    """Return the rows to append to the store, keyed by table name."""
    manifest_rows = validated.manifest_rows
    result_rows = validated.result_rows
    validation_result = validated.findings
    receipts = materialize(
        backlog.build_receipts(
            validated.line, validation_result, snapshot["ingest_log"]
        ),
        "receipts",
    )

    accepted = receipts.filter(F.isnull("rule"))
    new_manifest_rows = manifest_rows.join(accepted, "batch_id", "left_semi")
    new_results = staging.get_loadable_rows(
        result_rows, new_manifest_rows.select(*SUBMISSION_KEY)
    )
    rejections = count_violations(validation_result.offences).join(
        receipts, ["batch_id", "rule"], "left_semi"
    )
    drop_report_batches = receipts.filter(
        F.isnull("rule") | (F.col("rule") > Rule.ORPHAN_FILE.value)
    )
    file_counts = validation_result.file_counts.join(
        drop_report_batches, "batch_id", "left_semi"
    )
    journal = {
        "receipts": receipts.withColumn(
            "outcome", rule_name("rule", if_null=ACCEPTED)
        ).drop("rule"),
        "rejections": rejections.withColumn("rule", rule_name("rule")),
        "drop_report": staging.drop_report(file_counts, manifest_rows),
    }
    journal_key_columns = {
        "batch_id": F.col("batch_id").cast("string"),
        "source": F.lit(validated.source),
    }
    return {
        "experiments": staging.stage_manifest(new_manifest_rows, run_date).select(
            *STORED_COLUMNS
        ),
        "de_results": new_results.drop("batch_id"),
        "ingest_log": build_log_entries(accepted, new_manifest_rows),
        **{
            table_name: df.withColumns(journal_key_columns)
            for table_name, df in journal.items()
        },
    }
