"""Separate valid data from data the sender must correct, at row or experiment level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.filenames import CSV_SUFFIX
from batchgate.operators.rules import get_first_failed_rule, rule_name
from batchgate.operators.screening import add_rejection_reason
from batchgate.operators.staging import (
    filter_result_files,
    get_manifest_ids,
    cast_numeric_columns,
)
from batchgate.operators.validation import check_batches
from batchgate.schema import RESULT_COLUMNS, SUBMISSION_KEY
from batchgate.sources.scratch import materialize
from batchgate.sources.tables import Tables

VALID = "sound"


def quarantine_rows(
    result_rows: DataFrame,
    manifest_rows: DataFrame,
    genes: DataFrame,
    output_folder: str,
) -> dict[str, DataFrame]:
    """Write every row of every results file to exactly one of two tables, and return both by name.

    ``quarantined`` keeps the raw values and adds a ``reason``; ``passed`` has its numeric columns cast.
    """
    validated = add_rejection_reason(
        filter_result_files(result_rows), genes, manifest_rows
    )
    rows = materialize(
        validated.select(*SUBMISSION_KEY, "file_name", *RESULT_COLUMNS, "reason"),
        "screened",
    )
    quarantined = rows.filter(F.isnotnull("reason"))
    passed = cast_numeric_columns(rows.filter(F.isnull("reason")))
    return Tables(rows.sparkSession, output_folder).write(
        {
            "quarantined": quarantined.select(
                "batch_id", "file_name", *RESULT_COLUMNS, "reason"
            ),
            "passed": passed.select("batch_id", "experiment_id", *RESULT_COLUMNS),
        }
    )


def salvage_experiments(
    batches: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Validate each experiment independently, so one invalid file does not block the rest of its batch.

    Rows of valid experiments are written unchanged to ``sound/``, along with their ``batches`` rows.
    They can be loaded from there with ``ingest_waiting``, or with ``retry_rejected`` if the store
    has already rejected their batches. All other rows go to ``held_back/``. Returns each experiment's
    ``verdict`` and its count of complete rows.
    """
    findings = check_batches(manifest_rows, result_rows, genes, experiments)
    join_keys = list(SUBMISSION_KEY)
    verdicts = materialize(
        get_manifest_ids(manifest_rows)
        .join(get_first_failed_rule(findings.offences, *join_keys), join_keys, "left")
        .join(findings.file_counts, join_keys, "left")
        .select(
            *join_keys,
            rule_name("rule", if_null=VALID).alias("verdict"),
            F.zeroifnull("n_complete").alias("n_kept"),
        ),
        "verdicts",
    )
    valid_experiments = verdicts.filter(F.col("verdict") == VALID)
    valid_files = valid_experiments.select(
        "batch_id", F.concat("experiment_id", F.lit(CSV_SUFFIX)).alias("file_name")
    )
    tables = {"sound/batches": batches.join(valid_experiments, "batch_id", "left_semi")}
    for subfolder, join_type in (("sound", "left_semi"), ("held_back", "left_anti")):
        tables[f"{subfolder}/manifest_rows"] = manifest_rows.join(
            valid_experiments, join_keys, join_type
        )
        tables[f"{subfolder}/result_rows"] = result_rows.join(
            valid_files, valid_files.columns, join_type
        )
    Tables(verdicts.sparkSession, output_folder).write(tables)
    return verdicts
