"""Detect errors that make batch folders or individual files unreadable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import is_malformed_date
from batchgate.functions.filenames import MANIFEST_PATH, RESULTS_FOLDER, file_stem
from batchgate.operators.joins import union_all
from batchgate.operators.rules import FILE_RULES, Rule, find_violations, make_violation
from batchgate.operators.staging import has_invalid_number
from batchgate.schema import MANIFEST_COLUMNS, RESULT_COLUMNS, SUBMISSION_KEY
from batchgate.sources.csv_files import CsvScan

WRONG_HEADER = "wrong_header"
NO_MANIFEST = "no_manifest"
NO_RESULTS_FILES = "no_results_files"
MISSING_COLUMN = "missing_column"


def find_layout_and_manifest_errors(
    batches: DataFrame, manifests: CsvScan, result_files: DataFrame
) -> DataFrame:
    """Return ``(batch_id, file_path, fault)`` for layout and manifest errors, without reading any results file."""
    return union_all(
        _select_errors(
            batches.join(manifests.files, "batch_id", "left_anti"),
            MANIFEST_PATH,
            NO_MANIFEST,
        ),
        _find_manifest_errors(manifests),
        _select_errors(
            batches.select("batch_id").subtract(result_files.select("batch_id")),
            RESULTS_FOLDER,
            NO_RESULTS_FILES,
        ),
    )


def find_results_errors(results: CsvScan) -> DataFrame:
    """Return ``(batch_id, file_path, fault)`` for errors in results files.

    A missing column is an error only if it is absent from every readable file in the batch.
    """
    columns_present = F.array(
        *(F.bool_or(F.array_contains("header", column)) for column in RESULT_COLUMNS)
    )
    folders = (
        results.files.filter(F.isnull("fault"))
        .groupBy("batch_id")
        .agg(columns_present.alias("seen"))
    )
    missing_column_errors = _select_errors(
        folders.filter(F.array_contains("seen", False)), RESULTS_FOLDER, MISSING_COLUMN
    )
    return missing_column_errors.union(
        _select_errors(results.files, F.col("file_path"), F.col("fault"))
    )


def find_unreadable_manifests(manifests: CsvScan) -> DataFrame:
    """Return ``(batch_id, file_path, fault)`` for each manifest that does not match the declared schema."""
    errors = _find_manifest_errors(manifests)
    bad_date_batches = (
        manifests.records.filter(is_malformed_date("date_added"))
        .select("batch_id")
        .distinct()
    )
    bad_date_only = bad_date_batches.join(errors, "batch_id", "left_anti")
    return errors.union(
        _select_errors(bad_date_only, MANIFEST_PATH, Rule.BAD_DATE.label)
    )


def find_unreadable_results_files(results: CsvScan) -> DataFrame:
    """Return ``(batch_id, file_path, fault)`` for each results file that does not match the declared types."""
    type_errors = _select_errors(
        results.records.filter(has_invalid_number()),
        F.col("file_path"),
        Rule.BAD_NUMBER.label,
    )
    return _select_errors(results.files, F.col("file_path"), F.col("fault")).union(
        type_errors.distinct()
    )


def _select_errors(
    df: DataFrame, file_path: Column | str, error: Column | str
) -> DataFrame:
    rows = df.select(
        "batch_id", F.lit(file_path).alias("file_path"), F.lit(error).alias("fault")
    )
    return rows.filter(F.isnotnull("fault"))


def _find_manifest_errors(manifests: CsvScan) -> DataFrame:
    wrong_header = F.when(
        F.col("header") != F.lit(list(MANIFEST_COLUMNS)), WRONG_HEADER
    )
    return _select_errors(
        manifests.files, MANIFEST_PATH, F.coalesce("fault", wrong_header)
    )


def errors_to_violations(errors: DataFrame) -> DataFrame:
    """Convert file errors to rule violations, each identifying the path and its error."""
    offender = F.format_string("%s (%s)", "file_path", "fault")
    check = (
        F.when(
            F.col("fault").isin(NO_MANIFEST, NO_RESULTS_FILES),
            make_violation(Rule.BAD_LAYOUT, offender),
        )
        .when(
            F.col("file_path") == MANIFEST_PATH,
            make_violation(Rule.BAD_MANIFEST_FILE, offender),
        )
        .otherwise(make_violation(Rule.BAD_RESULTS_FILE, offender))
    )
    file_name = F.nullif(F.split_part("file_path", F.lit("/"), F.lit(2)), F.lit(""))
    return find_violations(
        errors.withColumn(
            "experiment_id", F.when(file_name.isNotNull(), file_stem(file_name))
        ),
        check,
    )


def drop_cascading_violations(violations: DataFrame) -> DataFrame:
    """Drop violations that are only side effects of a missing or unreadable file.

    Without a manifest, only numeric values can be validated. ``NO_RESULTS`` is suppressed for ids with
    unreadable results. So is ``NO_USABLE_ROWS``, which is also suppressed if every file lacks the same column.
    """
    rule = F.col("rule")
    is_folder_level = F.isnull("experiment_id")
    is_file_error = rule.isin([member.value for member in FILE_RULES])
    file_errors = violations.filter(is_file_error)
    folder_flags = file_errors.groupBy("batch_id").agg(
        F.bool_or(F.col("offender").startswith(MANIFEST_PATH)).alias("no_manifest"),
        F.bool_or(rule == Rule.BAD_LAYOUT.value).alias("no_files"),
        F.bool_or(is_folder_level & (rule == Rule.BAD_RESULTS_FILE.value)).alias(
            "no_column"
        ),
    )
    file_flags = file_errors.filter(~is_folder_level).select(
        *SUBMISSION_KEY, F.lit(True).alias("unreadable")
    )
    is_unreadable = F.col("no_files") | F.col("unreadable")
    is_cascading = (
        (F.col("no_manifest") & (rule != Rule.BAD_NUMBER.value))
        | (is_unreadable & (rule == Rule.NO_RESULTS.value))
        | ((is_unreadable | F.col("no_column")) & (rule == Rule.NO_USABLE_ROWS.value))
    )
    flagged = violations.join(folder_flags, "batch_id", "left").join(
        file_flags, list(SUBMISSION_KEY), "left"
    )
    return flagged.filter(
        is_file_error | ~F.coalesce(is_cascading, F.lit(False))
    ).select(*violations.columns)
