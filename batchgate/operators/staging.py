"""Staging transformations that parse and filter raw rows for loading into the store.

``manifest_rows`` has ``batch_id`` and the raw manifest columns. ``result_rows`` has ``batch_id``,
``file_name`` and the three raw result columns. A row is *complete* if it has a gene and a fold change,
and *loadable* if its file is also named after an id in its batch's manifest.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions import cells
from batchgate.functions.filenames import is_results_file, file_stem
from batchgate.operators.joins import join_dimension
from batchgate.schema import STORED_TEXT_COLUMNS, SUBMISSION_KEY


def stage_manifest(manifest_rows: DataFrame, run_date: date) -> DataFrame:
    """Convert manifest rows to the stored schema, plus ``batch_id`` and ``date_unreadable``.

    Missing values become null and a missing date defaults to the run date. An unparseable date is
    never defaulted: it becomes null and is flagged.
    """
    date_added = F.when(cells.is_missing("date_added"), run_date).otherwise(
        cells.parse_date("date_added")
    )
    staged = manifest_rows.select(
        "batch_id",
        *(cells.as_text(column).alias(column) for column in STORED_TEXT_COLUMNS),
        date_added.alias("date_added"),
    )
    return staged.withColumn("date_unreadable", F.isnull("date_added"))


def count_manifest_ids(manifest_rows: DataFrame) -> DataFrame:
    """Return ``(batch_id, experiment_id, n_rows)`` for each distinct non-missing id."""
    ids = manifest_rows.select(
        "batch_id", cells.as_text("experiment_id").alias("experiment_id")
    )
    return (
        ids.filter(F.isnotnull("experiment_id"))
        .groupBy(*SUBMISSION_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def get_manifest_ids(manifest_rows: DataFrame) -> DataFrame:
    """Return the distinct ``(batch_id, experiment_id)`` pairs, excluding missing ids."""
    return count_manifest_ids(manifest_rows).drop("n_rows")


def filter_result_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` is a results file, adding its stem as ``experiment_id``."""
    file_name = F.col("file_name")
    return df.filter(is_results_file(file_name)).withColumn(
        "experiment_id", file_stem(file_name)
    )


def add_manifest_flag(df: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Add ``in_manifest``: whether the row's ``experiment_id`` exactly matches an id in its batch's manifest."""
    manifest_ids = get_manifest_ids(manifest_rows).withColumn(
        "in_manifest", F.lit(True)
    )
    return join_dimension(df, manifest_ids, SUBMISSION_KEY, "left").withColumn(
        "in_manifest", F.isnotnull("in_manifest")
    )


def is_complete() -> Column:
    """Check whether a raw result row has a gene and a fold change other than NaN."""
    return ~cells.is_missing("gene_id") & cells.is_valid_number("log2fc")


def has_invalid_number() -> Column:
    """Check whether either numeric field of a raw result row is present but not parseable as a number."""
    return cells.is_malformed_number("log2fc") | cells.is_malformed_number("stat_value")


def resolve_results(result_rows: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Return all rows of results files, typed, with the manifest id that matches the file name, if any."""
    return add_manifest_flag(cast_results(result_rows), manifest_rows).select(
        "batch_id",
        F.col("experiment_id").alias("file_experiment_id"),
        F.when(F.col("in_manifest"), F.col("experiment_id")).alias("experiment_id"),
        "gene_id",
        "log2fc",
        "stat_value",
        "unreadable",
    )


def cast_results(result_rows: DataFrame) -> DataFrame:
    """Cast the rows of results files. Missing and malformed values become null; the latter set ``unreadable``."""
    return filter_result_files(result_rows).withColumns(
        {
            "gene_id": cells.as_text("gene_id"),
            "log2fc": cells.parse_number("log2fc"),
            "stat_value": cells.parse_number("stat_value"),
            "unreadable": has_invalid_number(),
        }
    )


def get_complete_rows(result_rows: DataFrame) -> DataFrame:
    """Return the complete rows of results files with numeric columns cast, without checking the manifest."""
    return cast_numeric_columns(filter_result_files(result_rows).filter(is_complete()))


def cast_numeric_columns(complete_rows: DataFrame) -> DataFrame:
    """Cast the numeric columns of rows that are known to be complete."""
    numeric_cols = {
        "log2fc": F.col("log2fc").try_cast("double"),
        "stat_value": cells.parse_number("stat_value"),
    }
    return complete_rows.withColumns(numeric_cols)


def get_loadable_rows(result_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the complete rows of files matching the distinct ``(batch_id, experiment_id)`` in ``ids``."""
    complete_rows = filter_result_files(result_rows).filter(is_complete())
    loadable_rows = cast_numeric_columns(
        join_dimension(complete_rows, ids, SUBMISSION_KEY, "left_semi")
    )
    return loadable_rows.select(
        "batch_id", "gene_id", "experiment_id", "log2fc", "stat_value"
    )


def add_missing_value_flags(df: DataFrame) -> DataFrame:
    """Add the ``no_gene`` and ``no_log2fc`` flags to raw result rows, for ``row_counts`` to aggregate."""
    return df.withColumns(
        {
            "no_gene": cells.is_missing("gene_id"),
            "no_log2fc": ~cells.is_valid_number("log2fc"),
        }
    )


def row_counts() -> list[Column]:
    """Return count aggregates over ``add_missing_value_flags`` output. A row can count under both flags."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(~(F.col("no_gene") | F.col("no_log2fc"))).alias("n_complete"),
        F.count_if("no_gene").alias("missing_gene_id"),
        F.count_if("no_log2fc").alias("missing_log2fc"),
    ]


def count_file_rows(result_rows: DataFrame) -> DataFrame:
    """Compute ``row_counts`` for each non-empty results file. Also supports streaming DataFrames."""
    return (
        add_missing_value_flags(filter_result_files(result_rows))
        .groupBy(*SUBMISSION_KEY)
        .agg(*row_counts())
    )


def drop_report(file_counts: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Report dropped row counts and reasons per file, from ``count_file_rows``. Files with no drops are omitted."""
    n_loadable = F.when(F.col("in_manifest"), F.col("n_complete")).otherwise(0)
    report = add_manifest_flag(file_counts, manifest_rows).select(
        "batch_id",
        F.col("experiment_id").alias("experiment"),
        (F.col("n_rows") - n_loadable).alias("rows_dropped"),
        "missing_gene_id",
        "missing_log2fc",
    )
    return report.filter(F.col("rows_dropped") > 0)
