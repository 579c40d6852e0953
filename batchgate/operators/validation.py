"""Validate the cells of multiple batches at once. Every rule runs even if an earlier one fails."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions import cells
from batchgate.functions.text import format_codepoints, is_ascii, match_key
from batchgate.operators.dealing import FILE_KEY, PAIR_KEY, file_sizes, flag_duplicates
from batchgate.operators.joins import join_dimension, union_all, with_group_aggregates
from batchgate.operators.log import ID_SEPARATOR
from batchgate.operators.rules import Rule, find_violations, make_violation
from batchgate.operators.screening import add_known_gene_flag
from batchgate.operators.staging import (
    count_manifest_ids,
    filter_result_files,
    get_manifest_ids,
    row_counts,
    add_missing_value_flags,
)
from batchgate.schema import REQUIRED_COLUMNS, SUBMISSION_KEY
from batchgate.session import run_concurrently
from batchgate.sources.scratch import materialize


@dataclass(frozen=True)
class ValidationResult:
    """Rule violations and per-file row counts produced by validation."""

    offences: DataFrame
    """All rule violations, as described in ``batchgate.operators.rules``."""

    file_counts: DataFrame
    """Equivalent to ``staging.count_file_rows``, computed during validation at no extra cost."""


def check_batches(
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
    sizes: DataFrame | None = None,
) -> ValidationResult:
    """Validate each batch independently against the known genes and the stored experiments.

    Pass precomputed ``file_sizes`` as ``sizes`` to avoid recounting the rows.
    """
    results_validation, manifest_violations = run_concurrently(
        genes.sparkSession,
        lambda: check_results(result_rows, manifest_rows, genes, sizes),
        lambda: materialize(check_manifests(manifest_rows, experiments), "offences"),
    )
    return ValidationResult(
        manifest_violations.unionByName(results_validation.offences),
        results_validation.file_counts,
    )


def check_manifests(manifest_rows: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return violations of the six manifest rules."""
    id_counts = count_manifest_ids(manifest_rows)
    return union_all(
        _check_manifest_cells(manifest_rows),
        _check_ids_unique(id_counts),
        _check_ids_not_stored(id_counts, experiments),
    )


def _check_manifest_cells(manifest_rows: DataFrame) -> DataFrame:
    experiment_id = F.col("experiment_id")
    display_id = F.coalesce(cells.as_text("experiment_id"), F.lit("<null id>"))
    return find_violations(
        manifest_rows,
        F.when(
            cells.is_malformed_date("date_added"),
            make_violation(Rule.BAD_DATE, F.col("date_added")),
        ),
        F.when(
            reduce(or_, map(cells.is_missing, REQUIRED_COLUMNS)),
            make_violation(Rule.MISSING_REQUIRED, display_id),
        ),
        # The log stores a batch's ids as one delimited string, so an id containing the separator is ambiguous.
        F.when(
            experiment_id.contains(ID_SEPARATOR),
            make_violation(Rule.SEMICOLON_IN_ID, experiment_id),
        ),
    )


def _check_ids_unique(id_counts: DataFrame) -> DataFrame:
    keyed_ids = id_counts.withColumn("match_key", match_key("experiment_id"))
    experiment_id = F.col("experiment_id")
    n_rows = F.col("n_rows")
    return find_violations(
        with_group_aggregates(
            keyed_ids, ["batch_id", "match_key"], n_spellings=F.count("*")
        ),
        F.when(n_rows > 1, make_violation(Rule.DUPLICATE_ID, experiment_id, n_rows)),
        F.when(
            F.col("n_spellings") > 1,
            make_violation(Rule.AMBIGUOUS_ID, experiment_id, n_rows),
        ),
    )


def _check_ids_not_stored(id_counts: DataFrame, experiments: DataFrame) -> DataFrame:
    # Stored ids are unique. Unlike a semi join, an inner join can broadcast whichever side is small.
    existing_ids = id_counts.join(experiments.select("experiment_id"), "experiment_id")
    return find_violations(
        existing_ids,
        make_violation(Rule.ALREADY_STORED, F.col("experiment_id"), F.col("n_rows")),
    )


def check_results(
    result_rows: DataFrame,
    manifest_rows: DataFrame,
    genes: DataFrame,
    sizes: DataFrame | None = None,
) -> ValidationResult:
    """Evaluate the six results rules using ``file_sizes`` and a single pass over the cells."""
    sizes = file_sizes(result_rows, FILE_KEY) if sizes is None else sizes
    row_summary, flagged_genes = _summarize_rows(result_rows, genes, sizes)
    count_columns = ("n_rows", "n_complete", "missing_gene_id", "missing_log2fc")
    file_counts = row_summary.groupBy(*SUBMISSION_KEY).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
    manifest_ids = get_manifest_ids(manifest_rows)
    violations = union_all(
        _check_numbers(row_summary),
        _check_coverage(file_counts, manifest_ids),
        _check_genes(flagged_genes, manifest_ids),
    )
    return ValidationResult(materialize(violations, "offences"), file_counts)


def _summarize_rows(
    result_rows: DataFrame, genes: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return row counts grouped by file and data quality issue, and by file and flagged gene.

    Only duplicate and unknown genes get their own groups, so the summary of a valid batch has one row
    per file, and no task holds aggregation state for every input row.
    """
    rows = add_missing_value_flags(filter_result_files(result_rows)).withColumns(
        {
            "gene_id": F.when(
                ~(F.col("no_gene") | F.col("no_log2fc")), F.col("gene_id")
            ),
            "bad_log2fc": F.when(
                F.col("no_log2fc") & cells.is_malformed_number("log2fc"),
                F.col("log2fc"),
            ),
            "bad_stat_value": F.when(
                cells.is_malformed_number("stat_value"), F.col("stat_value")
            ),
        }
    )
    group_keys = [*PAIR_KEY, "bad_log2fc", "bad_stat_value"]
    flagged_parts = flag_duplicates(
        rows.select(*group_keys, "no_gene", "no_log2fc"), filter_result_files(sizes)
    )
    flagged_gene_id = F.when(
        F.col("is_repeated") | ~F.col("is_known"), F.col("gene_id")
    )
    rows = add_known_gene_flag(union_all(*flagged_parts), genes).withColumns(
        {
            "gene_id": flagged_gene_id,
            "is_known": F.when(flagged_gene_id.isNotNull(), F.col("is_known")),
        }
    )
    summary = materialize(
        rows.groupBy(*group_keys, "is_known").agg(*row_counts()), "row-summary"
    )
    flagged_genes = summary.filter(F.isnotnull("gene_id")).groupBy(
        *PAIR_KEY, "is_known"
    )
    return summary, flagged_genes.agg(F.sum("n_rows").alias("n_rows"))


def _check_numbers(row_summary: DataFrame) -> DataFrame:
    # A row with the same malformed value in both columns counts as one violation.
    malformed_cells = F.col("bad_log2fc"), F.nullif("bad_stat_value", "bad_log2fc")
    checks = (
        F.when(cell.isNotNull(), make_violation(Rule.BAD_NUMBER, cell, F.col("n_rows")))
        for cell in malformed_cells
    )
    return find_violations(row_summary, *checks)


def _check_coverage(file_counts: DataFrame, manifest_ids: DataFrame) -> DataFrame:
    """Check that files and manifest ids match one to one. A file with no rows is treated as missing."""
    joined = file_counts.join(
        manifest_ids.withColumn("in_manifest", F.lit(True)),
        list(SUBMISSION_KEY),
        "full",
    )
    name = F.col("experiment_id")
    n_rows = F.zeroifnull("n_rows")
    in_manifest = F.isnotnull("in_manifest")
    display_name = F.when(is_ascii(name), name).otherwise(
        F.format_string("%s (%s)", name, format_codepoints(name))
    )
    return find_violations(
        joined,
        F.when(~in_manifest, make_violation(Rule.ORPHAN_FILE, display_name, n_rows)),
        F.when(
            in_manifest & (n_rows == 0), make_violation(Rule.NO_RESULTS, name, n_rows)
        ),
        F.when(
            in_manifest & (F.zeroifnull("n_complete") == 0),
            make_violation(Rule.NO_USABLE_ROWS, name, n_rows),
        ),
    )


def _check_genes(flagged_genes: DataFrame, manifest_ids: DataFrame) -> DataFrame:
    """Check for duplicate and unknown genes in loadable rows only, which excludes orphan files."""
    n_rows = F.col("n_rows")
    return find_violations(
        join_dimension(flagged_genes, manifest_ids, SUBMISSION_KEY, "left_semi"),
        F.when(
            n_rows > 1,
            make_violation(
                Rule.DUPLICATE_PAIR,
                F.concat_ws("/", "gene_id", "experiment_id"),
                n_rows,
            ),
        ),
        F.when(
            ~F.col("is_known"),
            make_violation(Rule.UNKNOWN_GENE, F.col("gene_id"), n_rows),
        ),
    )
