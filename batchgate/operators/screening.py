"""Row-level diagnostics for results that prevent a batch from loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import ascii_lower
from batchgate.operators.dealing import PAIR_KEY, file_sizes, flag_duplicates
from batchgate.operators.joins import join_dimension, union_all
from batchgate.operators.rules import Rule
from batchgate.operators.staging import (
    has_invalid_number,
    filter_result_files,
    is_complete,
    get_manifest_ids,
    add_missing_value_flags,
    add_manifest_flag,
    cast_numeric_columns,
)
from batchgate.schema import SUBMISSION_KEY


def add_known_gene_flag(df: DataFrame, genes: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the row's ``gene_id`` has an exact match in ``genes``."""
    known_genes = genes.select("gene_id", F.lit(True).alias("is_known"))
    return df.join(known_genes, "gene_id", "left").withColumn(
        "is_known", F.isnotnull("is_known")
    )


def _count_rows_per_gene(df: DataFrame) -> DataFrame:
    """Count the complete rows per file and gene."""
    return df.filter(is_complete()).groupBy(*PAIR_KEY).agg(F.count("*").alias("n_rows"))


def add_rejection_reason(
    df: DataFrame, genes: DataFrame, manifest_rows: DataFrame | None = None
) -> DataFrame:
    """Add the first ``reason`` why a raw result row cannot be stored, or null if there is none.

    ``df`` needs ``experiment_id``, and ``in_manifest`` unless ``manifest_rows`` is given, in which case the
    manifest lookup reuses the duplicate detection shuffle. Every occurrence of a duplicated gene is rejected.
    """
    parts = flag_duplicates(add_missing_value_flags(df), file_sizes(df, SUBMISSION_KEY))
    if manifest_rows is not None:
        parts = [add_manifest_flag(part, manifest_rows) for part in parts]
    reason = (
        F.when(has_invalid_number(), Rule.BAD_NUMBER.label)
        .when(~F.col("in_manifest"), Rule.ORPHAN_FILE.label)
        .when(F.col("no_gene"), "missing_gene_id")
        .when(F.col("no_log2fc"), "missing_log2fc")
        .when(F.col("is_repeated"), Rule.DUPLICATE_PAIR.label)
        .when(~F.col("is_known"), Rule.UNKNOWN_GENE.label)
    )
    # explode() blocks predicate pushdown, so the reason is evaluated once instead of inlined into each filter.
    exploded_reason = F.explode(F.array(reason)).alias("reason")
    return add_known_gene_flag(union_all(*parts), genes).select(
        *df.columns, exploded_reason
    )


def summarize_duplicate_conflicts(
    result_rows: DataFrame, manifest_rows: DataFrame
) -> DataFrame:
    """Summarize how values differ for each gene with more than one loadable row in a file.

    ``n_versions`` counts distinct ``(log2fc, stat_value)`` pairs, so it is 1 for exact duplicates.
    """
    df = filter_result_files(result_rows)
    duplicates = union_all(
        *flag_duplicates(add_missing_value_flags(df), file_sizes(df, SUBMISSION_KEY))
    ).filter("is_repeated")
    duplicates = cast_numeric_columns(
        join_dimension(
            duplicates, get_manifest_ids(manifest_rows), SUBMISSION_KEY, "left_semi"
        )
    )
    versions = duplicates.groupBy(*PAIR_KEY, "log2fc", "stat_value").agg(
        F.count("*").alias("n_rows")
    )
    return versions.groupBy(*PAIR_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("log2fc").alias("min_log2fc"),
        F.max("log2fc").alias("max_log2fc"),
    )


def suggest_genes(
    result_rows: DataFrame, manifest_rows: DataFrame, genes: DataFrame
) -> DataFrame:
    """Suggest a known gene for each unknown id in the loadable rows, with affected row and batch counts.

    The id is stripped of surrounding spaces and any version suffix such as '.2', then matched against
    known gene ids and names, ignoring ASCII case. A gene is suggested only if the match is unique.
    """
    per_file = _count_rows_per_gene(
        filter_result_files(result_rows).join(genes, "gene_id", "left_anti")
    )
    unknown_genes = (
        join_dimension(
            per_file, get_manifest_ids(manifest_rows), SUBMISSION_KEY, "left_semi"
        )
        .groupBy("gene_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
        .withColumn(
            "alias", ascii_lower(F.regexp_replace(F.trim("gene_id"), r"\.[0-9]+\z", ""))
        )
    )
    aliases = F.array_distinct(
        F.array(ascii_lower("gene_id"), ascii_lower("gene_name"))
    )
    candidates = (
        genes.select("gene_id", F.explode(aliases).alias("alias"))
        .groupBy("alias")
        .agg(F.count("*").alias("n_candidates"), F.min("gene_id").alias("candidate"))
    )
    return join_dimension(unknown_genes, candidates, ["alias"], "left").select(
        "gene_id",
        "n_rows",
        "n_batches",
        F.zeroifnull("n_candidates").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("candidate")).alias(
            "suggested_gene_id"
        ),
    )
