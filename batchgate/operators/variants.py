"""Detect, report and canonicalize homoglyph variants (look-alike characters) in DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import (
    DELTA_VARIANTS,
    format_codepoints,
    count_variants,
    replace_variants,
    has_variant,
    is_ascii,
    match_key,
    normalize_nfc,
)
from batchgate.operators.joins import union_all, with_group_aggregates
from batchgate.operators.staging import get_manifest_ids
from batchgate.schema import STORED_TEXT_COLUMNS

# Stored experiment columns that must use the canonical delta character.
AUDITED_COLUMNS = (
    "experiment_id",
    "display_label",
    "strain",
    "genetic_background",
    "treatment",
    "ref_strain",
    "ref_treatment",
)


def canonicalize_columns(
    df: DataFrame, columns: Sequence[str], mapping: Mapping[str, str] = DELTA_VARIANTS
) -> DataFrame:
    """Replace each variant in ``columns`` with its canonical character, leaving everything else unchanged."""
    return df.withColumns(
        {column: replace_variants(column, mapping) for column in columns}
    )


def canonicalize_and_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``canonicalize_columns`` and add the number of characters replaced in each row as ``n_replaced``."""
    n_replaced = count_variants(F.concat_ws("", *columns)).cast("bigint")
    return canonicalize_columns(df.withColumn("n_replaced", n_replaced), columns)


def audit_experiments(experiments: DataFrame) -> DataFrame:
    """Return stored experiments that have a variant in any audited column, with the code points of their ids."""
    return experiments.filter(reduce(or_, map(has_variant, AUDITED_COLUMNS))).select(
        "experiment_id",
        "strain",
        "genetic_background",
        "display_label",
        format_codepoints("experiment_id").alias("experiment_id_codepoints"),
    )


def audit_results(de_results: DataFrame) -> DataFrame:
    """Count the stored result rows for each experiment id that contains a variant."""
    counts = (
        de_results.filter(has_variant("experiment_id"))
        .groupBy("experiment_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.withColumn("codepoints", format_codepoints("experiment_id"))


def summarize_audit(experiments: DataFrame, audited_results: DataFrame) -> DataFrame:
    """Return one row of totals using the output of ``audit_results``. Only variants in ids are counted."""
    rows_affected = audited_results.select(F.zeroifnull(F.sum("n_rows"))).scalar()
    return experiments.agg(
        F.count("*").alias("experiments_total"),
        F.count_if(has_variant("experiment_id")).alias("experiments_needing_fix"),
    ).withColumn("de_results_rows_affected", rows_affected)


def describe_non_ascii_cells(experiments: DataFrame) -> DataFrame:
    """Return the code points of each stored non-ASCII cell, whether it has a variant and whether it is NFC."""
    with_row_id = experiments.withColumn("row_id", F.col("experiment_id"))
    cells = with_row_id.unpivot(
        "row_id", list(STORED_TEXT_COLUMNS), "column_name", "cell"
    )
    return cells.filter(~is_ascii("cell")).select(
        F.col("row_id").alias("experiment_id"),
        "column_name",
        format_codepoints("cell").alias("codepoints"),
        has_variant("cell").alias("has_variant"),
        (normalize_nfc("cell") == F.col("cell")).alias("is_nfc"),
    )


def count_spellings_per_key(*dfs: DataFrame) -> DataFrame:
    """Return each distinct ``experiment_id`` with its match key and the number of spellings sharing that key."""
    distinct_ids = union_all(*(df.select("experiment_id") for df in dfs)).distinct()
    keyed_ids = distinct_ids.withColumn("normalized_key", match_key("experiment_id"))
    return with_group_aggregates(
        keyed_ids, ["normalized_key"], n_spellings=F.count("*")
    ).select(
        "experiment_id",
        "normalized_key",
        has_variant("experiment_id").alias("has_variant"),
        "n_spellings",
    )


def find_stored_lookalikes(
    manifest_rows: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return pairs of pending and stored ids that differ but share a match key, which the exact-match check misses."""
    pending_ids = get_manifest_ids(manifest_rows).withColumn(
        "key", match_key("experiment_id")
    )
    stored_ids = experiments.select(
        F.col("experiment_id").alias("stored_id"),
        match_key("experiment_id").alias("key"),
    )
    return (
        pending_ids.join(stored_ids, "key")
        .filter(F.col("experiment_id") != F.col("stored_id"))
        .select(
            "batch_id",
            "experiment_id",
            "stored_id",
            format_codepoints("experiment_id").alias("codepoints"),
            format_codepoints("stored_id").alias("stored_codepoints"),
        )
    )
