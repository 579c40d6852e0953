"""Rejection statistics, and simulations of how cleaning ids would change validation outcomes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import replace_variants, match_key
from batchgate.functions.values import utc_day
from batchgate.operators.dealing import FILE_KEY, repartition_by_file, file_sizes
from batchgate.operators.joins import join_dimension, guard_broadcast, union_all
from batchgate.operators.reconcile import apply_renames, compare_names, plan_renames
from batchgate.operators.rules import ACCEPTED, get_first_failed_rule, rule_name
from batchgate.operators.validation import ValidationResult, check_batches
from batchgate.sources.scratch import materialize

_AS_SENT, _FOLDED, _NORMALIZED = _SPELLINGS = ("as_sent", "folded", "normalized")


def rejections_by_sender(batches: DataFrame, validation: ValidationResult) -> DataFrame:
    """Report total and rejected batches and rows, and the most common reason, per sender and UTC month."""
    sizes = validation.file_counts.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    outcomes = batches.join(
        get_first_failed_rule(validation.offences), "batch_id", "left"
    ).join(sizes, "batch_id", "left")
    by_rule = outcomes.groupBy(
        F.coalesce("sender", F.lit("(unknown)")).alias("sender"),
        F.trunc(utc_day("received_at"), "month").alias("received_month"),
        "rule",
    ).agg(F.count("*").alias("batches"), F.sum(F.zeroifnull("n_rows")).alias("rows"))

    def if_rejected(value: Column) -> Column:
        return F.when(F.isnotnull("rule"), value)

    report = by_rule.groupBy("sender", "received_month").agg(
        F.sum("batches").alias("n_batches"),
        F.zeroifnull(F.sum(if_rejected(F.col("batches")))).alias("n_rejected"),
        F.min(if_rejected(F.struct(-F.col("batches"), "rule")))["rule"].alias(
            "top_rule"
        ),
        F.sum("rows").alias("n_rows"),
        F.zeroifnull(F.sum(if_rejected(F.col("rows")))).alias("n_rows_held"),
    )
    return report.withColumn("top_rule", rule_name("top_rule"))


def simulate_renames(
    result_files: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
) -> DataFrame:
    """Return the rename count and resulting validation outcome for each batch with safe renames.

    Unlike variant folding, renaming leaves the manifest unchanged and also fixes accent mismatches.
    """
    plan = plan_renames(compare_names(result_files, manifest_rows))
    plan = materialize(plan.filter(F.isnotnull("new_file_name")), "renames")
    batches = materialize(
        plan.groupBy("batch_id").agg(F.count("*").alias("n_renamed")), "renamed-batches"
    )
    manifest_rows = manifest_rows.join(batches, "batch_id", "left_semi")
    sizes = file_sizes(result_rows, FILE_KEY).join(batches, "batch_id", "left_semi")
    result_rows = apply_renames(
        join_dimension(result_rows, sizes, FILE_KEY, "left_semi"), plan
    )
    validation = check_batches(
        manifest_rows, result_rows, genes, experiments, apply_renames(sizes, plan)
    )
    failed_rules = get_first_failed_rule(validation.offences)
    outcome = rule_name("rule", if_null=ACCEPTED)
    return batches.join(failed_rules, "batch_id", "left").select(
        "batch_id", "n_renamed", outcome.alias("outcome")
    )


def simulate_normalization(
    batches: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
    genes: DataFrame,
    experiments: DataFrame,
) -> DataFrame:
    """Return each batch's outcome with raw, variant-folded and fully normalized ids and file names.

    Each of these spellings is validated as a separate batch, all in one pass. A spelling that
    changes none of a batch's names is skipped and inherits the previous spelling's outcome.
    """
    # Empty and null ids both count as missing, but an empty string works as a join key.
    manifest_rows = manifest_rows.fillna("", ["experiment_id"])
    sizes = file_sizes(result_rows, FILE_KEY)
    names = materialize(_build_name_variants(manifest_rows, sizes), "spellings")
    changed_batches = _find_changed_batches(names)
    mapping = guard_broadcast(
        materialize(_build_name_mapping(names, changed_batches), "new-names")
    )
    parts = (
        _apply_name_mapping(part, "file_name", mapping)
        for part in repartition_by_file(result_rows, sizes, FILE_KEY)
    )
    mapped_inputs = _apply_name_mapping(
        manifest_rows, "experiment_id", mapping
    ), union_all(*parts)
    failed_rules = (
        check_batches(
            *mapped_inputs,
            genes,
            experiments,
            _apply_name_mapping(sizes, "file_name", mapping),
        )
        .offences.select("batch_id.*", "rule")
        .groupBy("batch_id")
        .pivot("spelling", list(_SPELLINGS))
        .min("rule")
    )
    failed_rules = batches.join(failed_rules, "batch_id", "left").join(
        changed_batches, "batch_id", "left"
    )
    for previous, spelling in pairwise(_SPELLINGS):
        was_validated = F.array_contains("spellings", spelling)
        failed_rules = failed_rules.withColumn(
            spelling, F.when(was_validated, F.col(spelling)).otherwise(F.col(previous))
        )
    outcomes = (
        rule_name(spelling, if_null=ACCEPTED).alias(f"outcome_{spelling}")
        for spelling in _SPELLINGS
    )
    return failed_rules.select("batch_id", *outcomes)


def _build_name_variants(manifest_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each batch's distinct ids and file names, with one column per spelling."""
    names = manifest_rows.select("batch_id", F.col("experiment_id").alias(_AS_SENT))
    names = names.union(files.select(*FILE_KEY)).distinct()
    return names.withColumns(
        {_FOLDED: replace_variants(_AS_SENT), _NORMALIZED: match_key(_AS_SENT)}
    )


def _find_changed_batches(names: DataFrame) -> DataFrame:
    """Return ``(batch_id, spellings)`` for batches in which folding or normalization changes a name."""
    changed_spellings = (
        F.when(F.bool_or(F.col(new) != F.col(old)), new)
        for old, new in pairwise(_SPELLINGS)
    )
    spellings = F.array_compact(F.array(F.lit(_AS_SENT), *changed_spellings))
    return (
        names.groupBy("batch_id")
        .agg(spellings.alias("spellings"))
        .filter(F.size("spellings") > 1)
    )


def _build_name_mapping(names: DataFrame, changed_batches: DataFrame) -> DataFrame:
    """Map every name in a changed batch to its ``new_name`` for each ``spelling`` of that batch."""
    exploded = join_dimension(names, changed_batches, ["batch_id"]).withColumn(
        "spelling", F.explode("spellings")
    )
    new_name = F.coalesce(
        *(
            F.when(F.col("spelling") == spelling, F.col(spelling))
            for spelling in _SPELLINGS
        )
    )
    return exploded.select("batch_id", _AS_SENT, "spelling", new_name.alias("new_name"))


def _apply_name_mapping(df: DataFrame, name_col: str, mapping: DataFrame) -> DataFrame:
    """Replicate each row per spelling of its batch, mapping ``name_col`` and adding the spelling to ``batch_id``."""
    replicated = df.join(
        mapping.withColumnRenamed(_AS_SENT, name_col), ["batch_id", name_col], "left"
    )
    spelling = F.coalesce("spelling", F.lit(_AS_SENT)).alias("spelling")
    mapped_cols = {
        "batch_id": F.struct("batch_id", spelling),
        name_col: F.coalesce("new_name", name_col),
    }
    return replicated.withColumns(mapped_cols).select(*df.columns)
