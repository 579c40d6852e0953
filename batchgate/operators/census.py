"""Profile submitted data: character usage, missing-value formats, header layouts and term spellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import MISSING_TOKENS, is_missing
from batchgate.functions.text import (
    ascii_lower,
    format_codepoint,
    has_variant,
    is_ascii,
    match_key,
    non_ascii_characters,
)
from batchgate.operators.joins import with_group_aggregates
from batchgate.operators.staging import filter_result_files
from batchgate.schema import RESULT_COLUMNS

# The manifest columns that hold terms from a shared vocabulary, rather than free text or quantities.
TERM_COLUMNS = (
    "experiment_class",
    "data_type",
    "strain",
    "genetic_background",
    "treatment",
    "growth_phase",
    "media",
    "ref_strain",
    "ref_treatment",
    "ref_growth_phase",
    "ref_media",
    "stat_method",
    "lab_group",
)

_MISSING_LIKE_TOKENS = sorted({"none", *map(str.lower, MISSING_TOKENS)})


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the ``keep`` columns, ``column_name`` and ``cell``."""
    return df.unpivot(list(keep), list(columns), "column_name", "cell")


def count_codepoints(cells: DataFrame) -> DataFrame:
    """Count occurrences and containing cells per column and non-ASCII character in ``unpivot_cells`` output."""
    symbols = F.array_distinct(non_ascii_characters("cell"))
    n_in_cell = F.length("cell") - F.length(F.replace("cell", "symbol"))
    return (
        cells.filter(~is_ascii("cell"))
        .withColumn("symbol", F.explode(symbols))
        .groupBy("column_name", "symbol")
        .agg(F.sum(n_in_cell).alias("n_occurrences"), F.count("*").alias("n_cells"))
        .select(
            "column_name",
            format_codepoint("symbol").alias("codepoint"),
            "symbol",
            has_variant("symbol").alias("is_variant"),
            "n_occurrences",
            "n_cells",
        )
    )


def count_missing_forms(cells: DataFrame) -> DataFrame:
    """Count cells and batches per column and missing-value format in ``unpivot_cells`` output.

    A '(near miss)', such as 'None' or ' NA', was probably meant as missing but would be stored as text.
    """
    cell = F.col("cell")
    form = (
        F.when(cell.isNull(), "(absent)")
        .when(F.length(F.trim(cell)) > max(map(len, _MISSING_LIKE_TOKENS)), "(value)")
        .when(cell == "", "(empty)")
        .when(is_missing("cell"), cell)
        .when(ascii_lower(F.trim(cell)).isin(_MISSING_LIKE_TOKENS), "(near miss)")
        .otherwise("(value)")
    )
    return cells.groupBy("column_name", form.alias("form")).agg(
        F.count("*").alias("n_cells"), F.count_distinct("batch_id").alias("n_batches")
    )


def count_header_layouts(result_files: DataFrame) -> DataFrame:
    """Summarise each distinct results file header: frequency, first and last seen, and known column positions."""
    names = F.transform(
        F.coalesce("header_names", F.array()), lambda name: F.coalesce(name, F.lit(""))
    )
    layouts = (
        filter_result_files(result_files)
        .groupBy(names.alias("names"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    return layouts.select(
        F.array_join("names", ",").alias("header"),
        F.size("names").alias("n_columns"),
        "n_files",
        "n_batches",
        *(
            F.array_position("names", column).cast("int").alias(f"{column}_position")
            for column in RESULT_COLUMNS
        ),
        F.size(F.filter("names", lambda name: ~name.isin(*RESULT_COLUMNS))).alias(
            "n_ignored"
        ),
        "first_seen",
        "last_seen",
    )


def find_term_variants(cells: DataFrame) -> DataFrame:
    """Find each column's inconsistently spelled terms, and their most common spelling, in ``unpivot_cells`` output.

    Spellings belong to the same term if they differ only in look-alike characters, ASCII case or spacing.
    """
    spellings = cells.filter(~is_missing("cell")).groupBy(
        "column_name", F.col("cell").alias("spelling")
    )
    term_key = F.regexp_replace(F.trim(ascii_lower(match_key("spelling"))), " +", " ")
    terms = with_group_aggregates(
        spellings.agg(F.count("*").alias("n_cells")).withColumn("term_key", term_key),
        ["column_name", "term_key"],
        n_spellings=F.count("*"),
        preferred=F.min_by("spelling", F.struct(-F.col("n_cells"), "spelling")),
    )
    return terms.filter(F.col("n_spellings") > 1).select(
        "column_name", "spelling", "term_key", "n_cells", "preferred"
    )
