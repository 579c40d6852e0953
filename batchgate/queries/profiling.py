"""Data profiling queries for spelling variants, coverage and value distributions."""

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import census, profiles
from batchgate.operators.census import unpivot_cells
from batchgate.operators.joins import union_all
from batchgate.operators.staging import filter_result_files
from batchgate.schema import MANIFEST_COLUMNS, RESULT_COLUMNS
from batchgate.sources.tables import Tables


def codepoint_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each non-ASCII character in the pending data by column."""
    tables = Tables(spark, tables_dir)
    cells = union_all(
        unpivot_cells(tables["manifest_rows"], MANIFEST_COLUMNS),
        unpivot_cells(tables["result_files"], ["file_name"]),
        unpivot_cells(tables["result_rows"], RESULT_COLUMNS),
    )
    return census.count_codepoints(cells)


def missing_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the missing-value tokens used in each column, including unrecognized ones."""
    tables = Tables(spark, tables_dir)
    cells = union_all(
        unpivot_cells(tables["manifest_rows"], MANIFEST_COLUMNS, keep=["batch_id"]),
        unpivot_cells(
            filter_result_files(tables["result_rows"]),
            RESULT_COLUMNS,
            keep=["batch_id"],
        ),
    )
    return census.count_missing_forms(cells)


def header_layout_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the header layouts of pending results files, with the positions of the three known columns."""
    return census.count_header_layouts(Tables(spark, tables_dir)["result_files"])


def vocabulary_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find terms spelled inconsistently across stored and pending experiments, with the preferred spelling."""
    tables = Tables(spark, tables_dir)
    cells = (
        unpivot_cells(tables[name], census.TERM_COLUMNS)
        for name in ("experiments", "manifest_rows")
    )
    return census.find_term_variants(union_all(*cells))


def stored_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the counts, min, max, median and spread of each stored experiment's values."""
    tables = Tables(spark, tables_dir)
    return profiles.profile_values(tables["experiments"], tables["de_results"])


def gene_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stored and pending experiments that measure each known gene."""
    tables = Tables(spark, tables_dir)
    return profiles.gene_coverage(
        tables["genes"],
        tables["experiments"],
        tables["de_results"],
        tables["manifest_rows"],
        tables["result_rows"],
    )


def approx_batch_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate distinct counts of genes and pairs for each pending batch."""
    return profiles.estimate_cardinalities(Tables(spark, tables_dir)["result_rows"])


def approx_log2fc_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of each gene's stored fold changes."""
    return profiles.estimate_quantiles(Tables(spark, tables_dir)["de_results"])
