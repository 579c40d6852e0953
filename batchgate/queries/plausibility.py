"""Queries for errors that pass validation: duplicated data, wrong scales, swapped contrasts and wrong labels."""

from pyspark.sql import DataFrame, SparkSession

from batchgate.models.column_roles import predict_roles
from batchgate.models.data_type import predict_data_types
from batchgate.models.swapped_contrasts import (
    correlate_with_signatures,
    compute_treatment_signatures,
)
from batchgate.models.unusual_files import score_files
from batchgate.operators import copies
from batchgate.queries.rehearsal import restore_upload_id, list_upload_folders
from batchgate.sources.tables import Tables


def copied_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pending results files that duplicate a stored experiment under a different id."""
    tables = Tables(spark, tables_dir)
    return copies.find_duplicate_files(tables["result_rows"], tables["de_results"])


def near_copy_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of stored experiments with near-duplicate results."""
    return copies.find_near_duplicate_experiments(
        Tables(spark, tables_dir)["de_results"]
    )


def predict_data_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each pending manifest row's declared data type and the one predicted from stored experiments."""
    tables = Tables(spark, tables_dir)
    return predict_data_types(tables["experiments"], tables["manifest_rows"])


def score_unusual_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score pending files by how anomalous their fold changes are relative to stored results."""
    tables = Tables(spark, tables_dir)
    return score_files(tables["de_results"], tables["result_rows"])


def detect_swapped_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate each pending experiment with its treatment's expression signature."""
    tables = Tables(spark, tables_dir)
    signatures = compute_treatment_signatures(
        tables["experiments"], tables["de_results"]
    )
    return correlate_with_signatures(
        signatures, tables["manifest_rows"], tables["result_rows"]
    )


def map_foreign_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the role of each column in each uploaded results file from its values."""
    return restore_upload_id(
        predict_roles(
            list_upload_folders(Tables(spark, tables_dir)).scan_results(columns=None)
        )
    )
