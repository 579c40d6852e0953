"""Scratch stores and folders for dry runs of jobs that write data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.sources.folders import BatchFolders, unpack_uploads
from batchgate.sources.scratch import scratch_path
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables

# A fixed run date keeps dry runs deterministic.
RUN_DATE = date(2025, 1, 1)


def create_scratch_store(tables: Tables) -> Store:
    """Create a scratch store initialized from the given tables."""
    store = Store(tables.spark, scratch_path(tables.spark, "store"))
    store.adopt(tables)
    return store


def unpack_uploads_to_scratch(tables: Tables) -> str:
    """Unpack ``upload_files`` into a new scratch directory, one batch folder per upload, and return its path."""
    path = scratch_path(tables.spark, "uploads")
    unpack_uploads(tables["upload_files"], path)
    return path


def list_upload_folders(tables: Tables) -> BatchFolders:
    """Unpack the uploads to a scratch directory and list the resulting batch folders."""
    return BatchFolders.inside(tables.spark, unpack_uploads_to_scratch(tables))


def restore_upload_id(df: DataFrame) -> DataFrame:
    """Cast the folder names in ``batch_id`` to bigint and rename the column to ``upload_id``."""
    return df.withColumn(
        "batch_id", F.col("batch_id").cast("bigint")
    ).withColumnRenamed("batch_id", "upload_id")
