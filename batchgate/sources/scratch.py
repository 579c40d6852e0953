"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from batchgate.sources.locations import TemporaryFolder
from batchgate.sources.tables import write_parquet

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, deleted when the application or ``scratch_scope`` exits."""
    return f"{_scope.get() or _get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads the stored copy.

    The copy survives executor loss and truncates the lineage. The planner sees only its compressed
    size, so use ``guard_broadcast`` when joining a copy that can grow with the number of result rows.
    """
    return write_parquet(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, str(_get_session_folder(spark)))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_session_folder(spark: SparkSession) -> TemporaryFolder:
    return _get_app_scratch_folder(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or _get_checkpoint_dir(spark.sparkContext),
    )


def _get_checkpoint_dir(sc: SparkContext) -> str:
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchgate-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder)
    folder.remove_at_exit()
    return folder
