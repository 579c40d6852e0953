"""Read and write plain Parquet tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchgate.schema import SCHEMAS
from batchgate.session import run_concurrently


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, base: str | None = None
) -> DataFrame:
    """Read Parquet paths without glob expansion. Return an empty DataFrame if no paths are given.

    If the paths are a subset of a partitioned table, ``base`` must be the table's root directory.
    """
    options = {"basePath": base} if base else {}
    return (
        spark.read.schema(schema).options(**options).parquet(*map(literal_path, paths))
    )


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a table to a path that must not exist yet, and return a DataFrame backed by the written files."""
    table.write.mode("errorifexists").parquet(path)
    return read_parquet(table.sparkSession, table.schema, path)


@dataclass(frozen=True)
class Tables:
    """A directory of tables, each stored in a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with the schema declared in ``batchgate.schema``."""
        return read_parquet(self.spark, SCHEMAS[name], self.path(name))

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new tables concurrently and return DataFrames backed by the written files."""
        writes = (
            partial(write_parquet, table, self.path(name))
            for name, table in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))
