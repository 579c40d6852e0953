"""Partition result rows by file, so that more rows produce more partitions rather than larger ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgate.operators.joins import guard_broadcast
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000
HUGE_FILE_ROWS = 250_000

FILE_KEY = ("batch_id", "file_name")
PAIR_KEY = (*SUBMISSION_KEY, "gene_id")


def file_sizes(rows: DataFrame, file: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each file, identified by the key columns in ``file``. Only those columns are read."""
    return materialize(
        rows.groupBy(*file).agg(F.count("*").alias("n_rows")), "file-sizes"
    )


def repartition_by_file(
    rows: DataFrame, sizes: DataFrame, file: Sequence[str]
) -> list[DataFrame]:
    """Return a DataFrame of regular files partitioned by file, followed by one of oversized files if there are any.

    The partition count is derived from ``sizes``. Spark would use compressed bytes, but the names repeated in
    every row take far more space in memory. Oversized files are not shuffled; the caller must split them.
    """
    sizes = sizes.groupBy(*file).agg(F.sum("n_rows").alias("n_rows"))
    is_oversized = F.col("n_rows") > HUGE_FILE_ROWS
    n_rows, n_oversized = sizes.agg(
        F.zeroifnull(F.sum("n_rows")), F.count_if(is_oversized)
    ).first()
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )
    if not n_oversized:
        return [rows.repartition(n_partitions, *file)]
    oversized = F.broadcast(sizes.filter(is_oversized).select(*file))
    return [
        rows.join(oversized, list(file), "anti").repartition(n_partitions, *file),
        rows.join(oversized, list(file), "semi"),
    ]


def flag_duplicates(rows: DataFrame, sizes: DataFrame) -> list[DataFrame]:
    """Add ``is_repeated``, which flags complete rows that share a gene with another complete row in the same file.

    ``rows`` must have the columns from ``staging.add_missing_value_flags``. The output is split and partitioned
    as by ``repartition_by_file``, so a later join by file does not reshuffle the rows of regular files.
    """
    is_complete = ~(F.col("no_gene") | F.col("no_log2fc"))
    n_copies = F.count_if(is_complete)

    def join_duplicate_counts(df: DataFrame) -> DataFrame:
        duplicates = (
            df.groupBy(*PAIR_KEY)
            .agg(n_copies.alias("n_copies"))
            .filter(F.col("n_copies") > 1)
        )
        return df.join(
            guard_broadcast(materialize(duplicates, "repeated")), list(PAIR_KEY), "left"
        )

    regular, *oversized = repartition_by_file(rows, sizes, SUBMISSION_KEY)
    dfs = [
        regular.withColumn("n_copies", n_copies.over(Window.partitionBy(*PAIR_KEY))),
        *map(join_duplicate_counts, oversized),
    ]
    is_duplicate = is_complete & (F.zeroifnull("n_copies") > 1)
    return [df.select(*rows.columns, is_duplicate.alias("is_repeated")) for df in dfs]
